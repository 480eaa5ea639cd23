"""Class-based n-gram language model: exchange clustering, class transitions and word emissions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.llm.words import word_lists
from patmill.session import fresh_path, stable

#: Occurrences from which a word is assigned to a class. Rarer words share one class.
LEAST = 3
#: Share of all tokens from which a word is held in memory, which at most ten million words of any collection reach. The
#: classes and counts of the others are joined.
SHARE = 1e-7
#: Fewest classes; large vocabularies have a quarter of the root of their size.
CLASSES = 32
#: Words that a task counts at a time.
CHUNK = 1 << 19
#: Most frequent words, whose classes are found first and one word at a time.
FIRST = 1 << 10
#: Occurrences that fill a task's share of the neighbour counts; words with more of them are counted in several parts.
SHARE_OF_TASK = 1_000_000
#: Key of the token that ends each text.
END = 0


def word_keys(data: bytes | None) -> np.ndarray:
    """64-bit keys of a text's words and its end. Only for tasks: Spark gives all of them the same hash seed."""
    lists = [np.fromiter(map(hash, words), np.int64, len(words)) for words in word_lists(data)]
    return np.concatenate([*lists, np.array([END])])


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Word keys of all texts in order, ``size`` or more at a time."""
    parts, held = [], 0
    for batch in batches:
        for text in batch.column(0):
            parts.append(word_keys(text.as_py()))
            held += len(parts[-1])
            if held >= size:
                yield np.concatenate(parts)
                parts, held = [], 0
    if parts:
        yield np.concatenate(parts)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its key) and its number of occurrences ``n`` in all texts, with one end each."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _chunks(batches, CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(keys, return_counts=True)], ["word", "n"])

    return (docs.select(F.col("text").cast("binary")).mapInArrow(counted, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Assign words to classes; ``pairs[v, w]`` counts word w after word v.

    Each word in turn moves to the class where the class bigrams make the text most likely, until
    no word moves or ``sweeps`` are done. Ties go to the first class.
    """
    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    count = len(pairs)
    group = np.arange(count) % classes
    member = np.eye(classes)[group]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(count):
            own = pairs[word, word]
            after = np.bincount(group, pairs[word], classes)
            before = np.bincount(group, pairs[:, word], classes)
            old = group[word]
            after[old] -= own
            before[old] -= own
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            rows, columns = joint.sum(axis=1) + before, joint.sum(axis=0) + after
            gain = (weight(joint + after) - weight(joint)).sum(axis=1) + (weight(joint.T + before) - weight(joint.T)).sum(axis=1)
            corner = np.diag(joint)
            gain += (weight(corner + after + before + own) - weight(corner + after) - weight(corner + before) + weight(corner))
            gain -= weight(rows + after.sum() + own) - weight(rows) + weight(columns + before.sum() + own) - weight(columns)
            new = int(gain.argmax())
            group[word] = new
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            moved += new != old
        if not moved:
            break
    return group


def numbered(keys: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Places of word keys in ``held``, which is sorted; after them come the end and all other words."""
    if not len(held):
        return np.where(keys == END, 0, 1)
    at = np.searchsorted(held, keys).clip(max=len(held) - 1)
    return np.where(held[at] == keys, at, np.where(keys == END, len(held), len(held) + 1))


class Places:
    """Finds places of word keys as :func:`numbered`, most of them at once in a table of the frequent words."""

    def __init__(self, held: np.ndarray, frequency: np.ndarray) -> None:
        self.held, self.mask = np.append(held, END), (4 << len(held).bit_length()) - 1
        order = np.append(np.argsort(frequency[:len(held)], kind="stable"), len(held)).astype(np.int32)
        self.table = np.full(self.mask + 1, len(held), np.int32)
        self.table[self.held[order] & self.mask] = order  # of words with one slot, the last and most frequent stays

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.table[keys & self.mask].astype(np.int64)
        other = np.flatnonzero(self.held[at] != keys)
        at[other] = numbered(keys[other], self.held[:-1])
        return at


_BLOCK = "block long, part int, sizes binary, other binary, n binary, keys binary"
_BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("part", pa.int32()), *((x, pa.binary()) for x in ("sizes", "other", "n", "keys"))])
#: Neighbours in a stored row, and rows in a file: Spark's Parquet reader holds the whole of a file with so few rows.
ROW, ROWS = 1 << 17, 8


def _packed(block: int, part: int, codes: np.ndarray, counts: np.ndarray, keys: np.ndarray | None = None) -> pa.RecordBatch:
    """A row of ``_BLOCK``; ``codes`` are sorted and hold a word's place after the word ``block``, the side and the neighbour.

    Part 0 has all neighbours of its words; the other parts share those of one frequent word. Blocks
    below 0 are of words that are not held, and have their ``keys``.
    """
    # A count above 255 takes several entries, which are added up wherever they are read.
    entries = (counts + 254) // 255
    last = np.cumsum(entries) - 1
    codes, n = np.repeat(codes, entries), np.full(last[-1] + 1, 255, np.uint8)
    n[last] = counts - 255 * (entries - 1)
    row = {"block": block, "part": part, "sizes": np.bincount(codes >> 32).astype(np.uint32).tobytes(),
           "other": codes.astype(np.uint32).tobytes(), "n": n.tobytes(), "keys": None if keys is None else keys.tobytes()}
    return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Twice the word's place in its block, plus 1 for neighbours before it; the neighbours; the counts."""
    sizes = np.frombuffer(row["sizes"], np.uint32)
    return np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(row["other"], np.uint32), np.frombuffer(row["n"], np.uint8)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, each with the sum of its counts."""
    codes, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(counts[order], first, dtype=np.int64)


def _pieces(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where to cut sorted codes between words, for rows of some ``ROW`` neighbours."""
    starts = np.flatnonzero(np.diff(codes >> 33, prepend=-1))
    cuts = starts[np.diff(starts // ROW, prepend=-1) > 0]
    return zip(cuts, np.append(cuts[1:], len(codes)))


def _occurrences(block: int, words: np.ndarray, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    """A row of ``_BLOCK`` with words that are not held, one by one, and their neighbours."""
    return pa.RecordBatch.from_pylist([{"block": block, "part": 0, "sizes": before.astype(np.uint32).tobytes(),
                                        "other": after.astype(np.uint32).tobytes(), "keys": words.tobytes()}], _BLOCK_SCHEMA)


def _gathered(block: int, rows: Iterator[dict], least: int) -> Iterator[pa.RecordBatch]:
    """All neighbours of the words in rows of :func:`_occurrences` that occur ``least`` times or more."""
    words, before, after = (np.concatenate(x) for x in zip(*(
        (np.frombuffer(r["keys"], np.int64), np.frombuffer(r["sizes"], np.uint32), np.frombuffer(r["other"], np.uint32)) for r in rows)))
    keys, place, times = np.unique(words, return_inverse=True, return_counts=True)
    often = times >= least
    used = often[place]
    keys, place = keys[often], (np.cumsum(often) - 1)[place[used]]
    codes, counts = np.unique(np.concatenate([place << 33 | after[used], (place * 2 + 1) << 32 | before[used]]), return_counts=True)
    for low, high in _pieces(codes):
        first, last = codes[low] >> 33, codes[high - 1] >> 33
        yield _packed(block, 0, codes[low:high] - (first << 33), counts[low:high], keys[first:last + 1])


def _preferences(joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each class after and before a word of each class but the last two, which are fixed."""
    smooth = joint + 0.1
    return (np.log(smooth / smooth.sum(axis=1, keepdims=True))[:-2].T.astype(np.float32),
            np.log(smooth / smooth.sum(axis=0))[:, :-2].astype(np.float32))


def _choices(row: dict, some: int, group: np.ndarray, follow: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """The best class of the first ``some`` words of a row; -1 for a frequent word, which has a row of its own."""
    (place, other, n), found, size = _unpacked(row), [np.zeros(0, np.int32)], len(follow)
    for low in range(0, some, 4096):
        high = min(low + 4096, some)
        part = slice(*np.searchsorted(place, [2 * low, 2 * high]))
        seen = np.bincount((place[part] - 2 * low) * size + group[other[part]], n[part], 2 * (high - low) * size)
        seen = seen.astype(np.float32).reshape(high - low, 2, size)
        made = (seen[:, 0] @ follow + seen[:, 1] @ lead).argmax(axis=1).astype(np.int32)
        made[~seen.any(axis=(1, 2))] = -1
        found.append(made)
    return np.concatenate(found)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


@dataclass
class Neighbours:
    """How often each two words follow each other, in blocks of words with all their neighbours.

    ``others`` has the same for words that are not held; as neighbours, these count as one word.
    """
    blocks: DataFrame
    others: DataFrame
    words: int

    @classmethod
    def count(cls, docs: DataFrame, held: np.ndarray, frequency: np.ndarray) -> Neighbours:
        """Count the direct neighbours of all words in all texts; each text begins after an end.

        ``frequency`` has the occurrences of the held words, of the end and of all other words. The
        counts of a frequent word are first added up in several parts, each with some of its
        neighbours, so that no task reads all of them; then the parts are put together.
        """
        spark, size = docs.sparkSession, len(held) + 2
        span = -(-size // (int(frequency.sum()) // SHARE_OF_TASK + 1))
        groups, least = int(frequency[-1]) // SHARE_OF_TASK + 1, LEAST
        shared = spark.sparkContext.broadcast((held, frequency))

        def split(codes: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> Iterator[pa.RecordBatch]:
            words = codes >> 33
            shares = parts[words]
            part = np.where(shares > 0, codes % 1_000_003 % (shares + 1) + 1, 0)
            block = np.where(shares > 0, words, words // span * span)
            order = np.lexsort((part, block))
            block, part, codes, counts = block[order], part[order], codes[order], counts[order]
            starts = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            for low, high in zip(starts, np.append(starts[1:], len(codes))):
                yield _packed(block[low], part[low], codes[low:high] - (block[low] << 33), counts[low:high])

        def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places, parts = Places(*shared.value), (shared.value[1] // SHARE_OF_TASK).astype(np.int32)
            for keys in _chunks(batches, CHUNK):
                found = places(np.append(END, keys))
                codes, counts = np.unique(found[:-1] << 33 | found[1:], return_counts=True)
                yield from split(codes, counts, parts)
                before, after = codes >> 33, codes & 0xFFFFFFFF
                codes = (after * 2 + 1) << 32 | before
                order = np.argsort(codes)
                order = order[:np.searchsorted(codes, size - 2 << 33, sorter=order)]
                yield from split(codes[order], counts[order], parts)
                at = np.flatnonzero(found == size - 1)
                dealt = keys[at - 1] % groups
                at, dealt = at[order := np.argsort(dealt, kind="stable")], dealt[order]
                starts = np.flatnonzero(np.diff(dealt, prepend=-1))
                for low, high in zip(starts, np.append(starts[1:], len(at))):
                    here = at[low:high]
                    yield _occurrences(-1 - dealt[low], keys[here - 1], found[here - 1], found[here + 1])

        def merged(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if key[0].as_py() < 0:
                yield from _gathered(key[0].as_py(), _rows(batches), least)
                return
            codes, counts, read, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
            for row in _rows(batches):
                place, other, n = _unpacked(row)
                read.append((place << 32 | other, n))
                waiting += len(n)
                if waiting > len(codes) + CHUNK:  # adds up as it reads, so it holds little more than the distinct neighbours
                    codes, counts = _summed([(codes, counts), *read])
                    read, waiting = [], 0
            codes, counts = _summed([(codes, counts), *read])
            block, part = key[0].as_py(), key[1].as_py() if len(key) > 1 else 0
            for low, high in _pieces(codes):
                first = codes[low] >> 33
                yield _packed(block + first, part, codes[low:high] - (first << 33), counts[low:high])

        def stored(rows: DataFrame) -> DataFrame:
            path = fresh_path(spark, "word-neighbours")
            rows.write.option("maxRecordsPerFile", ROWS).parquet(path)
            return spark.read.schema(_BLOCK).parquet(path)

        rows = stored(docs.select(F.col("text").cast("binary")).mapInArrow(paired, _BLOCK)
                      .groupBy("block", "part").applyInArrow(merged, _BLOCK))
        frequent = stored(rows.where("part > 0").groupBy("block").applyInArrow(merged, _BLOCK))
        return cls(rows.where("part = 0 and block >= 0").unionByName(frequent).drop("keys"), rows.where("block < 0"), len(held))

    def joint(self, group: np.ndarray, classes: int) -> np.ndarray:
        """How often a word of each class is followed by one of each class; words of class -1 are left out."""
        shared, some_left_out = self.blocks.sparkSession.sparkContext.broadcast(group), bool((group < 0).any())

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(classes * classes)
            for row in _rows(batches):
                place, other, n = _unpacked(row)
                after = np.flatnonzero((place & 1) == 0)
                one, two, n = shared.value[row["block"] + (place[after] >> 1)], shared.value[other[after]], n[after]
                if some_left_out:
                    used = (one >= 0) & (two >= 0)
                    one, two, n = one[used], two[used], n[used]
                total += np.bincount(one * classes + two, n, classes * classes)
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell].astype(np.int64))], ["cell", "n"])

        rows = self.blocks.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        result = np.zeros(classes * classes)
        result[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
        return result.reshape(classes, classes)

    def best(self, group: np.ndarray, joint: np.ndarray) -> np.ndarray:
        """The class of each word that makes its neighbours' classes most likely; the last two classes are fixed."""
        words, shared = self.words, self.blocks.sparkSession.sparkContext.broadcast((group, *_preferences(joint)))

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                some = min((len(row["sizes"]) // 4 + 1) // 2, words - row["block"])
                made = _choices(row, some, *shared.value).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([made], pa.binary())], ["block", "made"])

        new = group.copy()
        for block, made in self.blocks.mapInArrow(chosen, "block long, made binary").collect():
            part = np.frombuffer(made, np.int32)
            here = np.flatnonzero(part >= 0)
            new[block + here] = part[here]
        return new

    def place_others(self, group: np.ndarray, joint: np.ndarray) -> tuple[DataFrame, np.ndarray]:
        """The same choice for words that are not held: ``word``, its occurrences ``n`` and its class ``group``.

        Also returns how often a word of each class is followed by those of them in each class.
        """
        size, shared = len(joint), self.others.sparkSession.sparkContext.broadcast((group, *_preferences(joint)))

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(size * size, np.int64)
            for row in _rows(batches):
                keys = np.frombuffer(row["keys"], np.int64)
                made = _choices(row, len(keys), *shared.value)
                place, other, n = _unpacked(row)
                before = np.flatnonzero(place & 1)
                word, n = place[before] >> 1, n[before]
                np.add.at(cells, shared.value[0][other[before]] * size + made[word], n)
                times = np.bincount(word, n, len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times), pa.array(made), pa.nulls(len(keys), pa.int64())], names)
            cell = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(cell), pa.int64()), pa.array(cells[cell]), pa.nulls(len(cell), pa.int32()), pa.array(cell)], names)

        names = ["word", "n", "group", "cell"]
        rows = stable(self.others.mapInArrow(chosen, "word long, n long, group int, cell long"))
        moved = np.zeros(size * size)
        found = rows.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        moved[found.column("cell").to_numpy()] = found.column("n").to_numpy()
        return rows.where("cell is null").drop("cell"), moved.reshape(size, size)


def cluster(near: Neighbours, frequency: np.ndarray, classes: int, sweeps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word, and how often the classes follow each other.

    Exchange clustering of the most frequent words gives the first classes. Then all words move at
    once, each to its best class, as long as this makes the text more likely. The end and the words
    that are not held have the last two classes.
    """
    def likelihood(joint: np.ndarray) -> float:
        return sum(sign * float((x * np.log(np.maximum(x, 1))).sum())
                   for sign, x in ((1, joint), (-1, joint.sum(axis=0)), (-1, joint.sum(axis=1))))

    first = np.argsort(-frequency, kind="stable")[:max(FIRST, 2 * classes)]
    place = np.full(len(frequency) + 2, -1)
    place[first] = np.arange(len(first))
    group = np.append(np.full(len(frequency), classes + 1), [classes, classes + 1])
    if len(first):
        group[first] = exchange(near.joint(place, len(first)), classes)
    joint = near.joint(group, classes + 2)
    for sweep in range(sweeps):
        new = near.best(group, joint)
        after = near.joint(new, classes + 2)
        gain = likelihood(after) - likelihood(joint)
        if sweep and gain <= 0:
            break
        group, joint = new, after
        if sweep and gain < 1e-4 * joint.sum():
            break
    return group, joint


@dataclass
class ClassModel:
    """What is needed to score texts, apart from the counts of words that are not held."""
    held: np.ndarray
    group: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    mass: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int
    rare_tokens: int
    rare_words: int
    cut: float


def train(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all texts of ``docs``, and the counts and classes of the words that it does not hold.

    Tasks and driver hold some 30 bytes for each word with at least ``SHARE`` of all tokens. The other
    words that occur ``LEAST`` times are put into the classes found with these, in a table.
    """
    counts = stable(count_words(docs))
    inner = F.col("word") != END
    tokens = counts.agg(F.sum("n")).first()[0] or 0
    kept, rare = inner & (F.col("n") >= max(LEAST, tokens * SHARE)), inner & (F.col("n") < LEAST)
    total = counts.agg(F.count("*"), F.sum(F.when(~inner, F.col("n"))), F.sum(F.when(rare, F.col("n"))), F.count_if(rare),
                       F.count_if(rare & (F.col("n") == 1)), F.count_if(rare & (F.col("n") == 2))).first()
    words, ends, rare_tokens, rare_words, once, twice = (x or 0 for x in total)
    top = counts.where(kept).toArrow()
    held, frequency = top.column("word").to_numpy(), top.column("n").to_numpy()
    order = np.argsort(held)
    held, frequency = held[order], frequency[order]
    classes = max(CLASSES, isqrt(len(held)) // 4)
    near = Neighbours.count(docs, held, np.append(frequency, [ends, tokens - ends - frequency.sum()]))
    group, joint = cluster(near, frequency, classes)
    others, moved = near.place_others(group, joint)
    joint = joint + moved
    joint[:, -1] -= moved.sum(axis=1)
    usual = (joint.sum(axis=0) + 1) / (joint.sum() + len(joint))
    transition = (joint + 5 * usual) / (joint.sum(axis=1, keepdims=True) + 5)
    mass = np.bincount(group[:len(held)], frequency, minlength=classes) + moved.sum(axis=0)[:classes]
    emission = np.append(np.log10(frequency / mass[group[:len(held)]]), [0, 0])
    model = ClassModel(held, group, emission, np.log10(transition), mass, np.append(frequency, [ends, 0]), tokens, words,
                       rare_tokens, rare_words, (once + 1) / (once + 2 * twice + 2))
    return model, others.unionByName(counts.where(rare).withColumn("group", F.lit(classes + 1)))


def score(docs: DataFrame, model: ClassModel, others: DataFrame) -> DataFrame:
    """Scores of the whole text of every row of ``docs`` (``doc_id``, ``text``, ``held_out``).

    Adds ``n_tokens`` (words and one end), ``n_known`` (of them in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed single words) and ``score``
    (by the class model). A word's probability is that of its class after the class of the word
    before, times that of the word in its class; before another, all words that are not held count as
    one class. Words that no training text has share what absolute discounting takes from the rare
    ones. Null and empty texts are scored by their end.
    """
    spark, rest = docs.sparkSession, len(model.transition) - 1
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, known = TaskContext.get().partitionId() << 40, shared.value
        places = Places(known.held, known.counts)
        for batch in batches:
            start, texts, size = 0, [], 0
            for end, text in enumerate(batch.column(1), 1):
                texts.append(word_keys(text.as_py()))
                size += len(texts[-1])
                if size < CHUNK // 4 and end < len(batch):
                    continue
                made = batch.slice(start, end - start)
                rows, sizes = np.arange(row, row + len(texts)), np.array([len(x) for x in texts])
                yield from _scores(known, places, np.concatenate(texts), rows, sizes, made.column(0), made.column(2))
                start, row, texts, size = end, row + len(texts), [], 0

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.col("held_out").cast("boolean")).mapInArrow(scored, _SCORED)
    others = others.select(F.col("word").alias("_word"), F.col("n").alias("_n"), F.col("group").alias("_group"))
    # What a class adds to the logarithm: its probability after the class before, and its size.
    cells = model.transition - np.append(np.log10(np.maximum(model.mass, 1)), [0, 0])
    one, two = np.indices(cells.shape, np.int32)
    cells = spark.createDataFrame(pa.table({"_before": one.ravel(), "_class": two.ravel(), "_value": cells.ravel()}))
    seen = F.coalesce("_n", F.lit(0))
    share = F.when(F.col("_class") < rest, seen).otherwise(
        F.when(seen > 0, seen - model.cut).otherwise(model.cut * model.rare_words + 1) / (model.rare_tokens + 1))
    size = float(np.log10(model.tokens + model.words + 1))
    rows = rows.join(others, F.col("word") == F.col("_word"), "left").join(
        F.broadcast(cells), (F.col("before") == F.col("_before")) & (F.coalesce("_group", F.lit(rest)) == F.col("_class")))
    return rows.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").cast("long").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(seen > 0, F.col("n")).otherwise(0))).cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.max("base") + F.sum(F.col("n") * F.log10(seen + 1)) - F.max("n_tokens") * size).alias("base_score"),
        (F.max("points") + F.sum(F.col("n") * (F.col("_value") + F.log10(share)))).alias("score")).drop("row")


_SCORED = "row long, word long, before int, n long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, points double"
_NAMES = [x.split()[0] for x in _SCORED.split(", ")]


def _scores(known: ClassModel, places: Places, keys: np.ndarray, rows: np.ndarray, sizes: np.ndarray, doc_id: pa.Array,
            held_out: pa.Array) -> Iterator[pa.RecordBatch]:
    """A row for each text with what the held words add, then one for each of its other words after each class."""
    found, starts = places(keys), np.cumsum(sizes) - sizes
    times, group = known.counts[found], known.group[found]
    before, other = np.append(known.group[-2], group[:-1]), np.flatnonzero(found == len(known.held) + 1)
    points = known.emission[found] + known.transition[before, group]
    points[other] = 0
    count = len(rows)
    yield pa.RecordBatch.from_arrays([
        pa.array(rows), pa.array(rows), pa.array(np.full(count, len(known.transition) - 1, np.int32)), pa.array(np.zeros(count, np.int64)),
        doc_id, held_out, pa.array(sizes), pa.array(np.add.reduceat((times > 0).astype(np.int64), starts)),
        pa.array(np.add.reduceat(np.log10(times + 1), starts)), pa.array(np.add.reduceat(points, starts))], _NAMES)
    if len(other):
        columns = np.repeat(rows, sizes)[other], keys[other], before[other]
        columns = [x[order] for order in [np.lexsort(columns[::-1])] for x in columns]
        first = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in columns], axis=0)))
        row, word, before = (x[first] for x in columns)
        nothing = [pa.nulls(len(first), t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(word), pa.array(before.astype(np.int32)),
                                          pa.array(np.diff(first, append=len(other))), *nothing], _NAMES)
