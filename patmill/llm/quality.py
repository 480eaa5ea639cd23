"""Quality of texts by their perplexity under a Kneser-Ney trigram model of trusted text.

The triples of words of all texts are dealt out by their middle word. A task then has all that the
probabilities of its triples need, whatever the number of texts that the model learns from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patmill.llm.class_model import Places
from patmill.llm.words import word_lists
from patmill.session import stable, written

#: Share of the trusted words from which a word has a number and a frequency of its own, which at most ten million reach.
SHARE = 1e-7
#: Words that a task deals out at a time, and the most texts among them.
CHUNK, TEXTS = 1 << 19, 1 << 16
#: Triples in a stored row; Spark handles rows of several hundred kB with less memory than larger ones.
SLICE = 1 << 16
#: Trusted words in a part of the model.
PART = 1 << 22
#: Shares in which texts are scored one after another, since the triples of a share take more disk than its texts.
SHARES = 4
#: Bits that mark the IDs of trusted documents.
PLACES = 1 << 25
#: Words of usual surprise that are added to each text.
CALM = 30
#: Surprise is added up in whole steps of this size, so that the order of the parts doesn't matter.
STEP = 2.0 ** -20
_OTHER = np.uint64(1 << 31)
_LOW = np.uint64(0xFFFFFFFF)


def word_hashes(data: bytes | None) -> np.ndarray:
    """Hashes of a text's words, below 2**32; 0 stands for the gap before a text."""
    lists = [np.fromiter(map(crc32, words), np.uint64, len(words)) for words in word_lists(data)]
    return np.maximum(np.concatenate([np.zeros(0, np.uint64), *lists]), np.uint64(1))


def triples(texts: list[np.ndarray]) -> np.ndarray:
    """Three rows: the words two and one before each word, and the word; each text begins after a gap."""
    gap = np.zeros(2, np.uint64)
    words = np.concatenate([gap, *(x for text in texts for x in (text, gap))])
    at = np.flatnonzero(words)
    return np.stack([words[at - 2], words[at - 1], words[at]])


def _pair(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return one << np.uint64(32) | two


def distinct(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``grams`` in the order of their middle, first and last word, and their counts."""
    order = np.lexsort((grams[2], _pair(grams[1], grams[0])))
    grams, new = grams[:, order], np.ones(len(order), bool)
    new[1:] = (grams[:, 1:] != grams[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    if counts is None:
        return grams[:, first], np.diff(first, append=len(order))
    return grams[:, first], np.add.reduceat(counts[order], first) if len(first) else counts


def tally(counts: np.ndarray) -> np.ndarray:
    """How many n-grams occur once, twice, three and four times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(some: np.ndarray) -> np.ndarray:
    """What is taken from the counts 0, 1, 2 and from 3 on, by the tally of all counts of that order."""
    some = np.maximum(some, 1)
    base = some[0] / (some[0] + 2 * some[1])
    return np.clip([0.0, *(k - (k + 1) * base * some[k] / some[k - 1] for k in (1, 2, 3))], 0.05, [1, .95, 1.9, 2.9])


@dataclass
class Shard:
    """Values of n-grams, sorted by key; a part of the model that is joined on its own."""
    keys: np.ndarray
    values: np.ndarray

    def join(self, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), missing)
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], missing)


def _discounted(context: np.ndarray, counts: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, Shard]:
    """Each n-gram's share of its context after the discount, and what the discounts leave in each context."""
    keys, of = np.unique(context, return_inverse=True)
    cut, total = cut[np.minimum(counts, 3)], np.bincount(of, counts, len(keys))
    return (counts - cut) / total[of], Shard(keys, np.bincount(of, cut, len(keys)) / total)


@dataclass
class Lowest:
    """Probabilities of single words, by the number of different words before them; words without a number share one."""
    words: Shard
    other: float

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, other_counts: int = 0, other_words: int = 0) -> Lowest:
        cut, total = discounts(tally(counts))[np.minimum(counts, 3)], max(counts.sum() + other_counts, 1)
        unknown = (cut.sum() / total if len(words) else 1.0) / (len(words) + other_words + 1)
        return cls(Shard(words, (counts - cut) / total + unknown), other_counts / total / (other_words + 1) + unknown)


class Model:
    """Interpolated modified Kneser-Ney probabilities of the triples of some middle words.

    ``follow`` has the pairs of a middle word and the word after it, ``before`` the number of
    different words before each pair, ``cuts`` the discounts of pairs and triples.
    """

    def __init__(self, lowest: Lowest, cuts: tuple[np.ndarray, np.ndarray], grams: np.ndarray, counts: np.ndarray,
                 follow: np.ndarray, before: np.ndarray) -> None:
        self.lowest = lowest
        values, self.middle = _discounted(follow >> np.uint64(32), before, cuts[0])
        self.follow = Shard(follow, values)
        values, self.context = _discounted(context := _pair(grams[1], grams[0]), counts, cuts[1])
        self.places = Shard(self.context.keys, np.arange(len(self.context.keys)))
        self.grams = Shard(_pair(self.places.join(context, 0).astype(np.uint64), grams[2]), values)

    def surprise(self, words: np.ndarray) -> np.ndarray:
        """Negative natural logarithm of each word's probability after the words before it."""
        return self.surprise_of(triples([words]))

    def surprise_of(self, grams: np.ndarray) -> np.ndarray:
        first, middle, last = grams
        p = self.lowest.words.join(last, self.lowest.other)
        p = self.follow.join(_pair(middle, last), 0.0) + self.middle.join(middle, 1.0) * p
        context = _pair(middle, first)
        place = self.places.join(context, -1)
        known = np.flatnonzero(place >= 0)
        place = place[known].astype(np.uint64)
        p[known] = self.grams.join(_pair(place, last[known]), 0.0) + self.context.values[place] * p[known]
        return -np.log(p)


def fit(texts: list[np.ndarray]) -> Model:
    """The whole model of a few texts, given as word hashes."""
    grams, counts = distinct(triples(texts))
    follow, before = np.unique(_pair(grams[1], grams[2]), return_counts=True)
    lowest = Lowest.of(*np.unique(follow & _LOW, return_counts=True))
    return Model(lowest, (discounts(tally(before)), discounts(tally(counts))), grams, counts, follow, before)


def _packed(*columns: np.ndarray) -> list[bytes]:
    """Columns of numbers below 2**32, each of their bytes apart, where most repeat."""
    return [pa.compress(np.ascontiguousarray(plane), "zstd", asbytes=True)
            for x in columns for plane in x.astype(np.uint32).view(np.uint8).reshape(-1, 4).T]


def _unpacked(size: int, data: list[bytes]) -> np.ndarray:
    planes = np.stack([np.frombuffer(pa.decompress(x, size, "zstd"), np.uint8) for x in data])
    return np.ascontiguousarray(planes.reshape(-1, 4, size).transpose(0, 2, 1)).view(np.uint32)[:, :, 0].astype(np.uint64)


_ROW = "part int, kind int, chunk long, size int, data array<binary>, docs array<struct<key: long, doc_id: long, lang: string, words: long>>"
_ROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("kind", pa.int32()), ("chunk", pa.int64()), ("size", pa.int32()), ("data", pa.list_(pa.binary())),
    ("docs", pa.list_(pa.struct([("key", pa.int64()), ("doc_id", pa.int64()), ("lang", pa.string()), ("words", pa.int64())])))])
#: Kinds of rows: triples to learn from, pairs with their counts, triples to score, the texts of a chunk; tallies and counts of words.
_LEARN, _PAIRS, _SCORE, _DOCS, _TALLY, _WORDS = range(6)
#: Words whose counts are added up together.
_RANGE = 1 << 18


def _row(part: int, kind: int, columns: list[np.ndarray], chunk: int | None = None, docs: list[dict] | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": int(part), "kind": kind, "chunk": chunk, "size": len(columns[0]) if columns else 0,
                                        "data": _packed(*columns), "docs": docs}], _ROW_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _runs(*sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for keys in sorted_keys:
        new[1:] |= keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    return zip(starts, np.append(starts[1:], len(new)))


@dataclass
class Words:
    """Numbers of words, the frequent ones first, and the part of the model that a triple belongs to."""
    held: np.ndarray
    frequency: np.ndarray
    texts: int
    parts: int

    def __post_init__(self) -> None:
        self.number = np.empty(len(self.held), np.uint64)
        order = np.argsort(-self.frequency, kind="stable")
        self.number[order] = np.arange(1, len(order) + 1, dtype=np.uint64)
        # A word that fills more than a part is dealt to several, by the word before it.
        often = np.append(self.texts, self.frequency[order[:self.parts]])
        spread = often * self.parts // max(int(self.frequency.sum()), 1) + 1
        self.spread = np.append(np.minimum(spread, self.parts), 1).astype(np.uint64)

    def places(self) -> Places:
        return Places(self.held.astype(np.int64), self.frequency)

    def numbered(self, hashes: np.ndarray, places: Places) -> np.ndarray:
        """The numbers of words; others keep 31 bits of their hash."""
        at = places(hashes.astype(np.int64))
        known, numbers = at < len(self.held), hashes & (_OTHER - np.uint64(1)) | _OTHER
        numbers[known] = self.number[at[known]]
        return numbers

    def spread_of(self, middle: np.ndarray) -> np.ndarray:
        return self.spread[np.minimum(middle, np.uint64(len(self.spread) - 1))]

    def home(self, middle: np.ndarray) -> np.ndarray:
        """The first part of a middle word."""
        return (middle * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(self.parts)

    def part(self, grams: np.ndarray) -> np.ndarray:
        side = (grams[0] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(33)) % self.spread_of(grams[1])
        return (self.home(grams[1]) + side) % np.uint64(self.parts)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[dict]]]:
    """Word hashes of some texts at a time, with the other columns of their rows."""
    texts, rows, size = [], [], 0
    for batch in batches:
        others = batch.drop_columns(["text"]).to_pylist() if batch.num_columns > 1 else [{}] * len(batch)
        for text, row in zip(batch.column("text"), others):
            texts.append(word_hashes(text.as_py()))
            rows.append(row)
            size += len(texts[-1])
            if size >= CHUNK or len(texts) == TEXTS:
                yield texts, rows
                texts, rows, size = [], [], 0
    if texts:
        yield texts, rows


def _count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and its number of occurrences ``n``; 0 counts the texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _ in _texts(batches):
            words, n = np.unique(np.concatenate([np.zeros(len(texts), np.uint64), *texts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(n)], ["word", "n"])

    return docs.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(docs: DataFrame, shared: Broadcast, kind: int) -> DataFrame:
    """The triples of all texts in rows of ``_ROW``, some for each part of the model."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, chunk = shared.value, TaskContext.get().partitionId() << 32
        places = words.places()
        for texts, rows in _texts(batches):
            sizes = np.array([len(x) for x in texts])
            grams = triples(np.split(words.numbered(np.concatenate(texts), places), np.cumsum(sizes)[:-1]))
            if kind == _LEARN:
                grams, columns = distinct(grams)
            else:
                columns = np.repeat(np.arange(len(texts)), sizes)
                order = np.argsort(grams[1], kind="stable")
                grams, columns = grams[:, order], columns[order]
                yield _row(-1 - chunk % 1000, _DOCS, [], chunk, [{**row, "words": int(n)} for row, n in zip(rows, sizes)])
            part = words.part(grams)
            order = np.argsort(part.astype(np.uint16 if words.parts < 1 << 16 else np.uint64), kind="stable")
            part, grams, columns = part[order], grams[:, order], columns[order]
            for low, high in _runs(part):
                (first, middle, last), other = grams[:, low:high], columns[low:high]
                if kind == _SCORE:  # texts follow one another under each middle word
                    other = np.diff(other, prepend=0) % TEXTS
                yield _row(part[low], kind, [first, np.diff(middle, prepend=np.uint64(0)) & _LOW, last, other], chunk)
            chunk += 1

    return docs.mapInArrow(dealt, _ROW)


def _grams(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Triples of a row, and their counts or the differences between their texts."""
    first, middle, last, other = _unpacked(row["size"], row["data"])
    return np.stack([first, np.cumsum(middle) & _LOW, last]), other.astype(np.int64)


def _all_grams(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    read = [(np.zeros((3, 0), np.uint64), np.zeros(0, np.int64)), *map(_grams, rows)]
    return distinct(np.concatenate([x for x, _ in read], axis=1), np.concatenate([n for _, n in read]))


def _by_part(rows: DataFrame, parts: int) -> DataFrame:
    return rows.repartition(parts, "part").sortWithinPartitions("part", "kind")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each part, for rows that are few enough to be held."""
    part, held = None, []
    for row in _rows(batches):
        if held and row["part"] != part:
            yield part, held
            held = []
        part = row["part"]
        held.append(row)
    if held:
        yield part, held


@dataclass
class Learned:
    """What all trusted texts together say: triples and pairs in rows by part, and what every part needs."""
    rows: DataFrame
    words: Broadcast
    shared: Broadcast


def learn(docs: DataFrame) -> Learned:
    """Count the triples, pairs and words of the whole ``text`` of all rows."""
    spark, docs = docs.sparkSession, docs.select(F.col("text").cast("binary"))
    counts = written(_count_words(docs), "word-counts")
    tokens, different, texts = counts.agg(F.sum(F.when(F.col("word") != 0, F.col("n"))), F.count_if(F.col("word") != 0),
                                          F.sum(F.when(F.col("word") == 0, F.col("n")))).first()
    tokens = tokens or 0
    top = counts.where((F.col("word") != 0) & (F.col("n") >= tokens * SHARE)).orderBy("word").toArrow()
    parts = min(max(tokens >> 18, 8), 64) + tokens // PART
    words = spark.sparkContext.broadcast(
        Words(top.column("word").to_numpy().astype(np.uint64), top.column("n").to_numpy(), texts or 0, parts))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = np.zeros(4, np.int64)
        for _, rows in _parts(batches):
            grams, n = _all_grams(rows)
            some += tally(n)
            for start in range(0, len(n), SLICE):
                first, middle, last = grams[:, start:start + SLICE]
                yield _row(rows[0]["part"], _LEARN, [first, np.diff(middle, prepend=np.uint64(0)), last, n[start:start + SLICE]])
            follow, before = np.unique(_pair(grams[1], grams[2]), return_counts=True)
            home = words.value.home(follow >> np.uint64(32))
            order = np.argsort(home, kind="stable")
            follow, before, home = follow[order], before[order], home[order]
            for low, high in _runs(home):
                yield _row(home[low], _PAIRS, [follow[low:high] >> np.uint64(32), follow[low:high] & _LOW, before[low:high]])
        yield _row(0, _TALLY, [some], 3)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, some = words.value, np.zeros(4, np.int64)
        total = np.zeros(len(known.held) + 2, np.int64)  # the last is for words without a number
        for part, rows in _parts(batches):
            for row in rows:
                if row["kind"] == _TALLY:
                    yield pa.RecordBatch.from_pylist([row], _ROW_SCHEMA)
            read = [_unpacked(r["size"], r["data"]) for r in rows if r["kind"] == _PAIRS]
            if not read:
                continue
            middle, last, n = np.concatenate(read, axis=1)
            follow, of = np.unique(_pair(middle, last), return_inverse=True)
            before = np.bincount(of, n).astype(np.int64)
            some += tally(before)
            middle, last = follow >> np.uint64(32), follow & _LOW
            total += np.bincount(np.minimum(last, np.uint64(len(total) - 1)).astype(np.int64), minlength=len(total))
            spread = known.spread_of(middle)
            for side in range(int(spread.max())):
                here = spread > side
                yield _row((part + side) % known.parts, _PAIRS, [middle[here], last[here], before[here]])
        yield _row(0, _TALLY, [some], 2)
        for start in range(0, len(total), _RANGE):
            if total[start:start + _RANGE].any():
                yield _row(start // _RANGE, _WORDS, [total[start:start + _RANGE]])

    def summed(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_unpacked(r["size"], r["data"])[0].astype(np.int64) for r in _rows(batches))
        yield pa.RecordBatch.from_arrays([*(pa.array([x.as_py()], x.type) for x in key), pa.array([total.tobytes()])],
                                         ["kind", "chunk", "part", "total"])

    counted = written(_by_part(_dealt(docs, words, _LEARN), parts).mapInArrow(paired, _ROW), "word-triples")
    pairs = written(_by_part(counted.where(F.col("kind") != _LEARN), parts).mapInArrow(merged, _ROW), "word-pairs")
    sums = (pairs.where(F.col("kind") >= _TALLY).groupBy("kind", "chunk", "part")
            .applyInArrow(summed, "kind int, chunk long, part int, total binary").collect())
    some = {r["chunk"]: np.frombuffer(r["total"], np.int64) for r in sums if r["kind"] == _TALLY}
    total = np.zeros(len(top) + 2, np.int64)
    for r in sums:
        if r["kind"] == _WORDS:
            total[r["part"] * _RANGE:(r["part"] + 1) * _RANGE] = np.frombuffer(r["total"], np.int64)
    lowest = Lowest.of(np.arange(1, len(top) + 1, dtype=np.uint64), total[1:-1], int(total[-1]), different - len(top))
    nothing = np.zeros(4, np.int64)
    shared = spark.sparkContext.broadcast((lowest, tuple(discounts(some.get(n, nothing)) for n in (2, 3))))
    return Learned(counted.where(F.col("kind") == _LEARN).unionByName(pairs.where(F.col("kind") == _PAIRS)), words, shared)


def surprises(docs: DataFrame, learned: Learned) -> DataFrame:
    """``key``, ``doc_id``, ``lang``, number of ``words`` and their summed surprise ``total`` for the whole text of every row."""
    shared = learned.shared

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, model = None, [], None
        for row in _rows(batches):
            if row["kind"] == _DOCS:
                yield pa.RecordBatch.from_pylist([row], _ROW_SCHEMA)
                continue
            if row["part"] != part:
                part, held, model = row["part"], [], None
            if row["kind"] != _SCORE:
                held.append(row)
                continue
            if model is None:
                pairs = [np.zeros((3, 0), np.uint64), *(_unpacked(r["size"], r["data"]) for r in held if r["kind"] == _PAIRS)]
                middle, last, before = np.concatenate(pairs, axis=1)
                order = np.argsort(follow := _pair(middle, last))
                model = Model(*shared.value, *_all_grams([r for r in held if r["kind"] == _LEARN]),
                              follow[order], before[order].astype(np.int64))
                held = []
            grams, steps = _grams(row)
            text = np.cumsum(steps) % TEXTS
            total = np.rint(np.bincount(text, model.surprise_of(grams)) / STEP).astype(np.uint64)
            yield _row(part, _SCORE, [total & _LOW, total >> np.uint64(32)], row["chunk"])

    def added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total = [], np.zeros(TEXTS, np.int64)
        for row in _rows(batches):
            if row["kind"] == _DOCS:
                docs = row["docs"]
            else:
                low, high = _unpacked(row["size"], row["data"]).astype(np.int64)
                total[:row["size"]] += high << 32 | low
        made = [{**doc, "total": steps * STEP} for doc, steps in zip(docs, total.tolist())]
        yield pa.RecordBatch.from_pylist(made, _SCORED)

    texts = docs.select(row_key(docs).alias("key"), F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("binary"))

    def share(number: int) -> DataFrame:
        some = texts.where(F.pmod("key", F.lit(SHARES)) == number)
        rows = learned.rows.unionByName(_dealt(some, learned.words, _SCORE))
        made = (_by_part(rows, learned.words.value.parts).mapInArrow(scored, _ROW)
                .groupBy("chunk").applyInArrow(added, "key long, doc_id long, lang string, words long, total double"))
        return written(made, "surprises")

    return reduce(DataFrame.unionByName, map(share, range(SHARES)))


_SCORED = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("lang", pa.string()), ("words", pa.int64()), ("total", pa.float64())])


def row_key(docs: DataFrame) -> Column:
    """Rows of one key have the same ID, language and text, so that the same holds for all of them."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["lang"].cast("string"), docs["text"].cast("binary"))


@dataclass
class QualityFilter:
    """A model with the highest log perplexity that passes, by language and for all others.

    The texts of ``docs`` were scored when the limits were set; ``totals`` keeps what came out.
    """
    learned: Learned
    docs: DataFrame
    totals: DataFrame
    usual: float
    limits: dict[str, float]
    limit: float

    def log_perplexity(self) -> Column:
        """Mean surprise of a text's words; null for a text without words.

        ``CALM`` words of usual surprise are added, so that a few rare words don't condemn a short text.
        """
        return F.when(F.col("words") > 0, (F.col("total") + CALM * self.usual) / (F.col("words") + CALM))

    def limit_for(self, lang: Column) -> Column:
        known = [F.lit(x) for pair in self.limits.items() for x in pair]
        return F.coalesce(F.element_at(F.create_map(*known), lang), F.lit(self.limit)) if known else F.lit(self.limit)


def _maybe_among(ids: DataFrame) -> Column:
    """True for every ``doc_id`` of ``ids`` and for few others; takes ``PLACES`` bits, whatever the number of IDs."""
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(PLACES))
    found = (ids.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    table = np.zeros(PLACES // 8, np.uint8)
    for bucket, bits in found:
        table[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return marked(place)


def train(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, slack: float = 0.15) -> QualityFilter:
    """Learn from all trusted documents: those labelled good and not toxic.

    The hash of ``doc_id`` holds out a third of them; all others train the model. Those held out
    give, for each language, the ``quantile`` of log perplexity up to which a text passes, plus
    ``slack``; a language with fewer than 50 of them takes that of all. Without trusted documents
    all texts with words pass. Repeated labels count once.
    """
    trusted = stable(labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct())
    held_out = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(3)) == 0
    # The trusted texts are read several times; stored, they are found among all texts only once. Most others are left out
    # before the join, which would shuffle their texts in vain.
    chosen = trusted.where(~held_out)
    texts = (docs.where(~held_out).select("doc_id", "text").where(_maybe_among(chosen))
             .join(chosen, "doc_id", "left_semi").select("text"))
    learned = learn(written(texts, "trusted-texts"))
    totals = surprises(docs, learned)
    held = totals.where(held_out & (F.col("words") > 0)).join(trusted, "doc_id", "left_semi")
    total, words, count = held.agg(F.sum("total"), F.sum("words"), F.count("*")).first()
    if count < 4:
        return QualityFilter(learned, docs, totals, 0.0, {}, float("inf"))
    made = QualityFilter(learned, docs, totals, total / words, {}, 0.0)
    highest = F.percentile_approx(made.log_perplexity(), quantile, 100_000)
    own = held.where("lang <> ''").groupBy("lang").agg(highest.alias("limit"), F.count("*").alias("n")).where("n >= 50").collect()
    made.limits, made.limit = {r["lang"]: r["limit"] + slack for r in own}, held.agg(highest).first()[0] + slack
    return made


def scored(docs: DataFrame, quality: QualityFilter) -> DataFrame:
    """``doc_id``, ``lang``, ``log_perplexity``, its ``limit`` and ``kept`` for every row, and the row's ``key``.

    A text without words has no perplexity and is not kept.
    """
    totals = quality.totals if docs is quality.docs else surprises(docs, quality.learned)
    made = totals.select("doc_id", "lang", quality.log_perplexity().alias("log_perplexity"),
                         quality.limit_for(F.col("lang")).alias("limit"), "key")
    return made.withColumn("kept", F.coalesce(F.col("log_perplexity") <= F.col("limit"), F.lit(False)))


def passing(docs: DataFrame, quality: QualityFilter) -> DataFrame:
    """The rows of ``docs`` that are kept."""
    rejected = stable(scored(docs, quality).where("not kept").select(F.col("key").alias("_key")).distinct())
    return docs.join(rejected, row_key(docs) == F.col("_key"), "left_anti")
