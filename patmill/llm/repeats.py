"""Passages that stand more than once in a collection of texts, to the byte.

A repeated passage is made of repeated strings of a fixed length. Three steps find them without
sorting the whole collection:

1. Every string of that length belongs to the byte position in its first part whose next eight bytes
   have the smallest hash. Neighbouring strings mostly share this position, so a text falls into
   stretches of about a hundred strings. Equal strings belong to equal positions. A stretch whose
   surroundings of its position occur nowhere else therefore holds no repeated string.
2. Stretches that recur as a whole need no closer look.
3. The others are compared within the group that shares a position's surroundings: their strings are
   put in suffix order, where the previous and next smaller text positions give the longest previous
   factor of each. Groups too large for one task are dealt out in blocks; what stands alone in its
   block is compared with the other blocks by digest, a few neighbouring strings at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.llm.links import whole_groups
from patmill.session import stable

#: Strings of a text that are divided into stretches at a time.
CHUNK = 1 << 21
#: Stretches whose strings are put in suffix order together.
BLOCK = 2000
#: Neighbouring strings that are first compared between blocks by what they have in common.
NEIGHBOURS = 14
#: Rows that a task holds before it hands them on.
HELD_ROWS = 20_000
_GRAM = 8


def _window(length: int) -> int:
    """Positions among which each string of ``length`` bytes picks its own: nearly half its length."""
    return max(1, (length - _GRAM) // 2)


def stretches(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First string, number of strings and picked position of every stretch of a text, chunk by chunk."""
    window, strings = _window(length), len(data) - length + 1
    for first in range(0, strings, CHUNK):
        count = min(CHUNK, strings - first)
        grams = np.ndarray(count + window, "<u8", data, first, (1,))
        hashes = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        # A run of one character is picked only where there is nothing else.
        hashes = np.where(grams[:-1] == grams[1:], np.uint64(2 ** 64 - 1), hashes[:-1])
        # The low bits hold the position, so that the first of equal hashes is the smallest.
        least = (hashes & ~np.uint64(2 * CHUNK - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:len(least) - step], least[step:])
            width += step
        picked = (least[:count] & np.uint64(2 * CHUNK - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(picked, prepend=-1))
        yield starts + first, np.diff(starts, append=count), picked[starts] + first


def _stretch_rows(length: int):
    """Rows of stretches: digests of the picked position's surroundings and of the whole stretch."""
    common = length - _window(length) + 1

    def digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(data[i:j]) for i, j in zip(starts.tolist(), ends.tolist())),
                           np.uint64, len(starts)).view(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i, text in enumerate(batch.column(2)):
                data = text.as_py()
                for starts, counts, picked in stretches(data, length):
                    near = digests(data, picked, picked + common)
                    whole = digests(data, starts, starts + counts - 1 + length)
                    # Text that repeats itself at once, such as a long line, gives one row.
                    new = np.flatnonzero(np.diff(near, prepend=~near[:1]) | np.diff(whole, prepend=~whole[:1]))
                    held.append((np.full(len(new), i), starts[new], counts[new], picked[new],
                                 np.diff(new, append=len(near)), near[new], whole[new]))
                    size += len(new)
                if held and (size > HELD_ROWS or i == batch.num_rows - 1):
                    row, *columns = map(np.concatenate, zip(*held))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                        *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64())))],
                        ["doc_id", "digest", "start", "strings", "picked", "times", "near", "whole"])
                    held, size = [], 0
    return rows


def suffix_ranks(text: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Rank of every position by its next bytes, and how many bytes: at least half of ``length``.

    Ranks by some bytes give ranks by twice or three times as many, as three small ranks fit a number.
    """
    width = _GRAM if length >= _GRAM else 1
    padded = np.append(text, np.zeros(width, np.uint8))
    key = np.zeros(len(text), np.uint64)
    for i in range(width):
        key = (key << np.uint64(8)) | padded[i:i + len(text)]
    while True:
        ranks = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        if 2 * width >= length:
            return ranks, width
        times, bits = (3, 21) if len(text) < 1 << 21 and 3 * width <= length else (2, 32)
        key = ranks.copy()
        for shift in range(width, times * width, width):
            key <<= np.uint64(bits)
            key[:max(len(key) - shift, 0)] |= ranks[shift:]
        width *= times


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each of the distinct ``values``, or -1."""
    found = np.arange(len(values)) - 1
    wrong = np.flatnonzero((found >= 0) & (values[found] > values))
    while len(wrong):
        found[wrong] = found[found[wrong]]
        wrong = wrong[(found[wrong] >= 0) & (values[found[wrong]] > values[wrong])]
    return found


def has_previous_factor(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the string of ``length`` bytes at each rising position ``at`` also starts at an earlier, at a later one.

    In suffix order, the longest match before a position is with the nearest smaller position on
    either side, and the longest match after it with the nearest larger one.
    """
    ranks, width = suffix_ranks(text, length)
    prefix = (ranks[at] << np.uint64(32)) | ranks[at + length - width]
    order = np.argsort(prefix, kind="stable")
    prefix = prefix[order]

    def matched(positions: np.ndarray) -> np.ndarray:
        before = previous_smaller(positions)
        after = len(at) - 1 - previous_smaller(positions[::-1])[::-1]
        found = np.empty(len(at), bool)
        found[order] = ((before >= 0) & (prefix[before] == prefix)) | (
            (after < len(at)) & (prefix[np.minimum(after, len(at) - 1)] == prefix))
        return found

    return matched(at[order]), matched(-at[order])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of stretches, as many as fit a block at a time."""
    for table in whole_groups(batches, "block"):
        ends = np.append(np.flatnonzero(np.diff(table.column("block").to_numpy())) + 1, len(table))
        start = 0
        while start < len(table):
            next_end, last_fitting = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + BLOCK, "right") - 1
            end = int(ends[max(next_end, last_fitting)])
            yield table.slice(start, end - start).combine_chunks()
            start = end


def _compare(length: int, keep_first: bool):
    """Runs of repeated strings of each block; of groups dealt over blocks also the digests of all different strings."""
    def compare(table: pa.Table) -> pa.RecordBatch:
        texts = [text.as_py() for text in table.column("text")]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        data, counts = b"".join(texts), sizes - length + 1
        row = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(sizes) - sizes, counts) + within
        text = np.frombuffer(data, np.uint8)
        earlier, later = has_previous_factor(text, at, length)
        repeated = earlier if keep_first else earlier | later
        first = np.flatnonzero(repeated & ((within == 0) | ~np.roll(repeated, 1)))
        last = np.flatnonzero(repeated & (np.roll(within == 0, -1) | ~np.roll(repeated, -1)))
        # What stands alone in a block of a split group, by distance from the picked position.
        alone = np.flatnonzero(~earlier & table.column("split").to_numpy()[row])
        picked = np.cumsum(sizes) - sizes + table.column("picked").to_numpy() - table.column("start").to_numpy()
        part = (picked[row[alone]] - at[alone]) // NEIGHBOURS
        new = np.flatnonzero((np.diff(row[alone], prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        bounds = [(p - k * NEIGHBOURS, p - (k + 1) * NEIGHBOURS + 1 + length)
                  for p, k in zip(picked[row[alone[new]]].tolist(), part[new].tolist())]
        ends = pa.array(np.append(new, len(alone)), pa.int32())
        starts = table.column("start").to_numpy()[row] + within
        strings = pa.StructArray.from_arrays([
            pa.array(starts[alone]), pa.array([xxhash.xxh3_128_digest(data[i:i + length]) for i in at[alone].tolist()], pa.binary())],
            ["start", "string"])
        chosen = np.concatenate((first, alone[new]))
        taken = pa.array(row[chosen])
        nothing = [None] * len(first)
        return pa.RecordBatch.from_pydict({
            "doc_id": table.column("doc_id").combine_chunks().take(taken),
            "digest": table.column("digest").combine_chunks().take(taken), "start": starts[chosen],
            "strings": np.concatenate((last - first + 1, np.zeros(len(new), np.int64))),
            "common": pa.array(nothing + [xxhash.xxh3_128_digest(data[i:j]) for i, j in bounds], pa.binary()),
            "alone": pa.concat_arrays([pa.nulls(len(first), pa.list_(strings.type)), pa.ListArray.from_arrays(ends, strings)])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            yield compare(table)
    return run


def _cut(length: int):
    """The bytes of each wanted stretch of a text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                data = batch.column(2)[i].as_py()
                start, strings, picked, near = batch.column(3)[i].values.flatten()
                same = pa.array(np.full(len(start), i))
                held.append(pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(same), "digest": batch.column(1).take(same), "start": start,
                    "picked": picked, "near": near,
                    "text": pa.array([data[s:s + n - 1 + length] for s, n in zip(start.to_pylist(), strings.to_pylist())],
                                     pa.binary())}))
                size += len(start)
                if size > HELD_ROWS or i == batch.num_rows - 1:
                    yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                    held, size = [], 0
    return cut


def _with_texts(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found in a text to the text again."""
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "digest": "_digest"})
    return texts.join(found, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")), how)


def repeated_strings(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Strings of ``length`` bytes that also start elsewhere, or with ``keep_first`` also start earlier.

    ``texts`` has ``doc_id``, the bytes of the ``text`` and its ``digest``. Returns ``doc_id``,
    ``digest``, the ``start`` of a run of such strings and the number of ``strings``; runs may overlap.
    """
    place = f"doc_id {dict(texts.dtypes)['doc_id']}, digest long, start long"
    here = F.struct("doc_id", "digest", "start")
    columns = ["doc_id", "digest", "start", "strings"]

    found = texts.where(F.octet_length("text") >= length).select("doc_id", "digest", "text").mapInArrow(
        _stretch_rows(length), f"{place}, strings int, picked long, times int, near long, whole long")
    shared = (found.groupBy("near").agg(F.sum("times").alias("n"), (F.min("whole") != F.max("whole")).alias("differs"))
              .where("n > 1").select("near", "differs"))
    found = stable(found.join(shared, "near"))

    wholes = stable(found.groupBy("near", "whole").agg(
        F.sum("times").alias("n"), F.min(F.struct("doc_id", "digest", "start", "strings", "picked")).alias("first"),
        F.first("differs").alias("differs")))
    copies = found.join(wholes.where("n > 1").select("near", "whole", "first"), ["near", "whole"])
    is_first = here == F.struct("first.doc_id", "first.digest", "first.start")
    kept = F.when(is_first, F.col("strings")).otherwise(0) if keep_first else F.lit(0)
    copies = copies.select("doc_id", "digest", (F.col("start") + kept).alias("start"),
                           (F.col("strings") * F.col("times") - kept).cast("long").alias("strings")).where("strings > 0")

    partly = wholes.where("differs").select("near", "first.*")
    wanted = partly.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "strings", "picked", "near")).alias("wanted"))
    cut = _with_texts(texts, wanted, "inner").select("doc_id", "digest", "text", "wanted").mapInArrow(
        _cut(length), f"{place}, picked long, near long, text binary")
    large = stable(partly.groupBy("near").count().where(F.col("count") > BLOCK)
                   .select("near", F.ceil(F.col("count") / BLOCK).alias("parts")))
    part = F.pmod(F.xxhash64("digest", "start"), F.col("parts"))
    compared = stable(
        cut.join(large, "near", "left")
        .select("doc_id", "digest", "start", "picked", "text", F.col("parts").isNotNull().alias("split"),
                F.xxhash64("near", F.coalesce(part, F.lit(0))).alias("block"))
        .repartition("block").sortWithinPartitions("block", "doc_id", "digest", "start")
        .mapInArrow(_compare(length, keep_first), f"{place}, strings long, common binary, alone array<struct<start: long, string: binary>>"))

    apart = compared.where("common is not null")
    apart = (apart.join(apart.groupBy("common").count().where(F.col("count") > 1).select("common"), "common")
             .select("doc_id", "digest", F.explode("alone").alias("own"))
             .select("doc_id", "digest", "own.*", F.lit(1).cast("long").alias("strings")))
    across = apart.join(apart.groupBy("string").agg(F.count("start").alias("n"), F.min(here).alias("first"))
                        .where("n > 1"), "string")
    if keep_first:
        across = across.where(here != F.col("first"))
    return (copies.unionByName(compared.where("common is null").select(columns))
            .unionByName(across.select(columns)))


def _remove(length: int):
    """What is left of each text without its repeated strings."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for i in range(batch.num_rows):
                data = batch.column(1)[i].as_py()
                runs = batch.column(2)[i].values
                sizes.append(len(data))
                if runs is None:
                    removed.append(0)
                    spans.append(0)
                    kept.append(data)
                    continue
                start, strings = (c.to_numpy() for c in runs.flatten())
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + strings - 1 + length, -1)
                stays = np.cumsum(change[:-1]) == 0
                removed.append(len(data) - int(stays.sum()))
                spans.append(int((np.diff(stays.astype(np.int8), prepend=1) < 0).sum()))
                kept.append(np.frombuffer(data, np.uint8)[stays].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return remove


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that stands elsewhere in ``docs`` too.

    With ``keep_first`` the first copy of a passage stays, by ``doc_id`` and then by position. Texts
    are compared as UTF-8 as they came in, and matches never cross documents; copies may overlap.
    Returns for each row of ``docs`` its ``doc_id``, ``n_bytes``, ``n_removed``, the number of separate
    runs removed ``n_spans`` and the remaining bytes ``kept``.

    A null text counts as empty. Repeated rows are copies of one another, except that the first copy
    stays in each of them.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).withColumn(
        "digest", F.xxhash64("text"))
    runs = repeated_strings(texts, length, keep_first).groupBy("doc_id", "digest").agg(
        F.collect_list(F.struct("start", "strings")).alias("runs"))
    return _with_texts(texts, runs, "left").select("doc_id", "text", "runs").mapInArrow(
        _remove(length), f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")
