"""Near-duplicate texts by SimHash fingerprints and an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patmill.llm.links import connected_components, local_components, spread_groups, whole_groups
from patmill.llm.words import word_lists
from patmill.session import stable

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Rows of one index list that meet in one task at most, twice over.
BLOCK = 1024


def fingerprint(data: bytes | None, width: int = 4) -> int:
    """64-bit SimHash of a text's ``width``-word shingles, repeats included.

    A text of fewer words counts as one shingle; one without words has the fingerprint 0. A bit is
    set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    ones, total, words = np.zeros((8, 8), np.int64), 0, []

    def add(shingles: Iterator[bytes], count: int) -> None:
        nonlocal total
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones[:] += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
        total += count

    for more in word_lists(data):
        words += more
        if len(words) >= width:
            add(map(b" ".join, zip(*(words[i:] for i in range(width)))), len(words) - width + 1)
            words = words[len(words) - width + 1:]
    if not total and words:
        add(iter([b" ".join(words)]), 1)
    return int(np.packbits((2 * ones > total).ravel(), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and the fingerprint of ``text`` (as a signed long) for every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(hashed, "doc_id long, print long"))


def byte_triples() -> list[tuple[int, ...]]:
    """Triples of the 8 byte positions such that any 4 positions contain one of them.

    The positions fall into three classes; a triple lies within one class, or has two positions in
    one class and one in the next.
    """
    kept = []
    for triple in combinations(range(8), 3):
        sizes = [sum(p % 3 == c for p in triple) for c in range(3)]
        if 3 in sizes or any(sizes[c] == 2 and sizes[(c + 1) % 3] == 1 for c in range(3)):
            kept.append(triple)
    return kept


def _close(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Join each fingerprint with the smallest one that it reaches within the given groups."""
    for table in whole_groups(batches):
        meeting = table.column("meeting").to_numpy()
        prints, node = np.unique(table.column("print").to_numpy(), return_inverse=True)
        ends = np.append(np.flatnonzero(np.diff(meeting)) + 1, len(meeting))
        last = ends[np.searchsorted(ends, np.arange(len(meeting)), side="right")]
        root, at, step, found = np.arange(len(prints)), np.arange(len(meeting)), 1, []
        while len(at := at[at + step < last[at]]):
            a, b = node[at], node[at + step]
            differ = prints[a] ^ prints[b]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            close = (shared >= 8 - distance) & (np.bitwise_count(differ.view(np.uint64)) <= distance) & (a != b)
            if close.any():
                found.append((a[close], b[close]))
            step += 1
            if sum(len(x) for x, _ in found) > 1_000_000 or not step % 1000:
                found = [(np.arange(len(root)), _merged(root, found))]
        root = _merged(root, found)
        linked = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])


def _merged(root: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return local_components(len(root), *map(np.concatenate, zip(*found))) if found else root


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in up to ``distance`` (0 to 4) bits, also by way of others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    of the group, for every row of ``docs``. Null and empty texts have the fingerprint 0 and form a
    group. Repeated rows stay and belong together. A row without ``doc_id`` links its group but
    never names it. An empty table gives an empty result.

    Two fingerprints that differ in 4 bits agree in at least 4 of their 8 bytes. The index lists
    each distinct fingerprint under 20 triples of positional bytes, one of which such a pair must
    share; within a list the shared bytes are counted, and pairs with enough are compared bit by bit.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the index finds fingerprints that differ in 0 to 4 bits")
    prints = stable(fingerprints(docs, width))
    distinct = stable(prints.groupBy("print").agg(F.min("doc_id").alias("first")))

    def byte(position: int) -> F.Column:
        return F.shiftrightunsigned("print", 8 * position).bitwiseAND(F.lit(255))

    keys = [F.lit(i << 24) + byte(x) * 65536 + byte(y) * 256 + byte(z)
            for i, (x, y, z) in enumerate(byte_triples())]
    index = distinct.select("print", F.explode(F.array(*keys)).alias("bytes"))
    edges = (spread_groups(index, "bytes", "print", BLOCK).select("meeting", "print")
             .mapInArrow(lambda batches: _close(batches, distance), "a long, b long"))
    groups = connected_components(edges)
    named = stable(distinct.join(groups, F.col("print") == F.col("node"), "left")
                   .select("print", "first", F.coalesce("component", "print").alias("group")))
    first = stable(named.groupBy("group").agg(F.min("first").alias("component_id")))
    named = stable(named.join(first, "group").select(F.col("print").alias("_print"), "component_id"))
    return prints.join(named, F.col("print") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
