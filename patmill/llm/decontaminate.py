"""Benchmark passages in documents: random-walk embedding, bit sampling and exact edit distance."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.llm.words import pieces

#: Steps of the random walk that is sampled; also the fewest words of an item that is found with edits.
STEPS = 9
#: Independent repetitions. Each finds an item with a fifth of its words edited about every third time.
REPEATS = 14
#: Further repetitions for items of fewer words than ``SHORT``, where an edit hits the sampled words more often.
MORE, SHORT = 26, 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_FOUND = "array<struct<item_id: bigint, start: int, words: int, edits: int>>"


def word_keys(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text, without ASCII punctuation and upper case."""
    lists = [piece.translate(_PLAIN).split() for piece in pieces(text or b"")]
    return np.concatenate([np.zeros(0, np.uint64), *(np.fromiter(map(crc32, x), np.uint64, len(x)) for x in lists)]) * _MIX


def edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest words to insert, delete or replace to turn ``item`` into a part of ``text``, and that part's end."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(i, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min()), int(row.argmin())


class Finder:
    """Finds a bounded set of items in texts.

    The walk reads a text from a given word and, at each step, moves on by one word or stays, as a
    random bit of the word under it says. Two texts with few edits between them come to walk in
    step again after an edit, so that edit distance becomes Hamming distance of what the steps
    read. A repetition samples three of the steps; texts that agree there are compared exactly.
    It leaves out items where two of its steps read the same word, which common words would match.
    Items too short for the walk are looked up by the hash of their whole word sequence.
    """

    def __init__(self, items: list[tuple[int, bytes]], allowed: float, seed: int = 11):
        self.items = [(i, words) for i, text in items if len(words := word_keys(text))]
        self.allowed, rng, self.walks = allowed, np.random.default_rng(seed), []
        sizes = np.array([len(words) for _, words in self.items], np.int64)
        for repeat in range(REPEATS + MORE):
            some = np.flatnonzero((sizes >= STEPS) & ((sizes < SHORT) | (repeat < REPEATS)))
            if not len(some):
                continue
            shifts = rng.integers(8, 64, STEPS).astype(np.uint64)
            second, third = int(rng.integers(2, 5)), int(rng.integers(5, STEPS))
            starts = (rng.random(len(sizes)) * (sizes - STEPS + 1)).astype(np.int64)
            rows = []
            for number in some:
                words, at = self.items[number][1], starts[[number]]
                one = self._walk(words, at, shifts[:second])
                two = self._walk(words, one, shifts[second:third])
                rows.append((*self._keys(words, at, one, two)[:, 0], len({int(at[0]), int(one[0]), int(two[0])}) == 3))
            keys, usable = np.array([r[:3] for r in rows]), np.array([r[3] for r in rows])
            order = np.flatnonzero(usable)
            order = order[np.argsort(keys[order, 2], kind="stable")]
            keys = keys[order]
            tables = [self._marked(column) for column in keys.T[:2]]
            self.walks.append((shifts, (second, third), tables, keys[:, 2], some[order], starts))
        self.verbatim = []
        for length in range(1, STEPS):
            if len(some := np.flatnonzero(sizes == length)):
                words = np.concatenate([self.items[number][1] for number in some])
                keys = self._sequence(words, np.arange(len(some)) * length, length)
                order = np.argsort(keys, kind="stable")
                self.verbatim.append((length, self._marked(words[::length]), keys[order], some[order]))

    @staticmethod
    def _marked(keys: np.ndarray) -> np.ndarray:
        """Table of the leading bits of some keys, to pass over most other keys."""
        table = np.zeros(1 << 20, bool)
        table[keys >> np.uint64(44)] = True
        return table

    @staticmethod
    def _sequence(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """Keys of the ``length`` words from each place."""
        keys = np.zeros(len(at), np.uint64)
        for step in range(length):
            keys = (keys + words[at + step]) * _MIX
        return keys

    @staticmethod
    def _walk(words: np.ndarray, at: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        for shift in shifts:
            at = at + ((words[at] >> shift) & np.uint64(1)).astype(np.int64)
        return at

    @staticmethod
    def _keys(words: np.ndarray, at: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Keys of the first one, two and three sampled words."""
        two = (words[at] + words[second] * np.uint64(3)) * _MIX
        return np.array([words[at], two, (two + words[third]) * _MIX])

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and the words where they may start."""
        first = (words[:len(words) - STEPS] >> np.uint64(44)).astype(np.int64)
        for shifts, steps, tables, keys, order, starts in self.walks:
            at = np.flatnonzero(tables[0][first])
            second = self._walk(words, at, shifts[:steps[0]])
            two = (words[at] + words[second] * np.uint64(3)) * _MIX
            near = tables[1][two >> np.uint64(44)]
            at, second, two = at[near], second[near], two[near]
            three = (two + words[self._walk(words, second, shifts[steps[0]:steps[1]])]) * _MIX
            low, high = np.searchsorted(keys, three), np.searchsorted(keys, three, side="right")
            while (some := low < high).any():
                at, low, high = at[some], low[some], high[some]
                yield order[low], at - starts[order[low]]
                low = low + 1

    def _copies(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items too short for the walk, and the first word of one copy in each text that holds them."""
        for length, first, keys, order in self.verbatim:
            at = np.flatnonzero(first[words[:max(0, ends[-1] - length + 1)] >> np.uint64(44)])
            text = np.searchsorted(ends, at, side="right")
            whole = at + length <= ends[text]
            at, text = at[whole], text[whole]
            found = self._sequence(words, at, length)
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
            while (some := low < high).any():
                at, text, low, high = at[some], text[some], low[some], high[some]
                one = np.unique(order[low] * len(ends) + text, return_index=True)[1]
                yield order[low[one]], at[one]
                low = low + 1

    def find(self, texts: list[bytes | None]) -> list[list[dict]]:
        """For each text the items it holds, with the best place of each."""
        found: list[dict[int, dict]] = [{} for _ in texts]
        parts, ends, size, first = [], [], 0, 0
        for i, text in enumerate(texts, 1):
            parts.append(word_keys(text))
            size += len(parts[-1])
            ends.append(size)
            if size > 1_000_000 or i == len(texts):
                if self.items and size:
                    self._verify(np.concatenate([*parts, np.zeros(2 * STEPS, np.uint64)]), np.array(ends), found[first:])
                parts, ends, size, first = [], [], 0, i
        return [[places[i] for i in sorted(places)] for places in found]

    def _verify(self, words: np.ndarray, ends: np.ndarray, found: list[dict[int, dict]]) -> None:
        made = [*self._candidates(words), *self._copies(words, ends)]
        if not made:
            return
        pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*made)], axis=1), axis=0)
        middle = pairs[:, 1] + np.array([len(self.items[i][1]) // 2 for i in pairs[:, 0]])
        for (number, at), text in zip(pairs.tolist(), np.searchsorted(ends, middle, side="right").tolist()):
            if text == len(ends):
                continue
            (item_id, item), begin, end = self.items[number], int(ends[text - 1]) if text else 0, int(ends[text])
            best = found[text].get(number)
            if best and not best["edits"]:
                continue
            allowed = int(self.allowed * len(item)) if len(item) >= STEPS else 0
            if at >= begin and at + len(item) <= end and (words[at:at + len(item)] == item).all():
                cost, start = 0, at
            else:
                low = max(begin, at - allowed)
                cost, stop = edits(item, words[low:min(end, at + len(item) + 2 * allowed)])
                start = max(begin, low + stop - len(item))
            if cost <= allowed and (not best or cost < best["edits"]):
                found[text][number] = {"item_id": item_id, "start": start - begin, "words": len(item), "edits": cost}


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in blocks of up to ``size`` bytes, or one item."""
    block, held = [], 0
    for row in benchmark.where("text is not null").select("item_id", F.lower("text").cast("binary")).toLocalIterator():
        block.append((row[0], bytes(row[1])))
        held += len(row[1])
        if held > size:
            yield block
            block, held = [], 0
    yield block


def passages(text: Column, items: list[tuple[int, bytes]], allowed: float) -> Column:
    """Array of the items found in a text column."""
    finder = SparkSession.active().sparkContext.broadcast(Finder(items, allowed))

    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series(finder.value.find([None if x is None else bytes(x) for x in texts]))

    return search(F.lower(text).cast("binary"))


def find_passages(docs: DataFrame, benchmark: DataFrame, allowed: float = 0.2, block: int = 1 << 24) -> DataFrame:
    """One row for each benchmark item that a document holds, in full but for a few edited words.

    Returns ``doc_id``, ``item_id``, ``start`` (word of the document), ``words`` (of the item) and
    ``edits``; up to the share ``allowed`` of the item's words may be inserted, deleted or replaced.
    Upper case and ASCII punctuation are ignored. Items of fewer than ``STEPS`` words are found
    where all their words stand unchanged; common phrases may hold them by chance, which ``words``
    tells. Items without a word are in no document, and null and empty texts hold nothing. A
    repeated document or item gives repeated rows.

    Items are searched for block by block, each block in one pass over all documents.
    """
    found = None
    for items in _blocks(benchmark, block):
        rows = docs.select("doc_id", F.explode(passages(F.col("text"), items, allowed)).alias("found")).select("doc_id", "found.*")
        found = rows if found is None else found.unionByName(rows)
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, allowed: float = 0.2, block: int = 1 << 24) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    for items in _blocks(benchmark, block):
        docs = docs.where(F.size(passages(F.col("text"), items, allowed)) == 0)
    return docs
