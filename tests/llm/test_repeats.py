"""Removal of repeated passages against a count of every string."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patmill.llm import repeats


def plain(texts: list[bytes], length: int, keep_first: bool) -> list[tuple]:
    """Texts in order of their documents, with every string counted."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            if string in seen if keep_first else counts[string] > 1:
                gone[i:i + length] = b"\1" * length
            seen.add(string)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def check(spark, texts: list[str], length: int, keep_first: bool):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit("x"))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeats.remove_repeats(rows, length, keep_first).collect()}
    assert [found[i] for i in range(len(texts))] == plain([t.encode() for t in texts], length, keep_first)


def words(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("abcdefgé \n") for _ in range(n))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("seed", range(3))
def test_removes_what_a_count_of_all_strings_finds(spark, seed, keep_first):
    rng = random.Random(seed)
    passages = [words(rng, rng.randint(20, 150)) for _ in range(12)]
    texts = ["".join(rng.choice(passages)[rng.choice([0, 0, 3]):] if rng.random() < .4 else words(rng, rng.randint(0, 60))
                     for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts += [texts[1], texts[2], texts[2] + "x", "y" + texts[3], "a" * 300, "ab" * 100, "aaab" * 60, "a" * 40]
    check(spark, texts, 40, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_one_passage_in_many_texts(spark, keep_first, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 20)
    rng = random.Random(8)
    passage, other = words(rng, 90), words(rng, 30)
    texts = [words(rng, 30) + passage + words(rng, 30) for _ in range(150)]
    texts += [other + passage, other + passage + "1", "2" + passage[:45], other]
    check(spark, texts, 40, keep_first)


def test_texts_longer_than_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 64)
    rng = random.Random(3)
    long = words(rng, 1500)
    check(spark, [long, long[200:700], long + long[:100], " " * 500], 40, True)


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "passage " * 5), (None, "passage " * 5), (2, "passage " * 5), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((str(r.doc_id), bytes(r.kept).decode(), r.n_removed)
                  for r in repeats.remove_repeats(docs, 40, keep_first=True).collect())
    assert left == [("1", "", 0), ("1", "", 0), ("2", "", 40), ("3", "short", 0)] + [("None", "passage " * 5, 0)] * 2
    assert sum(r.n_removed for r in repeats.remove_repeats(docs, 40, keep_first=False).collect()) == 120
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_order_and_nearest_smaller_values():
    rng = np.random.default_rng(2)
    values = rng.permutation(200)
    assert repeats.previous_smaller(values).tolist() == [
        max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(200)]
    text = rng.integers(97, 99, 300).astype(np.uint8)
    at, data = np.arange(300 - 12 + 1), text.tobytes()
    strings = [data[i:i + 12] for i in at]
    earlier, later = repeats.has_previous_factor(text, at, 12)
    assert earlier.tolist() == [s in strings[:i] for i, s in enumerate(strings)]
    assert later.tolist() == [s in strings[i + 1:] for i, s in enumerate(strings)]
