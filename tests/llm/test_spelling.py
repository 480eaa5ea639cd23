"""Spelling variants against a comparison of every word with every other."""

import random

import pytest
from pyspark.sql import functions as F

from patmill.llm import spelling


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if within_one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None

    def root(word):
        while form[word] is not None:
            word = form[word]
        return word
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_forms_equal_a_comparison_of_all_words(spark, seed):
    rng = random.Random(seed)
    # Made-up words of few letters, so that many are near one another and counts tie.
    counts = {"".join(rng.choices("abéz", k=rng.randint(2, 7))): rng.choice([3, 3, 6, 7, 12, 25, 50, 1000])
              for _ in range(400)}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(counts)


def test_a_long_chain_of_forms_leads_to_its_end(spark):
    words = ["aaaaaaaaaaaaaaaaaa"[:i] + "bbbbbbbbbbbbbbbbbb"[i:] for i in range(19)]
    rows = [(word, 3 * 2 ** i) for i, word in enumerate(words)]
    found = {r.word: r.root for r in spelling.variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {word: words[-1] for word in words}


def test_words_of_odd_texts(spark):
    texts = ["Crème crème CRÈME naïve-naïve", None, "", "12 ½ ×word× 漢字 words", "abcde " * 3, "abcd " * 9, "Words\tWORDS"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    docs = docs.unionByName(docs.where("doc_id = 6")).withColumn("n", F.lit(None))
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    # Only A-Z are lower-cased, and the multiplication sign counts as a letter of its range.
    assert found == {"abcde": 3, "words": 5}
    assert {r.word for r in spelling.word_counts(docs, min_count=1).collect()} == {
        "crème", "crÈme", "naïve", "×word×", "words", "abcde"}


def test_slips_are_the_same_for_every_occurrence(spark):
    import zlib
    text = " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(600))
    docs = spark.createDataFrame([(7, text), (None, text)], "doc_id long, text string")
    expected = {}
    for doc_id in ("7", ""):
        for run in text.split():
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] = expected.get(run, 0) + 1
    found = {r.word: r.n for r in spelling.word_counts(docs, min_count=1, reader=spelling.with_slips).collect()}
    assert found == expected and len(found) > len(set(text.split()))


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variants(spelling.word_counts(docs)).count() == 0
