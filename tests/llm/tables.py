"""Small tables for the operator tests. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", extra=False):
    """A documents table with one row per text, numbered from 0 unless (doc_id, text) pairs are given."""
    pairs = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
    rows = [(i, t, lang, "web", len(t or "")) for i, t in pairs]
    docs = spark.createDataFrame(rows, DOCS)
    if extra:  # columns named like those the operators make themselves
        for name in ("print", "node", "component", "content", "count", "score", "n_tokens", "key", "a", "b"):
            docs = docs.selectExpr("*", f"'x' as {name}")
    return docs


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    """Random words, more often the early ones of a vocabulary."""
    pick = random.Random(seed)
    return " ".join(f"w{int(vocabulary * pick.random() ** 2)}" for _ in range(words))
