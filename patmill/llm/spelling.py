"""Spelling variants: every word points to the much more frequent word that differs in one character.

Words within one edit are found with asymmetric chunks. The shorter word contributes two disjoint
chunks, its first and its last half; the longer one contributes its positional grams of that length.
One edit leaves one of the two chunks whole. A chunk before the edit keeps its place, and one after it
moves by the difference in length, which is 0 or 1, so only the longer word's first and last gram can
match. Common halves such as frequent endings would bring too many words together. The same argument
therefore holds once more for the rest of the word: one of its own two chunks is whole as well and
joins the key. Words that share a key are then compared in full.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.llm.words import pieces
from patmill.session import stable

#: A task hands on its counts when it holds this many different words.
HELD_WORDS = 200_000


def as_written(doc_id: int | None) -> Callable[[str], str]:
    """Reads each run of letters as it stands in the document."""
    return lambda run: run


def with_slips(doc_id: int | None) -> Callable[[str], str]:
    """Leaves out one character of about one run in 97, always the same one for a document and a run.

    Gives texts a known share of misspelt words, to see how many of them find their right form.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())

    def read(run: str) -> str:
        h = zlib.crc32(run.encode(), start)
        if h % 97:
            return run
        at = h % len(run)
        return run[:at] + run[at + 1:]
    return read


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3,
                reader: Callable[[int | None], Callable[[str], str]] = as_written) -> DataFrame:
    """Words of all texts with their number of occurrences: columns ``word`` and ``n``.

    A word is a run of Latin letters, of which only A-Z are lower-cased, as the ``reader`` of its
    document reads it; a reader may shorten runs. Words of fewer than ``min_length`` characters or
    ``min_count`` occurrences are left out. Null texts have no words; repeated rows count each time.
    """
    runs = re.compile(f"[A-Za-z\u00C0-\u00FF]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}

        def hand_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.string()),
                                               "n": pa.array(list(held.values()), pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                read = reader(doc_id)
                for piece in pieces(text.as_py() or b""):
                    for run, n in Counter(runs.findall(piece.lower().decode())).items():
                        word = read(run)
                        if len(word) >= min_length:
                            held[word] = held.get(word, 0) + n
                    if len(held) >= HELD_WORDS:
                        yield hand_on()
                        held.clear()
        yield hand_on()

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced character.

    ``words`` has one row per ``word`` with its ``n``. Each pair is returned once, as ``a``, ``a_n``,
    ``b`` and ``b_n``.
    """
    size = F.length("word")

    def keys(of: F.Column) -> F.Column:
        """The whole parts that a word of ``of`` characters, or one character more, keeps after an edit."""
        half = F.floor(of / 2)
        rest = F.floor((of - half) / 2)
        parts = [(half + rest, F.lit(0)), (half, rest), (rest, half), (F.lit(0), half + rest)]
        return F.array(*[
            F.struct(of.alias("of"), F.lit(i).alias("part"),
                     F.concat(F.left("word", start), F.right("word", end)).alias("chunks"))
            for i, (start, end) in enumerate(parts)])

    shorter = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(keys(size)).alias("key"))
    longer = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"),
                          F.explode(F.concat(keys(size), keys(size - 1))).alias("key"))
    once = (F.length("b") > F.length("a")) | (F.col("a") < F.col("b"))
    return (shorter.select("a", "a_n", "key.*").join(longer.select("b", "b_n", "key.*"), ["of", "part", "chunks"])
            .where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Follow ``word`` to ``form`` to the end: columns ``word`` and ``root``.

    Each step at least doubles the number of occurrences, of which there are at most ``most``. The
    distance followed doubles with every join.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2.0, math.log2(max(most, 2)))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stable(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return roots


def variants(words: DataFrame) -> DataFrame:
    """The more frequent form of every word, and the form at the end of the chain.

    ``words`` has one row per ``word`` with its number of occurrences ``n``. ``form`` is the most
    frequent near word (of equally frequent ones the first in code-point order) if it occurs at least
    twice as often, else null; ``form_n`` is its number of occurrences. ``root`` is where the forms
    lead, the word itself if it has none. ``n_near`` counts the near words.
    """
    words = stable(words.select("word", "n"))
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("less"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("less"), F.col("a").alias("near")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    found = stable(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form is not null"), words.agg(F.max("n")).first()[0] or 0)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
