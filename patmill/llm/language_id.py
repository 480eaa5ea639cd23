"""Language of texts by a string kernel on n-grams and kernel ridge regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places that n-grams are hashed to.
PLACES = 1 << 15
#: Name of the language of texts without letters.
UNKNOWN = "und"
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def presence(text: str, row: np.ndarray, longest: int = 3) -> None:
    """Set ``row`` to 1 where an n-gram of 1 to ``longest`` bytes of the text is hashed to."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(_LETTERS), np.uint8)
    for start in range(0, len(data), 1 << 20):
        letters = data[start:start + (1 << 20) + longest - 1].astype(np.uint32)
        grams = letters
        for n in range(1, longest + 1):
            if n > 1:
                grams = grams[:-1] * np.uint32(2_654_435_761) + letters[n - 1:] * np.uint32(40_503)
            row[(grams * np.uint32(2_246_822_519) + np.uint32(n)) >> np.uint32(17)] = 1


def fit(present: np.ndarray, languages: list[str], landmarks: int = 300, ridge: float = 0.1) -> np.ndarray:
    """Weights (places by languages) of one kernel ridge regression per language against the rest.

    The kernel of two texts is the number of n-grams both have, over the root of the product of
    their numbers. Nyström's method expresses it by the kernels with ``landmarks`` of the texts. As
    these are linear in the n-grams, the weights of the landmarks are summed per n-gram once.
    """
    names = sorted(set(languages))

    def scaled(rows: np.ndarray) -> np.ndarray:
        return rows / np.sqrt(rows.sum(axis=1, keepdims=True, dtype=np.float32).clip(1))

    chosen = scaled(present[np.linspace(0, len(present) - 1, min(landmarks, len(present))).astype(int)])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    # A few rows at a time, as the scaled ones take four times the memory.
    features = np.concatenate([scaled(present[i:i + 256]) @ chosen.T for i in range(0, len(present), 256)]) @ project
    wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    weights = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ wanted)
    return (chosen.T @ (project @ weights)).astype(np.float32)


def train(labelled: DataFrame, sample: int = 2000) -> tuple[list[str], np.ndarray]:
    """Learn from about ``sample`` rows of ``text`` and ``lang``, as many of each language.

    Rows are chosen by the hash of ``doc_id``; only their n-grams reach the driver, as 4 KB each.
    Rows without text or language are not used. Without any row, nothing is learned.
    """
    usable = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((PLACES, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / len(counts) / n)])

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        made = []
        for text in texts:
            presence(text, row := np.zeros(PLACES, np.uint8))
            made.append(np.packbits(row).tobytes())
        return pd.Series(made)

    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = (usable.where(drawn < F.element_at(share, F.col("lang")))
            .select(F.xxhash64("doc_id").alias("order"), "lang", packed("text").alias("present"))).collect()
    if not rows:
        return [], np.zeros((PLACES, 0), np.float32)
    rows.sort(key=lambda r: (r["order"], r["lang"]))
    present = np.unpackbits(np.frombuffer(b"".join(bytes(r["present"]) for r in rows), np.uint8)).reshape(len(rows), -1)
    languages = [r["lang"] for r in rows]
    return sorted(set(languages)), fit(present, languages)


def language_of(text: Column, names: list[str], weights: np.ndarray) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

    A text that is null or has no letters is ``und`` with score 0. Equal scores give the language
    that comes first in the alphabet. Every text is read whole.
    """
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for start in range(0, len(texts), 64):
            some = ["" if x is None else x for x in texts.iloc[start:start + 64]]
            present = np.zeros((len(some), PLACES), np.float32)
            for value, row in zip(some, present):
                presence(value, row)
            output = present @ shared.value / np.sqrt(present.sum(axis=1, keepdims=True).clip(1))
            odds = np.exp(4 * (output - output.max(axis=1, keepdims=True, initial=-9)))
            for value, row in zip(some, odds):
                known = bool(names) and any(map(str.isalpha, value))
                langs.append(names[int(row.argmax())] if known else UNKNOWN)
                scores.append(float(row.max() / row.sum()) if known else 0.0)
        return pd.DataFrame({"lang": langs, "score": scores})

    return classify(text.cast("string"))
