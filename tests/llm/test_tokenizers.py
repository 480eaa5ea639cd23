import os
import random
import re

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from patmill.llm import bpe, token_counts
from tests.llm.tables import documents, prose

ODD = [None, "", " ", "\n\n  x", "don't  stop\t\tnow ", "é ́x", "\x1c a\x1cb", "日本語 テキスト 123abc", "<|endoftext|> a<|startoftext|>b",
       "ΣΑΣ. ΣΑΣ", "a" * 3000, " " * 5000 + "x", "x" + "\n" * 3000, "🙂 " * 800, " a\u0085b　c", "İstanbul", "\x00"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_the_library_and_decodes_exactly(spark, folder, monkeypatch):
    monkeypatch.setattr(bpe.parts, "__defaults__", (50,))
    ranks = f"{folder}/byte_bpe_multi_50k.tiktoken"
    texts = [*ODD, prose(2000, 1).replace("w1", "\n\n w'll ")]
    for text in texts:
        expected = bpe.encoding(ranks).encode_ordinary(text or "")
        assert np.frombuffer(bpe.encode(text, ranks), "<u4").tolist() == expected
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, [*texts, texts[-1]], extra=True), ranks), ranks)
    assert {r.doc_id: bytes(r.decoded) for r in rows.collect()} == {
        i: (t or "").encode() for i, t in enumerate([*texts, texts[-1]])}
    assert bpe.encode_documents(documents(spark, []), ranks).count() == 0


def test_long_runs_of_white_space(folder, monkeypatch):
    ranks = f"{folder}/byte_bpe_multi_50k.tiktoken"
    for text in (" " * 1_200_000 + "x", "a" + "\n \u3000" * 400_000):
        assert bpe.decode(bpe.encode(text, ranks), ranks) == text.encode()
    monkeypatch.setattr(bpe, "LONG_SPACE", re.compile(bpe.SPACE + "{3,}"))
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices([" ", "\n", "\t", "\x85", "\x1c", "\u3000", "a", "é", "1", ".", "'s"], k=rng.randint(0, 40)))
        expected = bpe.encoding(ranks).encode_ordinary(text)
        assert np.frombuffer(bpe.encode(text, ranks), "<u4").tolist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, folder, scratch, name):
    path = f"{folder}/{name}"
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(model.encode(text))
    else:
        model = tokenizers.Tokenizer.from_file(path)
        count = lambda text: len(model.encode(text, add_special_tokens=False).ids)
    texts = [*ODD, "a  b", "a b", " a\nb ", prose(500, 2), prose(500, 2)]
    docs = documents(spark, texts, extra=True)
    expected = {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)}
    for _ in range(2):  # the second time from the cache
        rows = token_counts.token_counts(docs, path, f"{scratch}/cache").collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == expected


def test_only_missing_texts_are_encoded(spark, folder, scratch):
    path, cache = f"{folder}/word_bpe_49k.json", f"{scratch}/cache"
    token_counts.token_counts(documents(spark, ["a b", "a  b", "c", None]), path, cache).collect()
    assert spark.read.parquet(cache).count() == 3
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(70).cast("long")).write.parquet(f"{scratch}/marked")
    rows = token_counts.token_counts(documents(spark, ["c", "new words"]), path, f"{scratch}/marked").collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {0: 70, 1: 2}
    assert token_counts.token_counts(documents(spark, []), path, cache).count() == 0
