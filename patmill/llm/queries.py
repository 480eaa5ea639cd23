"""Jobs over a folder of tables, each applying one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.llm import (
    block_labeller, bpe, class_model, decontaminate, language_id, pivot_index, quality, repeats, simhash,
    spelling, token_counts, url_trust, whitening)
from patmill.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point in nearly the same direction, to keep one of each."""
    return pivot_index.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token IDs and of the bytes they decode to, to audit tokenised shards."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.decode_documents(bpe.encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, to keep one of each group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, cache_dir: str | None = None) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 2,048 tokens.

    Counts are kept in ``cache_dir``; without one the run starts a new cache in the shared folder.
    """
    counts = token_counts.token_counts(
        _table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"),
        cache_dir or fresh_path(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def is_held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fifth."""
    docs, held_out = _table(spark, folder, "documents"), is_held_out(5, 0)
    names, weights = language_id.train(docs.where(~held_out))
    found = language_id.language_of(F.col("text"), names, weights)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it passes for its language."""
    docs = _table(spark, folder, "documents")
    return quality.scored(docs, quality.train(docs, _table(spark, folder, "labels"))).drop("key")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, to keep test questions out of the training data."""
    return decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class model of all but the held-out seventh."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", is_held_out(7, 2).alias("held_out"))
    return class_model.score(docs, *class_model.train(docs.where("not held_out")))


#: Verdicts by host and start of path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, by rule or by the standing of its host."""
    return url_trust.judge(_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without what surrounds the article."""
    return block_labeller.extract(_table(spark, folder, "pages"))


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The more frequent spelling of every word, on texts with a known share of added slips."""
    return spelling.variants(spelling.word_counts(_table(spark, folder, "documents"), reader=spelling.with_slips))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors in four uncorrelated coordinates of equal variance, with checks of the fit."""
    return whitening.whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand more than once."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"), length=400, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
