"""Token counts of documents, kept in a cache by content and tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from patmill.llm.words import pieces
from patmill.session import stable

#: Distinct words whose counts a task remembers at a time.
REMEMBERED = 500_000


@cache
def _counter(tokenizer_file: str):
    """A function that counts a text's tokens, and whether it may be applied word by word."""
    if tokenizer_file.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        return lambda text: len(model.encode(text, num_threads=1)), False
    import tokenizers
    model = tokenizers.Tokenizer.from_file(tokenizer_file)
    model.no_truncation()
    model.no_padding()
    return lambda text: len(model.encode(text, add_special_tokens=False).ids), _drops_space(model)


def _drops_space(model) -> bool:
    """Whether white space only separates tokens, so that words can be counted one by one."""
    def ids(text: str) -> list[int]:
        return model.encode(text, add_special_tokens=False).ids

    return ids(" a \t\n b, ") == ids("a") + ids("b,") and not ids(" \n ")


def count_tokens(text: bytes, tokenizer_file: str, known: dict[bytes, int]) -> int:
    """Number of tokens of a whole text; ``known`` keeps the counts of words seen before."""
    count, by_word = _counter(tokenizer_file)
    if not by_word:
        return count(text.decode())
    total = 0
    for piece in pieces(text):
        for word in piece.split():
            if (n := known.get(word)) is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = count(word.decode())
            total += n
    return total


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of the tokenizer's file, under which its counts are stored."""
    return hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()


def _stored(cache_dir: str, like: DataFrame) -> DataFrame:
    """Counts in the cache; none if it has not been written yet."""
    spark = like.sparkSession
    try:
        return spark.read.schema("version string, content binary, n_tokens long").parquet(cache_dir)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], "version string, content binary, n_tokens long")


def token_counts(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Texts are looked up in ``cache_dir`` by the digest of their content, with runs of ASCII white
    space as one space where the tokenizer ignores them, and the digest of the tokenizer's file.
    Only distinct texts that are missing there are encoded, and their counts are appended. Begin
    and end tokens are not added, nothing is cut off or padded. Null and empty texts count 0 of
    both. Repeated rows stay; an empty table gives an empty result.

    The cache is appended by Spark's Parquet writer, which publishes files when the job commits.
    Counts that two runs append at the same time are equal, and one of them is read.
    """
    version, by_word = tokenizer_version(tokenizer_file), _counter(tokenizer_file)[1]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = F.trim(F.regexp_replace(text, r"[\x20\t-\r]+", " ")) if by_word else text
    read = docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.unhex(F.sha2(content.cast("binary"), 256)).alias("content"))
    wanted = stable(read.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content"))

    def known() -> DataFrame:
        return (_stored(cache_dir, docs).where(F.col("version") == version)
                .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered: dict[bytes, int] = {}
        for batch in batches:
            counts = [count_tokens(x.as_py(), tokenizer_file, remembered) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    missing = (read.select("content", F.col("text").cast("binary").alias("text"))
               .dropDuplicates(["content"]).join(known(), "content", "left_anti"))
    (missing.mapInArrow(counted, "content binary, n_tokens long")
     .select(F.lit(version).alias("version"), "content", "n_tokens")
     .write.mode("append").parquet(cache_dir))
    return wanted.join(stable(known()), "content").select("doc_id", "n_bytes", "n_tokens")
