"""Byte-level BPE token IDs of whole texts, and the bytes they stand for."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern never matches across the start of a run of white space, so a text may be cut there.
_CUT = re.compile(r"(?<=\S)[ \n]")
#: White space as the split pattern understands it.
SPACE = "[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
#: Runs of white space that the split pattern is not given: it stops on very long ones.
LONG_SPACE = re.compile(SPACE + "{10000,}")


@cache
def encoding(rank_file: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a local rank file (a base64 token and its rank on each line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = 1 << 18) -> Iterator[str]:
    """Cut a text where no token can span the cut, every ``size`` characters or later."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def matches(part: str) -> Iterator[tuple[str, bool]]:
    """Cut a text around its very long runs of white space; the flag tells that a piece is one match of the pattern.

    A run is one match, but for its last character where more text follows.
    """
    start = 0
    for run in LONG_SPACE.finditer(part):
        end = run.end() - (run.end() < len(part))
        yield part[start:run.start()], False
        yield part[run.start():end], True
        start = end
    yield part[start:], False


def encode(text: str | None, rank_file: str) -> bytes:
    """Token IDs of a text as little-endian unsigned 32-bit integers; empty for null."""
    return b"".join(
        encoding(rank_file, "(?s:.+)" if whole else PATTERN).encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes()
        for part in parts(text or "") for piece, whole in matches(part))


def decode(ids: bytes | None, rank_file: str) -> bytes:
    """The bytes that packed token IDs stand for; they need not be valid UTF-8."""
    return encoding(rank_file).decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())


def _with(batch: pa.RecordBatch, column: int, name: str, change) -> Iterator[pa.RecordBatch]:
    """Each row with one more binary column, in batches of bounded size."""
    start, size, made = 0, 0, []
    for i, value in enumerate(batch.column(column), 1):
        made.append(change(value.as_py()))
        size += len(made[-1])
        if size > 1 << 24 or i == batch.num_rows:
            rows = batch.slice(start, i - start)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(made, pa.binary())], [*batch.schema.names, name])
            start, size, made = i, 0, []


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row, packed as unsigned 32-bit integers.

    Each match of the split pattern is encoded on its own, without special tokens. Null and empty
    texts have no tokens. Repeated rows stay; other columns are not returned. ``rank_file`` must be
    readable on every executor.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for made in _with(batch, 1, "token_ids", lambda text: encode(text, rank_file)):
                yield made.select(["doc_id", "token_ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(encoded, "doc_id long, token_ids binary"))


def decode_documents(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``, to the result of ``encode_documents``."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _with(batch, 1, "decoded", lambda ids: decode(ids, rank_file))

    return (tokens.select("doc_id", "token_ids")
            .mapInArrow(decoded, "doc_id long, token_ids binary, decoded binary"))
