"""Source order, repeated deliveries and copy expansion of patent records.

A record is one row of the input. Rows delivered twice are identical in every
column, so the import works on one row per source position with a ``copies``
count and multiplies the output rows back out at the very end. Collapsing
uses a map-side partial aggregate, so even a source position repeated across
a third of the input shrinks to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION

# Copy groups larger than this are split into chunks spread over many tasks
# before their rows are generated.
COPY_CHUNK = 1 << 16


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per source position with ``copies``, the number of identical rows."""
    payload = [c for c in records.columns if c not in POSITION]
    return (records.groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in payload]))


def copy_counts(records: DataFrame) -> DataFrame:
    """Source positions with the number of identical input rows (key columns only)."""
    return records.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))


def expand_copies(df: DataFrame, copies: str = "copies", out: str = "copy_no",
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy, numbered from 1 in ``out``.

    Ordinary rows expand in place. A row with more than ``chunk`` copies is
    first cut into chunk rows that are spread over the cluster, so one huge
    copy group never lands in a single task.
    """
    n = F.col(copies)
    plain = df.where(n <= chunk).withColumn(out, F.explode(F.sequence(F.lit(1).cast("long"), n)))
    last_chunk = F.floor((n - 1) / F.lit(chunk)).cast("long")
    hot = (df.where(n > chunk)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
           .repartition("_chunk", *POSITION)
           .withColumn(out, F.explode(F.sequence(F.col("_chunk") * chunk + 1,
                                                 F.least((F.col("_chunk") + 1) * chunk, n))))
           .drop("_chunk"))
    return plain.unionByName(hot).withColumn(out, F.col(out).cast("int"))
