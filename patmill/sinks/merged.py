"""Merge target: seven tables in which each patent number stands once.

Rows are dealt into buckets by patent number. A merge writes the buckets that it
changes anew, beside the earlier ones, and one appended row in ``_merges`` makes
all of them current at once. Buckets without changes are neither read nor
written, and a merge that stops part way stays invisible.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patmill.operators.target import conform_to_target
from patmill.schemas import TARGET, WRITE_ORDER
from patmill.sinks.target import read_or_empty

MERGES = "_merges"
MERGE = ("attempt string, merged_at timestamp, buckets array<int>, "
         "prefix string, last_label long, last_author_id long")
# The record each patent's rows come from; ``was_loaded``: the number had a label before the first merge.
VERSIONS = "versions"
VERSION = ["exported_at", "file_idx", "family_pos", "patent_pos"]


def _field(name: str, kind: T.DataType) -> T.StructField:
    return T.StructField(name, kind)


SCHEMAS = {**TARGET, VERSIONS: T.StructType([
    _field("label", T.StringType()), _field("was_loaded", T.BooleanType()), _field("exported_at", T.TimestampType()),
    _field("file_idx", T.IntegerType()), _field("family_pos", T.LongType()), _field("patent_pos", T.IntegerType())])}


class MergeTarget:
    """A folder of bucketed tables; ``owner`` is the patent number that a row belongs to.

    Choose ``buckets`` once, for the size the target will reach: a bucket is the smallest part that a
    merge rewrites.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def bucket(self, owner: Column) -> Column:
        return F.pmod(F.xxhash64(owner), F.lit(self.buckets)).cast("int")

    def merges(self) -> DataFrame:
        """One row per committed merge."""
        return read_or_empty(self.spark, f"{self.root}/{MERGES}", MERGE)

    def last_numbers(self, prefix: str, except_batch: str | None = None) -> tuple[int, int]:
        """Highest label number of ``prefix`` and highest author ID of all merges, or 0."""
        row = self.merges().agg(F.max(F.when(F.col("prefix") == prefix, F.col("last_label"))), F.max("last_author_id")).first()
        return row[0] or 0, row[1] or 0

    def rows(self, table: str) -> DataFrame:
        """Current rows of ``table`` with ``owner`` and ``bucket``."""
        schema = T.StructType([*SCHEMAS[table].fields, _field("owner", T.StringType()),
                               _field("bucket", T.IntegerType()), _field("attempt", T.StringType())])
        current = (self.merges().select(F.explode("buckets").alias("bucket"), "merged_at", "attempt")
                   .groupBy("bucket").agg(F.max_by("attempt", F.struct("merged_at", "attempt")).alias("attempt")))
        rows = read_or_empty(self.spark, f"{self.root}/{table}", schema)
        return rows.join(current, ["bucket", "attempt"], "left_semi").drop("attempt")

    def table(self, name: str) -> DataFrame:
        """Current rows of a target table."""
        return self.rows(name).select(*SCHEMAS[name].names)

    def audit_path(self, attempt: str, name: str) -> str:
        return f"{self.root}/_audit/{attempt}/{name}"

    def replace(self, owners: DataFrame, tables: dict[str, DataFrame], numbers: tuple[str, int, int],
                audit: dict[str, DataFrame]) -> str:
        """Replace all rows of ``owners`` in every table by the given ones, which carry an ``owner``; return the attempt.

        ``numbers`` are the label prefix, the last label number and the last author ID used so far.
        """
        attempt = uuid.uuid4().hex
        owners = owners.select("owner")
        touched = [row.bucket for row in owners.select(self.bucket(F.col("owner")).alias("bucket")).distinct().collect()]
        for name in [*WRITE_ORDER, VERSIONS]:
            schema = T.StructType([*SCHEMAS[name].fields, _field("owner", T.StringType())])
            new = conform_to_target(tables[name], schema).withColumn("bucket", self.bucket(F.col("owner")))
            kept = self.rows(name).where(F.col("bucket").isin(touched)).join(owners, "owner", "left_anti")
            (kept.unionByName(new).withColumn("attempt", F.lit(attempt)).hint("rebalance", "bucket")
             .write.mode("append").partitionBy("bucket", "attempt").parquet(f"{self.root}/{name}"))
        for name, rows in audit.items():
            rows.write.parquet(self.audit_path(attempt, name))
        commit = (attempt, datetime.now(), touched, *numbers)
        self.spark.createDataFrame([commit], MERGE).write.mode("append").parquet(f"{self.root}/{MERGES}")
        return attempt
