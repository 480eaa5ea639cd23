"""Parquet target: seven tables appended per batch, visible only once committed.

Spark has no multi-table transaction, so every attempt at a batch writes its
tables and audit outputs into partitions of its own, and is published by one
appended row in a small ``_batches`` table. Readers select the latest committed
attempt of each batch: an attempt that stopped part way stays invisible, and a
retry replaces all tables of its batch at once.

Rejected records can be kept with a batch, to import them once their lookups
were corrected. A commit that replays them names the attempts it took them
from, so they leave the waiting list at the moment their rows appear.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from patmill.operators.target import conform_to_target
from patmill.schemas import REJECTED, TARGET, WRITE_ORDER

BATCHES = "_batches"
WAITING = "_waiting"
# Numbers used up to a commit, so that the next import need not read the tables.
COMMIT = ("batch_id string, attempt string, committed_at timestamp, "
          "prefix string, last_label long, last_author_id long, replayed array<string>")


class ImportInterrupted(RuntimeError):
    """Raised when a run is told to stop after some tables, to exercise recovery."""


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, empty before its first write; any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class ParquetTarget:
    """A folder of partitioned Parquet tables with a commit table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def audit_path(self, attempt: str, name: str) -> str:
        """Folder of an audit output of one attempt."""
        return f"{self.root}/_audit/{attempt}/{name}"

    def commits(self) -> DataFrame:
        """The latest commit of each batch (empty before the first one)."""
        rows = read_or_empty(self.spark, self.path(BATCHES), COMMIT)
        latest = F.max_by(F.struct(*rows.columns), F.struct("committed_at", "attempt"))
        return rows.groupBy(F.col("batch_id").alias("_batch")).agg(latest.alias("_c")).select("_c.*")

    def batches(self) -> DataFrame:
        """Committed batch IDs."""
        return self.commits().select("batch_id")

    def last_numbers(self, prefix: str, except_batch: str | None = None) -> tuple[int, int]:
        """Highest label number of ``prefix`` and highest author ID of committed batches, or 0."""
        commits = self.commits()
        if except_batch is not None:
            commits = commits.where(F.col("batch_id") != except_batch)
        row = commits.agg(F.max(F.when(F.col("prefix") == prefix, F.col("last_label"))),
                          F.max("last_author_id")).first()
        return row[0] or 0, row[1] or 0

    def committed(self, table: str) -> DataFrame:
        """Rows of committed attempts only, with their ``batch_id``."""
        schema = T.StructType([*TARGET[table].fields, T.StructField("batch_id", T.StringType()),
                               T.StructField("attempt", T.StringType())])
        df = read_or_empty(self.spark, self.path(table), schema)
        latest = self.commits().select("batch_id", "attempt")
        return df.join(latest, ["batch_id", "attempt"], "left_semi").drop("attempt")

    def keep_waiting(self, attempt: str, rejected: DataFrame) -> None:
        """Keep an attempt's rejected records for a replay; they count once the attempt commits."""
        (conform_to_target(rejected, REJECTED).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("attempt").parquet(self.path(WAITING)))

    def waiting_attempts(self) -> list[str]:
        """Committed attempts whose rejected records were not replayed yet: one ID per batch since the last replay."""
        commits = self.commits()
        replayed = commits.select(F.explode("replayed").alias("attempt"))
        return [row.attempt for row in commits.join(replayed, "attempt", "left_anti").select("attempt").collect()]

    def waiting(self, attempts: list[str] | None = None) -> DataFrame:
        """Rejected records, each with its latest reason, that wait for a replay (or those of ``attempts``)."""
        rows = read_or_empty(self.spark, self.path(WAITING), T.StructType([*REJECTED.fields, T.StructField("attempt", T.StringType())]))
        return rows.where(F.col("attempt").isin(self.waiting_attempts() if attempts is None else attempts)).drop("attempt")

    def history(self) -> DataFrame:
        """Per committed batch and target table: ``batch_id``, ``committed_at``, ``table``, ``rows``.

        Counts group on the ``batch_id`` partition column only, so no row
        payload is read; a batch that wrote no rows to a table shows 0.
        """
        commits = self.commits()
        counts = None
        for name in WRITE_ORDER:
            part = self.committed(name).groupBy("batch_id").agg(
                F.count(F.lit(1)).alias("rows")).select("batch_id", F.lit(name).alias("table"), "rows")
            counts = part if counts is None else counts.unionByName(part)
        per_table = commits.select("batch_id", "committed_at",
                                   F.explode(F.array(*[F.lit(t) for t in WRITE_ORDER])).alias("table"))
        return (per_table.join(counts, ["batch_id", "table"], "left")
                .select("batch_id", "committed_at", "table",
                        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))

    def write_batch(self, batch_id: str, tables: dict[str, DataFrame], stop_after: int | None = None,
                    audit: Callable[[str], None] | None = None,
                    numbers: tuple[str, int, int] | None = None, replayed: list[str] | None = None) -> str:
        """Write every table, parents first, then the audit outputs, then commit; return the attempt.

        ``audit`` is called with the attempt's ID and writes its outputs under
        ``audit_path``. ``numbers`` are the label prefix, the last label number
        and the last author ID of the batch; later imports continue after them.
        ``replayed`` are attempts whose waiting records this batch takes over.
        ``stop_after`` stops the run after that many tables, before the commit,
        as a crash would.
        """
        attempt = uuid.uuid4().hex
        written = 0
        for name in WRITE_ORDER:
            if name not in tables:
                continue
            if stop_after is not None and written >= stop_after:
                raise ImportInterrupted(f"stopped before writing {name}")
            (tables[name].withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
             .write.mode("append").partitionBy("batch_id", "attempt").parquet(self.path(name)))
            written += 1
        if audit is not None:
            audit(attempt)
        commit = (batch_id, attempt, datetime.now(), *(numbers or (None, None, None)), replayed)
        self.spark.createDataFrame([commit], COMMIT).write.mode("append").parquet(self.path(BATCHES))
        return attempt


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV that replaces any earlier file at ``path``.

    Values are written exactly: Spark's CSV writer trims leading and
    trailing white space unless told not to, which would change stored
    numbers such as ``" A1"`` and raw codes with spaces.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
