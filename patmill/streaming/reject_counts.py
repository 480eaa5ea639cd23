"""Reject reason counts maintained over export files as they arrive.

The file source picks up new Parquet export files oldest first. Each
micro-batch is validated against broadcast lookups and its counts are
written to the batch's own partition with overwrite, so a batch replayed
after a restart replaces its counts instead of adding them twice. The
running totals are the sum over the written batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.operators import enrich
from patmill.operators.lookups import Lookups
from patmill.session import fresh_path
from patmill.sources.tables import ImportInputs


def stream_records(spark: SparkSession, folder: str, pattern: str, schema,
                   files_per_batch: int = 1000) -> DataFrame:
    """Record files landing in ``folder`` as a stream, up to ``files_per_batch`` in one micro-batch.

    ``pattern`` names files there, or tables stored as folders, of which every file is read.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder}/{pattern}"))


def count_rejects(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Records per reason (``ACCEPTED`` when none) of one batch."""
    return (enrich.validate(records, lookups)
            .groupBy(F.coalesce(F.col("reason"), F.lit("ACCEPTED")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("records")))


def run_reject_counts(spark: SparkSession, records: DataFrame, lookups: Lookups,
                      out: str, checkpoint: str) -> None:
    """Drain the stream into per-batch count partitions under ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (count_rejects(batch, lookups).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    query = (records.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals over every batch written so far."""
    return (spark.read.parquet(out).groupBy("reason")
            .agg(F.sum("records").cast("long").alias("records")))


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reject counts of the records folder, consumed as a stream to the end."""
    inputs = ImportInputs.from_folder(spark, root)
    lookups = Lookups.load(inputs)
    records = stream_records(spark, root, "patent_records*.parquet", inputs.records.schema)
    work = fresh_path(spark, "reject-counts")
    run_reject_counts(spark, records, lookups, f"{work}/counts", f"{work}/checkpoint")
    return totals(spark, f"{work}/counts")
