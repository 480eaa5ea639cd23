"""Continuous import: each micro-batch of export files is one import batch.

Labels and author IDs continue across micro-batches because every batch
reads its counters from the target's commits. A micro-batch replayed after
a restart carries the same ID; if it already committed it is skipped,
otherwise its partial writes stay invisible, so the target ends as if each
batch ran once.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.operators.lookups import Lookups
from patmill.plans.import_run import ImportPlan
from patmill.session import fresh_path
from patmill.sinks.target import ParquetTarget
from patmill.sources.tables import ImportInputs
from patmill.streaming.reject_counts import stream_records


def run_import_stream(spark: SparkSession, inputs: ImportInputs, records: DataFrame,
                      target: ParquetTarget, checkpoint: str, strict_lookups: bool = True) -> None:
    """Import every available micro-batch into ``target``, then stop.

    The lookups are checked and resolved once for the whole stream; each
    micro-batch only reads the counters from the target's commits.
    """
    lookups = Lookups.load(inputs, strict=strict_lookups)

    def import_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id:08d}"
        if target.batches().where(F.col("batch_id") == name).limit(1).count():
            return
        plan = ImportPlan.prepare(dataclasses.replace(inputs, records=batch), target=target,
                                  batch_id=name, lookups=lookups)
        plan.run(target)

    query = (records.writeStream.foreachBatch(import_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_import_exports(spark: SparkSession, root: str) -> DataFrame:
    """Import the records folder as a stream; return the committed patents' labels."""
    inputs = ImportInputs.from_folder(spark, root)
    work = fresh_path(spark, "patent-stream")
    target = ParquetTarget(spark, f"{work}/target")
    records = stream_records(spark, root, "patent_records*.parquet", inputs.records.schema)
    run_import_stream(spark, inputs, records, target, f"{work}/checkpoint")
    return target.committed("patents").select("label", F.col("patent_number").alias("publication_number"),
                                              "batch_id")


def import_batch_history(spark: SparkSession, root: str) -> DataFrame:
    """Import the records folder as a stream, then audit it: rows per committed batch and table."""
    inputs = ImportInputs.from_folder(spark, root)
    work = fresh_path(spark, "patent-stream")
    target = ParquetTarget(spark, f"{work}/target")
    records = stream_records(spark, root, "patent_records*.parquet", inputs.records.schema)
    run_import_stream(spark, inputs, records, target, f"{work}/checkpoint")
    return target.history()
