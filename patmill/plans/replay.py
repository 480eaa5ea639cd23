"""Second chances for rejected records, after their lookups were corrected."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION
from patmill.plans.import_run import ImportPlan
from patmill.sinks.target import ParquetTarget
from patmill.sources.tables import ImportInputs


def replay_rejected_records(inputs: ImportInputs, target: ParquetTarget, strict_lookups: bool = True) -> DataFrame:
    """Import the records that earlier runs kept as rejected and that the lookups of ``inputs`` now accept.

    The waiting records are validated afresh and imported as one batch, so accepted records of earlier
    runs are not touched. Those that fail again wait on with their new reason. The waiting list changes
    in the same commit as the target tables; a replay that stops part way changes neither. Returns
    ``label``, ``publication_number``, the source position and ``old_reason`` of the imported records.
    """
    attempts = target.waiting_attempts()
    waiting = target.waiting(attempts)
    plan = ImportPlan.prepare(dataclasses.replace(inputs, records=waiting.drop("reason")), target=target,
                              strict_lookups=strict_lookups)
    result = plan.run(target, keep_rejected=True, replayed=attempts)
    imported = target.spark.read.parquet(result["audit"]["positions"])
    reasons = waiting.groupBy(*POSITION).agg(F.first("reason").alias("old_reason"))
    return imported.join(reasons, POSITION).select("label", "publication_number", *POSITION, "old_reason")
