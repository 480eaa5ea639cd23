"""Monitoring reports over an import's input: quality, files, repeats and skew.

Every report is an aggregation with map-side partial aggregation, so a hot
key (one assignee on a tenth of all patents, one code used everywhere)
arrives at its final task as one row per map task, not one per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.functions.fields import patent_number
from patmill.functions.keys import POSITION
from patmill.operators import enrich
from patmill.operators.lookups import Lookups
from patmill.operators.numbering import previous_row, running_before
from patmill.operators.records import copy_counts
from patmill.sources.tables import ImportInputs, read_table


def _validated(spark: SparkSession, root: str) -> DataFrame:
    """Every input row (repeats included) with its reject reason."""
    inputs = ImportInputs.from_folder(spark, root)
    return enrich.validate(inputs.records, Lookups.load(inputs))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per reject reason, ``ACCEPTED`` for records without one."""
    return (_validated(spark, root)
            .groupBy(F.coalesce(F.col("reason"), F.lit("ACCEPTED")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("records")))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Processed, migrated and failed record counts of a run over the folder."""
    return (_validated(spark, root)
            .agg(F.count(F.lit(1)).alias("processed"),
                 F.count_if(F.col("reason").isNull()).alias("migrated"))
            .select("processed", "migrated", (F.col("processed") - F.col("migrated")).alias("failed")))


def export_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: records read, accepted and rejected, with its export time."""
    return (_validated(spark, root)
            .groupBy("file_idx")
            .agg(F.min("file_name").alias("file_name"), F.min("exported_at").alias("exported_at"),
                 F.count(F.lit(1)).alias("processed"),
                 F.count_if(F.col("reason").isNull()).alias("accepted"))
            .select("file_idx", "file_name", F.col("exported_at").cast("timestamp").alias("exported_at"),
                    "processed", "accepted", (F.col("processed") - F.col("accepted")).alias("rejected")))


def late_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Files exported earlier than some file before them in file order.

    Records shrink to one row per file first; the latest export time of all
    earlier files is a running maximum over range partitions of those rows,
    so no single task sees every file.
    """
    files = (read_table(spark, root, "patent_records")
             .groupBy("file_idx").agg(F.min("exported_at").cast("timestamp").alias("exported_at")))
    seen = running_before(files, ["file_idx"], {"exported_at": "max"})
    return (seen.where(F.col("exported_at") < F.col("exported_at_before"))
            .select("file_idx", "exported_at",
                    (F.unix_timestamp("exported_at_before") - F.unix_timestamp("exported_at"))
                    .alias("lag_seconds")))


def drop_repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per source position with the number of identical deliveries."""
    return copy_counts(read_table(spark, root, "patent_records"))


def latest_export_per_patent(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each publication number, for an upsert.

    Latest means greatest export time, then greatest source position.
    """
    rows = (read_table(spark, root, "patent_records")
            .where(F.col("pn").isNotNull() & (F.col("pn") != ""))
            .select("pn", *POSITION, "exported_at").distinct())
    order = F.struct("exported_at", *POSITION)
    latest = (rows.groupBy("pn")
              .agg(F.max_by(F.struct(*POSITION, "exported_at"), order).alias("_l"),
                   F.count(F.lit(1)).alias("versions")))
    return latest.select("pn", *[F.col("_l")[c].alias(c) for c in POSITION],
                         F.col("_l")["exported_at"].cast("timestamp").alias("exported_at"), "versions")


def already_loaded_patents(spark: SparkSession, root: str) -> DataFrame:
    """Incoming records whose patent number is already in the target.

    The loaded side is reduced to one row per patent number first; the join
    is left to adaptive execution, which splits a skewed number's partition.
    """
    loaded = (read_table(spark, root, "loaded_patents")
              .groupBy("patent_number").agg(F.min("label").alias("label")))
    records = (read_table(spark, root, "patent_records")
               .select(*POSITION, patent_number().alias("patent_number"))
               .where(F.col("patent_number").isNotNull()).distinct())
    return records.join(loaded, "patent_number").select(*POSITION, "patent_number", "label")


def patents_per_journal(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records per journal with its title and publisher."""
    return (_validated(spark, root).where(F.col("reason").isNull())
            .groupBy("journal_id")
            .agg(F.any_value("publication_title").alias("publication_title"),
                 F.any_value("publisher_id").alias("publisher_id"),
                 F.count(F.lit(1)).alias("patents")))


def patents_per_assignee(spark: SparkSession, root: str) -> DataFrame:
    """Distinct source positions and list occurrences per assignee name.

    Occurrences are first counted per (position, name), which also collapses
    repeated deliveries, then summed per name with partial aggregation.
    """
    rows = (read_table(spark, root, "patent_records")
            .select(*POSITION, F.posexplode("assignees").alias("_i", "_a"))
            .where(F.col("_a")["name"].isNotNull())
            .select(*POSITION, "_i", F.col("_a")["name"].alias("assignee")))
    per_record = rows.groupBy(*POSITION, "assignee").agg(F.count_distinct("_i").alias("_occ"))
    return per_record.groupBy("assignee").agg(F.count(F.lit(1)).alias("patents"),
                                              F.sum("_occ").cast("long").alias("occurrences"))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records per pair of abstract and title outcome."""
    return (_validated(spark, root).where(F.col("reason").isNull())
            .groupBy(F.col("abstract_outcome"), F.col("title_outcome"))
            .agg(F.count(F.lit(1)).alias("patents")))


def journal_fallback_usage(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records per (country, kind) that matched only the country's default journal.

    Each group points at a journal key row that is probably missing.
    """
    return (_validated(spark, root).where(F.col("reason").isNull() & F.col("used_default"))
            .groupBy("country_code", "kind_code", "journal_id")
            .agg(F.count(F.lit(1)).alias("records")))


def kind_code_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records whose stored number would change with the normalised kind code.

    The import stores the raw kind code; this shows, per (country, raw kind,
    normalised kind), how many stored numbers a switch would rewrite.
    """
    inputs = ImportInputs.from_folder(spark, root)
    lookups = Lookups.load(inputs)
    rows = enrich.with_kind_code(enrich.validate(inputs.records, lookups), lookups)
    return (rows.where(F.col("reason").isNull() & F.col("normalized_kind_code").isNotNull()
                       & (F.col("normalized_kind_code") != F.col("kind_code")))
            .groupBy("country_code", "kind_code", "normalized_kind_code")
            .agg(F.count(F.lit(1)).alias("records")))


# Stored text fields compared between versions of a re-exported patent.
STORED_FIELDS = {"title": ["english_title", "foreign_title"], "abstract": ["abstract"],
                 "priority": ["patent_priority"]}


def reimported_patent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Later versions of re-exported publication numbers, with the stored fields that changed.

    A version is a distinct source position of a non-empty ``pn``; versions
    of one number are ordered by export time, then source position. Each
    later version is compared with the version just before it on the stored
    title (English and foreign), abstract and priority, as the import would
    select them. The predecessor comes from a range-partitioned pass over the
    keys, so one number exported very often never lands in one task; only
    the records of versions in a pair are joined (one join for both sides),
    validated once and folded back per pair.
    """
    inputs = ImportInputs.from_folder(spark, root)
    records = inputs.records.where(F.col("pn").isNotNull() & (F.col("pn") != ""))
    keys = records.select("pn", F.col("exported_at").cast("timestamp").alias("exported_at"), *POSITION).distinct()
    order = ["pn", "exported_at", *POSITION]
    pairs = previous_row(keys, order, order).where(F.col("prev")["pn"] == F.col("pn"))
    # Each pair becomes two key rows, its own version (``now``) and the one
    # before, so the records are joined and validated once for both sides.
    report = ["pn", *POSITION, "exported_at", *[f"previous_{c}" for c in POSITION], "previous_exported_at"]
    sides = pairs.select(
        *[F.col(c).alias(f"_r_{c}") for c in [*POSITION, "exported_at"]],
        *[F.col("prev")[c].alias(f"_r_previous_{c}") for c in [*POSITION, "exported_at"]],
        F.col("pn").alias("_r_pn"),
        F.explode(F.array(F.struct(F.lit(True).alias("now"), *[F.col(c).alias(c) for c in POSITION]),
                          F.struct(F.lit(False).alias("now"), *[F.col("prev")[c].alias(c) for c in POSITION])))
        .alias("_side")).select("*", *[F.col("_side")[c].alias(c) for c in ["now", *POSITION]]).drop("_side")
    fields = [f for group in STORED_FIELDS.values() for f in group]
    stored = (enrich.validate(records.join(sides.select(*POSITION, "now", *[f"_r_{c}" for c in report]), POSITION), Lookups.load(inputs))
              .groupBy(*[f"_r_{c}" for c in report])
              .agg(*[F.max_by(f, "now").alias(f"_now_{f}") for f in fields],
                   *[F.min_by(f, "now").alias(f"_was_{f}") for f in fields]))
    changed = {name: ~F.expr(" AND ".join(f"_now_{f} <=> _was_{f}" for f in group))
               for name, group in STORED_FIELDS.items()}
    return stored.select(*[F.col(f"_r_{c}").alias(c) for c in report],
                         *[cond.alias(f"{name}_changed") for name, cond in changed.items()])
