"""Merging exports into a target, instead of appending every patent at each export."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.functions.fields import is_blank
from patmill.functions.keys import POSITION
from patmill.operators import children as ch
from patmill.operators.numbering import label_text, number_accepted, running_sums
from patmill.operators.target import patent_defaults
from patmill.plans.import_run import ImportPlan
from patmill.session import fresh_path, stable
from patmill.sinks.merged import VERSION, VERSIONS, MergeTarget
from patmill.sources.tables import ImportInputs


def _changes(accepted: DataFrame, plan: ImportPlan, target: MergeTarget) -> DataFrame:
    """Patent numbers whose newest accepted record is newer than the stored one, with their label.

    Only keys are grouped here, so a number exported very often costs one row per task.
    """
    newest = accepted.groupBy(F.col("patent_number").alias("owner")).agg(
        F.min(F.struct(*POSITION)).alias("first"), F.max(F.struct(F.col("exported_at").cast("timestamp").alias("exported_at"),
                                                                  *POSITION)).alias("version"))
    stored = target.rows(VERSIONS).select("owner", "label", "was_loaded", F.struct(*VERSION).alias("stored"))
    loaded = plan.inputs.loaded_patents.groupBy(F.col("patent_number").alias("owner")).agg(F.min("label").alias("loaded_label"))
    changes = stable(
        newest.join(stored, "owner", "left").where(F.col("stored").isNull() | (F.col("version") > F.col("stored")))
        .join(loaded, "owner", "left").select(
            "owner", "first", "version.*", F.coalesce("label", "loaded_label").alias("label"),
            F.coalesce("was_loaded", F.col("loaded_label").isNotNull()).alias("was_loaded")))
    unnamed = changes.where("label is null").select("first.*", F.lit(1).alias("one"), "owner")
    numbers = running_sums(unnamed, POSITION, ["one"], plan.ranges).select(
        "owner", (F.col("one_before") + plan.first_label).alias("number"))
    return stable(changes.join(numbers, "owner", "left").withColumn(
        "label", F.coalesce("label", label_text(F.col("number"), plan.prefix))).drop("first"))


def merge_exports(inputs: ImportInputs, target: MergeTarget, run_ts: datetime | None = None,
                  strict_lookups: bool = True) -> str | None:
    """Bring ``target`` up to date with the accepted records, one patent per patent number.

    The newest record of a number counts: the latest export, then the last position. It replaces the
    patent with all its child rows; an older record that arrives late changes nothing, and neither do
    records merged before. A number keeps its label, also one from the loaded patents (the smallest in
    text order); new numbers continue after the highest label, in source order of their first accepted
    record. Loaded patents that no record names stay as they are. Accepted records with an empty
    publication number are set aside in the audit output ``set_aside``.

    Returns the ID of the merge, or None when there was nothing to change or to report.
    """
    plan = ImportPlan.prepare(inputs, run_ts=run_ts, target=target, strict_lookups=strict_lookups)
    validated = plan.validated().persist(StorageLevel.MEMORY_AND_DISK)
    accepted = validated.where("reason is null").withColumn("copies", F.lit(1).cast("long"))
    aside = accepted.where("pn = ''").select(*POSITION, "country_code", "kind_code")
    changes = _changes(accepted.where("pn <> ''"), plan, target)
    numbered = None
    try:
        if changes.isEmpty() and aside.isEmpty():
            return None
        chosen = ch.with_party_count(accepted.join(changes.select(*POSITION), POSITION, "left_semi"))
        numbered = chosen.join(number_accepted(chosen, 1, plan.first_author, plan.ranges), POSITION).persist(
            StorageLevel.MEMORY_AND_DISK)
        return target.replace(changes, _tables(numbered, changes, plan), _last_numbers(numbered, changes, plan),
                              {"set_aside": aside})
    finally:
        validated.unpersist()
        if numbered is not None:
            numbered.unpersist()


def _last_numbers(numbered: DataFrame, changes: DataFrame, plan: ImportPlan) -> tuple[str, int, int]:
    label, = changes.agg(F.max("number")).first()
    author, = numbered.agg(F.max(F.col("author_start") + F.col("n_parties") - 1)).first()
    return (plan.prefix, plan.first_label - 1 if label is None else label,
            plan.first_author - 1 if author is None else author)


def _tables(numbered: DataFrame, changes: DataFrame, plan: ImportPlan) -> dict[str, DataFrame]:
    """The rows of the changed patents in every table, each with its ``owner``."""
    labels = changes.select(*POSITION, "owner", "label")

    def owned(rows: DataFrame) -> DataFrame:
        return rows.drop("label").join(labels, POSITION)

    parties = owned(ch.parties(numbered))
    return {
        "authors": parties,
        "patents": owned(patent_defaults(numbered, plan.run_ts)).withColumn("accession_number", F.col("label")),
        "patent_authors": parties,
        "addresses": parties.where(~is_blank(F.col("address"))),
        "languages": owned(ch.languages(numbered, plan.lookups)),
        "controlled_major": owned(ch.thesaurus_terms(numbered, plan.lookups)).withColumn(
            "inserted_date", F.lit(plan.run_ts).cast("timestamp")),
        "classification_codes": owned(ch.classification_codes(numbered)),
        VERSIONS: changes,
    }


def merged_patents(target: MergeTarget) -> DataFrame:
    """Every merged patent with the position of the record its content comes from."""
    versions = target.rows(VERSIONS).select("owner", "was_loaded", *POSITION)
    return target.rows("patents").join(versions, "owner").select(
        "label", "patent_number", "was_loaded", *POSITION, "english_title", "foreign_title", "abstract")


def upsert_patents(spark: SparkSession, root: str, target_root: str | None = None, strict_lookups: bool = True) -> DataFrame:
    """Merge a folder's records into the loaded patents and return what each patent number now holds.

    Without ``target_root`` the merge starts a new target in the shared folder.
    """
    target = MergeTarget(spark, target_root or fresh_path(spark, "merge-target"))
    merge_exports(ImportInputs.from_folder(spark, root), target, strict_lookups=strict_lookups)
    return merged_patents(target)
