"""Jobs over the accepted, numbered records of one import run.

Each job prepares the same import plan (lookups checked, counters read once,
labels and author IDs numbered) and returns one of its tables. ``import_patents``
runs the whole import and writes every output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION
from patmill.plans.import_run import ImportPlan, new_batch_id
from patmill.session import fresh_path
from patmill.sinks.target import ImportInterrupted, ParquetTarget
from patmill.sources.tables import ImportInputs


def plan_for(spark: SparkSession, root: str, run_ts: datetime | None = None) -> ImportPlan:
    return ImportPlan.prepare(ImportInputs.from_folder(spark, root), run_ts=run_ts)


def assign_labels(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free labels of accepted records in source order, after the highest existing one."""
    return plan_for(spark, root).patents().select(
        "label", "accession_number", *POSITION, "copy_no")


def patents_table(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """The patents target table: one enriched row per accepted record.

    The rows are appended as one committed batch of the patents table in a
    new target folder under the shared folder, and the committed rows are
    returned as read back from it.
    """
    target = ParquetTarget(spark, fresh_path(spark, "patent-target"))
    plan = ImportPlan.prepare(ImportInputs.from_folder(spark, root), run_ts=run_ts, target=target)
    target.write_batch(new_batch_id(plan.run_ts), {"patents": plan.tables()["patents"]},
                       numbers=plan.last_numbers())
    return target.committed("patents").drop("batch_id")


def patent_parties(spark: SparkSession, root: str) -> DataFrame:
    """Assignee and inventor occurrences of accepted records with role and entry number."""
    return plan_for(spark, root).party_rows().select(
        "label", "author_type", "entry_no", "author_name", "address")


def assign_author_ids(spark: SparkSession, root: str) -> DataFrame:
    """The authors table: a new author ID for every party occurrence."""
    return plan_for(spark, root).party_rows().select(
        "author_id", "author_name", "label", "author_type", "entry_no")


def party_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The addresses table: party occurrences with a non-blank address."""
    return plan_for(spark, root).tables()["addresses"]


def patent_party_links(spark: SparkSession, root: str) -> DataFrame:
    """The bridge table from patent labels to author IDs."""
    return plan_for(spark, root).tables()["patent_authors"].select(
        "label", "author_id", "author_type", "entry_no")


def patent_languages(spark: SparkSession, root: str) -> DataFrame:
    """The languages table: known abstract then description languages."""
    return plan_for(spark, root).languages().select(
        "label", "summary_source", "entry_no", "language_code", "language")


def unknown_language_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Languages of accepted records that the language lookup does not know."""
    return plan_for(spark, root).unknown_languages().select("label", "summary_source", "position", "lang")


def classification_codes(spark: SparkSession, root: str) -> DataFrame:
    """The classification codes table: IPC then CPC codes, repeats kept."""
    return plan_for(spark, root).classification_codes().select("label", "code_type", "position", "code")


def thesaurus_terms(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Controlled subject terms of accepted records, in fold order."""
    return plan_for(spark, root, run_ts).thesaurus_terms().select(
        "label", "term_no", "thesaurus_id", "inserted_date")


def unmatched_codes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classification code occurrences of accepted records without a thesaurus row.

    The one-column ``Code`` file replaces any earlier one at ``out`` (a new
    folder under the shared folder by default); the occurrences are
    returned with their label and position.
    """
    plan = plan_for(spark, root)
    plan.write_unmatched_codes(out or fresh_path(spark, "unmatched_codes"))
    return plan.unmatched_codes().select("label", "position", "Code")


def entry_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Entry numbers of party and language children within record and group."""
    plan = plan_for(spark, root)
    parties = plan.party_rows().select("label", F.lit("party").alias("kind"),
                                       F.col("author_type").alias("grp"), "entry_no")
    langs = plan.languages().select("label", F.lit("language").alias("kind"),
                                    F.col("summary_source").alias("grp"), "entry_no")
    return parties.unionByName(langs)


def enforce_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Patent rows missing a required value, with the missing columns listed."""
    return plan_for(spark, root).incomplete_patents()


def import_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label and publication number of every imported record.

    The headed CSV, in label order, replaces any earlier log at ``out`` (a
    new folder under the shared folder by default).
    """
    plan = plan_for(spark, root)
    plan.write_import_log(out or fresh_path(spark, "import_log"))
    return plan.import_log()


def diagnostics_report(spark: SparkSession, root: str) -> DataFrame:
    """Logged rejects and warnings of a run, one line each."""
    return plan_for(spark, root).diagnostics()


def thesaurus_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records per controlled thesaurus term (terms are unique per record)."""
    return (plan_for(spark, root).thesaurus_terms()
            .groupBy("thesaurus_id").agg(F.count(F.lit(1)).alias("patents")))


def unmatched_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Codes missing from the thesaurus, by occurrences and by records using them."""
    return (plan_for(spark, root).unmatched_codes()
            .groupBy("Code").agg(F.count(F.lit(1)).alias("occurrences"),
                                 F.count_distinct("label").alias("patents")))


def import_patents(spark: SparkSession, root: str, target_root: str | None = None,
                   strict_lookups: bool = True) -> DataFrame:
    """Run the whole import into a target folder and return its import log.

    Without ``target_root`` a new folder under the shared checkpoint folder
    is used, so the run continues after the loaded patents only. Conflicting
    lookup keys stop the import unless ``strict_lookups`` is false.
    """
    target = ParquetTarget(spark, target_root or fresh_path(spark, "patent-target"))
    plan = ImportPlan.prepare(ImportInputs.from_folder(spark, root), target=target, strict_lookups=strict_lookups)
    return imported_records(target, plan.run(target)["batch_id"])


def imported_records(target: ParquetTarget, batch_id: str) -> DataFrame:
    """Label and publication number of the records that a batch committed."""
    return (target.committed("patents").where(F.col("batch_id") == batch_id)
            .select("label", F.col("patent_number").alias("publication_number")))


def _committed_counts(target: ParquetTarget, tables: list[str]) -> DataFrame:
    out = None
    for name in tables:
        part = target.committed(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def sink_append_tables(spark: SparkSession, root: str) -> DataFrame:
    """Append one batch to a fresh target, retry the same batch, report committed rows.

    The retry replaces the first attempt, so every table holds each record's
    rows once.
    """
    target = ParquetTarget(spark, fresh_path(spark, "patent-target"))
    inputs = ImportInputs.from_folder(spark, root)
    plan = ImportPlan.prepare(inputs, target=target, batch_id="batch-1")
    result = plan.run(target)
    retry = ImportPlan.prepare(inputs, target=target, batch_id="batch-1", run_ts=plan.run_ts)
    retry.run(target)
    return _committed_counts(target, list(result["tables"]))


def restart_after_stop(spark: SparkSession, root: str, stop_after: int = 3) -> DataFrame:
    """Stop a batch after ``stop_after`` tables, rerun it, report committed rows.

    Nothing of the stopped attempt is visible (it never committed), and the
    rerun takes the same labels because the counters only see committed
    batches.
    """
    target = ParquetTarget(spark, fresh_path(spark, "patent-target"))
    inputs = ImportInputs.from_folder(spark, root)
    first = ImportPlan.prepare(inputs, target=target, batch_id="batch-1")
    try:
        first.run(target, stop_after=stop_after)
    except ImportInterrupted:
        pass
    retry = ImportPlan.prepare(inputs, target=target, run_ts=first.run_ts, batch_id="batch-1")
    result = retry.run(target)
    return _committed_counts(target, list(result["tables"]))
