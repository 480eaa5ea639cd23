"""Per-record rule jobs: one row per distinct source position.

Each job applies one enrichment or validation rule to every record of a
records folder. Rules are narrow (broadcast lookups, column expressions);
identical repeated deliveries are then collapsed on the small output only,
with a map-side combined ``distinct``, so the full records are never
shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.functions import fields as fx
from patmill.functions import text as tx
from patmill.functions.keys import POSITION
from patmill.operators import children as ch
from patmill.operators import enrich
from patmill.operators.lookups import Lookups
from patmill.operators.target import patent_defaults as add_defaults
from patmill.sources.tables import ImportInputs, read_table


def _inputs(spark: SparkSession, root: str) -> tuple[ImportInputs, Lookups]:
    inputs = ImportInputs.from_folder(spark, root)
    return inputs, Lookups.load(inputs)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patent_records")


def resolve_journal_id(spark: SparkSession, root: str) -> DataFrame:
    """Journal of each record: exact (country, kind) row, else the country default."""
    inputs, lookups = _inputs(spark, root)
    return (enrich.with_journal(inputs.records, lookups)
            .select(*POSITION, "journal_id", "used_default").distinct())


def enrich_journal(spark: SparkSession, root: str) -> DataFrame:
    """Journal name and publisher of each record with a resolved journal ID."""
    inputs, lookups = _inputs(spark, root)
    return (enrich.with_journal(inputs.records, lookups)
            .where(F.col("journal_id").isNotNull())
            .select(*POSITION, "journal_id", F.col("journal_found").alias("found"),
                    "publication_title", "publisher_id").distinct())


def select_abstract(spark: SparkSession, root: str) -> DataFrame:
    """Stored abstract text and how it was chosen, for well-formed abstract lists."""
    inputs, lookups = _inputs(spark, root)
    return (enrich.with_abstract(inputs.records, lookups)
            .where(~F.col("abstracts_malformed"))
            .select(*POSITION, "abstract", F.col("abstract_outcome").alias("outcome")).distinct())


def select_title(spark: SparkSession, root: str) -> DataFrame:
    """English or foreign title and how it was chosen, for well-formed title lists."""
    inputs, lookups = _inputs(spark, root)
    return (enrich.with_title(inputs.records, lookups)
            .where(~F.col("titles_malformed"))
            .select(*POSITION, "english_title", "foreign_title",
                    F.col("title_outcome").alias("outcome")).distinct())


def format_patent_number(spark: SparkSession, root: str) -> DataFrame:
    """Stored patent number: publication number, a space, the raw kind code."""
    return (_records(spark, root)
            .select(*POSITION, fx.patent_number().alias("patent_number")).distinct())


def earliest_priority(spark: SparkSession, root: str) -> DataFrame:
    """``number (date)`` of the priority with the smallest date string."""
    p = F.col("priorities")
    return (_records(spark, root)
            .where(p.isNotNull() & (F.size(p) > 0) & ~F.exists(p, lambda x: x["date"].isNull()))
            .select(*POSITION, fx.format_priority().alias("patent_priority")).distinct())


def publication_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Strictly parsed publication date and its unpadded year, month and day."""
    d = fx.publication_date()
    return (_records(spark, root)
            .select(*POSITION, d.alias("date_published"),
                    F.year(d).alias("publication_date_year"), F.month(d).alias("publication_date_month"),
                    F.dayofmonth(d).alias("publication_date_day"), d.isNotNull().alias("valid"))
            .distinct())


def lookup_kind_code(spark: SparkSession, root: str) -> DataFrame:
    """Normalised kind code of each record's country and kind code, if mapped."""
    inputs, lookups = _inputs(spark, root)
    return (enrich.with_kind_code(inputs.records, lookups)
            .select(*POSITION, "normalized_kind_code").distinct())


def patent_defaults(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """The fixed patent constants and the run's load time, per record."""
    ts = run_ts or datetime.now().replace(microsecond=0)
    rows = add_defaults(_records(spark, root).select(*POSITION).distinct(), ts)
    return rows.select(*POSITION, "document_type", "section", "subsection", "included_status",
                       "source_id", "date_addition", "date_received")


def route_rejects(spark: SparkSession, root: str) -> DataFrame:
    """First failed validation rule of each record, NULL when accepted."""
    inputs, lookups = _inputs(spark, root)
    return (enrich.validate(inputs.records, lookups)
            .select(*POSITION, "reason",
                    F.coalesce(F.col("logged"), F.lit(True)).alias("logged")).distinct())


def thesaurus_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each classification code with a thesaurus row, with that row's ID list."""
    inputs, lookups = _inputs(spark, root)
    return (ch.thesaurus_candidates(inputs.records, lookups)
            .select(*POSITION, F.col("joint_position").cast("int").alias("position"), "code", "ids")
            .distinct())


def missing_party_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Records whose assignee and inventor lists are both present and empty."""
    a, i = F.col("assignees"), F.col("inventors")
    return (_records(spark, root)
            .where(a.isNotNull() & i.isNotNull() & (F.size(a) == 0) & (F.size(i) == 0))
            .select(*POSITION, "pn").distinct())


def filter_blank(spark: SparkSession, root: str) -> DataFrame:
    """Inventor occurrences whose address is not blank (NULL and ``''`` are blank)."""
    rows = _records(spark, root).select(*POSITION, F.posexplode("inventors").alias("_i", "_p"))
    return (rows.where(~fx.is_blank(F.col("_p")["address"]))
            .select(*POSITION, (F.col("_i") + 1).cast("int").alias("entry_no"),
                    F.col("_p")["address"].alias("address")).distinct())


def _abstract_texts(spark: SparkSession, root: str) -> DataFrame:
    return (_records(spark, root)
            .select(*POSITION, F.posexplode("abstracts").alias("_i", "_a"))
            .select(*POSITION, (F.col("_i") + 1).cast("int").alias("position"),
                    F.col("_a")["text"].alias("text")))


def strip_control_chars(spark: SparkSession, root: str) -> DataFrame:
    """Abstract texts without control characters."""
    return (_abstract_texts(spark, root)
            .select(*POSITION, "position", tx.strip_control_chars(F.col("text")).alias("text")).distinct())


def repair_mojibake(spark: SparkSession, root: str) -> DataFrame:
    """Abstract texts with mis-decoded character sequences repaired."""
    return (_abstract_texts(spark, root)
            .select(*POSITION, "position", tx.repair_mojibake(F.col("text")).alias("text")).distinct())


def normalize_markup(spark: SparkSession, root: str) -> DataFrame:
    """Abstract texts with inline markup rewritten by the ordered tag rules."""
    return (_abstract_texts(spark, root)
            .select(*POSITION, "position", tx.normalize_markup(F.col("text")).alias("text")).distinct())
