"""Mapping and target-shaping jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION
from patmill.operators import linked_tables as lt
from patmill.operators.mapping import many, map_records as apply_mappings, one
from patmill.operators.records import distinct_records
from patmill.operators.target import conform_to_target as conform
from patmill.plans.import_run import ImportPlan
from patmill.schemas import TARGET
from patmill.sources.tables import ImportInputs, read_table


def code_mappings():
    """Mappings of one flat row per classification code: IPC then CPC."""
    ipcs = F.coalesce(F.col("ipcs"), F.array().cast("array<string>"))
    cpcs = F.coalesce(F.col("cpcs"), F.array().cast("array<string>"))
    return [
        many("code", F.concat(ipcs, cpcs)),
        many("code_type", F.concat(F.transform(ipcs, lambda _: F.lit("IPC")),
                                   F.transform(cpcs, lambda _: F.lit("CPC")))),
        one("pn", F.col("pn")),
    ]


def map_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per classification code of every record, built from column mappings.

    A record delivered more than once counts once; a code that a record lists twice gives two rows.
    """
    records = distinct_records(read_table(spark, root, "patent_records").select(*POSITION, "pn", "ipcs", "cpcs"))
    return apply_mappings(records, code_mappings(), keep=POSITION)


def inventor_mappings() -> list[lt.Linked]:
    """People, their links to publications and their places."""
    with_address = lambda people: F.filter(people, lambda p: p["address"] != "")
    return [
        lt.together("people", ["name", "address"], F.col("inventors")),
        lt.generated("people", "person_id"),
        lt.copied("links", "person_id", "people"),
        lt.single("links", "pn", F.col("pn")),
        lt.computed("places", ["person_id", "address"], "people", with_address),
    ]


def rows_of_linked_tables(records: DataFrame, mappings: list[lt.Linked]) -> DataFrame:
    """All rows of the tables that ``mappings`` describe, told apart by ``table_name``.

    Columns that a table lacks are NULL. A record delivered more than once counts once.
    """
    out = None
    for name, rows in lt.map_linked_tables(distinct_records(records), mappings, POSITION).items():
        named = rows.select(F.lit(name).alias("table_name"), "*")
        out = named if out is None else out.unionByName(named, allowMissingColumns=True)
    return out


def map_linked_tables(spark: SparkSession, root: str) -> DataFrame:
    """Inventors as people with their own IDs, the publications they link to and their places."""
    records = read_table(spark, root, "patent_records").select(*POSITION, "pn", "inventors")
    return rows_of_linked_tables(records, inventor_mappings()).select(
        "table_name", "person_id", "pn", "name", "address")


def conform_to_target(spark: SparkSession, root: str) -> DataFrame:
    """The patent rows of an import, shaped to the patents target table.

    ``misfits`` names the columns whose value does not fit the target's type
    and became NULL, comma separated; it is empty when all values fit.
    """
    plan = ImportPlan.prepare(ImportInputs.from_folder(spark, root))
    return conform(plan.patents(), TARGET["patents"], misfits="misfits")
