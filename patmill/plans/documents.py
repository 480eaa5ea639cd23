"""Complete patent documents put back together from the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.plans.import_run import ImportPlan
from patmill.session import fresh_path
from patmill.sinks.target import ParquetTarget
from patmill.sources.tables import ImportInputs

PATENT_FIELDS = ["label", "patent_number", "publication_title", "english_title", "foreign_title", "abstract",
                 "date_published"]


def _lists(rows: DataFrame, name: str, order: list, item) -> DataFrame:
    """``item`` of all rows of each label, as one list in the given order."""
    ordered = F.array_sort(F.collect_list(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], item.alias("item"))))
    return rows.groupBy("label").agg(ordered["item"].alias(name))


def patent_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per patent with its authors, languages, thesaurus terms and codes as lists.

    Lists keep repeats and the order of the record; a patent without child
    rows of a kind has an empty list. A list is bounded by its record's size.
    """
    authors = (tables["patent_authors"].join(tables["authors"], "author_id")
               .join(tables["addresses"], "author_id", "left"))
    lists = {
        "authors": _lists(authors, "authors", [F.col("author_type"), F.col("entry_no")],
                          F.struct("author_type", "author_name", "address")),
        # Abstract languages ('u') come before description languages ('o').
        "languages": _lists(tables["languages"], "languages", [F.col("summary_source") == "o", F.col("entry_no")],
                            F.struct("summary_source", "language_code", "language")),
        "terms": _lists(tables["controlled_major"], "terms", [F.col("term_no")], F.col("thesaurus_id")),
        "codes": _lists(tables["classification_codes"], "codes", [F.col("code_type") == "CPC", F.col("position")],
                        F.struct("code_type", "code")),
    }
    out = tables["patents"].select(*PATENT_FIELDS)
    for rows in lists.values():
        out = out.join(rows, "label", "left")
    return out.select(*PATENT_FIELDS, *[F.coalesce(name, F.array()).alias(name) for name in lists])


def publish_patent_documents(spark: SparkSession, root: str, out: str | None = None,
                             strict_lookups: bool = True) -> DataFrame:
    """Import the records and publish each patent as one JSON document per line.

    The documents go to the new folder ``out`` (by default one under the shared folder).
    """
    target = ParquetTarget(spark, fresh_path(spark, "patent-target"))
    plan = ImportPlan.prepare(ImportInputs.from_folder(spark, root), target=target, strict_lookups=strict_lookups)
    documents = patent_documents({name: target.committed(name).drop("batch_id") for name in plan.run(target)["tables"]})
    path = out or fresh_path(spark, "patent-documents")
    documents.write.option("ignoreNullFields", False).json(path)
    return spark.read.schema(documents.schema).json(path)
