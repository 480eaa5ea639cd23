"""Parquet tables of one import: records, lookups and the loaded target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from patmill.operators.lookups import with_lookup_order

RECORD_TABLE = "patent_records"
LOOKUP_TABLES = ("journal_keys", "journal_catalog", "language_codes",
                 "kind_code_map", "thesaurus_codes")
TARGET_TABLES = ("loaded_patents", "loaded_authors")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class ImportInputs:
    """Everything one import run reads, as lazy DataFrames."""

    records: DataFrame
    journal_keys: DataFrame
    journal_catalog: DataFrame
    language_codes: DataFrame
    kind_code_map: DataFrame
    thesaurus_codes: DataFrame
    loaded_patents: DataFrame
    loaded_authors: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "ImportInputs":
        names = (RECORD_TABLE,) + LOOKUP_TABLES + TARGET_TABLES
        frames = {n: read_table(spark, root, n) for n in names}
        for n in LOOKUP_TABLES:
            frames[n] = with_lookup_order(frames[n])
        frames["records"] = frames.pop(RECORD_TABLE)
        return cls(**frames)
