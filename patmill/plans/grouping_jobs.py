"""Jobs that recognise the same invention and the same inventor across a folder's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patmill.operators import families
from patmill.sources.tables import RECORD_TABLE, read_table


def patent_families(spark: SparkSession, root: str) -> DataFrame:
    """The extended family of every patent, so that editors index each invention once."""
    return families.patent_families(read_table(spark, root, RECORD_TABLE))


def resolve_inventors(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every inventor occurrence, as the import gives each occurrence an ID of its own."""
    return families.resolve_inventors(read_table(spark, root, RECORD_TABLE))
