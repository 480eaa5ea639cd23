"""Headed lookup CSV files read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as a string: commas inside quotes stay in the cell, every
    double quote is then deleted, and empty or missing cells are ``''``.

    Types are never inferred; extra cells beyond the header are ignored.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .csv(path))
    return raw.select(*[F.coalesce(F.translate(F.col(f"`{c}`"), '"', ""), F.lit("")).alias(c.replace('"', ""))
                        for c in raw.columns])
