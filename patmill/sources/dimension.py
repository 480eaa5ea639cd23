"""Dimension tables (the journal catalog) with a column list and a row filter.

Over JDBC the column list and filter are sent to the database as one query,
so only the needed rows and columns cross the network. Over files the same
request becomes a pruned, filtered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JOURNAL_COLUMNS = ("journal_id", "journal_name", "publisher_id")


def jdbc_dimension(spark: SparkSession, url: str, table: str, columns=JOURNAL_COLUMNS,
                   where: str | None = None, properties: dict | None = None,
                   fetch_size: int = 10_000) -> DataFrame:
    """Read ``columns`` of ``table`` over JDBC, filtered in the database."""
    query = f"SELECT {', '.join(columns)} FROM {table}" + (f" WHERE {where}" if where else "")
    reader = spark.read.format("jdbc").option("url", url).option("query", query) \
        .option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def file_dimension(df: DataFrame, columns=JOURNAL_COLUMNS, where: str | None = None) -> DataFrame:
    """The same request against a file-based dimension; Catalyst pushes it to the scan."""
    out = df.where(where) if where else df
    return out.select(*columns)
