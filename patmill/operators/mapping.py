"""User-supplied column mappings from nested records to flat table rows.

A mapping names a target column and the expression that fills it. The first
mapping sets how many rows a record gives: one for a single value, one per
element for a list. Later lists align with it by position (NULL where they are
shorter, cut where longer); single values and one-element lists repeat on every
row. Everything stays a column expression evaluated inside the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mapping:
    column: str
    expr: Column
    many: bool = False


def one(column: str, expr: Column) -> Mapping:
    """A single value per record."""
    return Mapping(column, expr, False)


def many(column: str, expr: Column) -> Mapping:
    """A list per record, one element per output row."""
    return Mapping(column, expr, True)


def map_records(records: DataFrame, mappings: list[Mapping], keep: list[str] | None = None) -> DataFrame:
    """Rows of one target table built from ``mappings`` over ``records``.

    ``keep`` lists record columns carried along (for example the source
    position) ahead of the mapped columns.
    """
    keep = keep or []
    lists = [m.expr if m.many else F.array(m.expr) for m in mappings]
    staged = records.select(*keep, *[value.alias(f"_m{i}") for i, value in enumerate(lists)])
    rows = staged.select("*", F.posexplode("_m0").alias("_row", "_lead"))
    aligned = [F.when(F.size(f"_m{i}") == 1, F.get(f"_m{i}", F.lit(0))).otherwise(F.get(f"_m{i}", F.col("_row")))
               for i in range(1, len(mappings))]
    return rows.select(*keep, *[value.alias(m.column) for m, value in zip(mappings, [F.col("_lead"), *aligned])])
