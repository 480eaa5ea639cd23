"""Several linked tables from one list of column mappings.

Each mapping fills one or more columns of a table. A table's first mapping that
is not a generated ID sets how many rows a record gives; further lists align with
it by position, and single values and one-element lists repeat. A table can read
the finished rows of tables that start earlier in the list.

A record's rows stay inside that record until the end, so linking tables needs no
join. Only a generated ID moves data: the row counts of the source positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patmill.operators.numbering import running_sums


@dataclass(frozen=True)
class Linked:
    """Columns of ``table`` and the list that fills them; no list stands for a generated ID.

    ``values`` gets the finished rows of earlier tables by name. With several
    columns its elements are structs with fields of the columns' names.
    """
    table: str
    columns: tuple[str, ...]
    values: Callable[[dict[str, Column]], Column] | None


def single(table: str, column: str, value: Column) -> Linked:
    """One value per record."""
    return Linked(table, (column,), lambda _: F.array(value))


def listed(table: str, column: str, values: Column) -> Linked:
    """A list per record, one element per row."""
    return Linked(table, (column,), lambda _: values)


def together(table: str, columns: list[str], values: Column) -> Linked:
    """Several columns from one list of structs."""
    return Linked(table, tuple(columns), lambda _: values)


def generated(table: str, column: str) -> Linked:
    """An ID that counts the table's rows from 1 without gaps, in source order."""
    return Linked(table, (column,), None)


def copied(table: str, column: str, source: str, source_column: str | None = None) -> Linked:
    """A column of another table's rows of the same record."""
    return Linked(table, (column,), lambda rows: rows[source][source_column or column])


def computed(table: str, columns: list[str], source: str, rule: Callable[[Column], Column]) -> Linked:
    """Values that ``rule`` makes from the list of another table's finished rows."""
    return Linked(table, tuple(columns), lambda rows: rule(rows[source]))


def map_linked_tables(records: DataFrame, mappings: list[Linked], order: list[str]) -> dict[str, DataFrame]:
    """The tables that ``mappings`` describe, by name.

    ``order`` names columns that are unique per record and give the source
    order. A NULL or empty first list gives no rows.
    """
    staged, rows = records, {}
    for table in dict.fromkeys(m.table for m in mappings):
        parts = [m for m in mappings if m.table == table]
        filled = [m for m in parts if m.values is not None]
        if not filled:
            raise ValueError(f"table {table} has only generated IDs")
        staged = staged.withColumns({f"_{table}_{m.columns[0]}": m.values(rows) for m in filled})
        lead = F.col(f"_{table}_{filled[0].columns[0]}")
        if len(filled) < len(parts):
            counts = staged.select(*order, F.coalesce(F.array_size(lead), F.lit(0)).alias("_rows"))
            before = running_sums(counts, order, ["_rows"])
            staged = staged.join(before.select(*order, F.col("_rows_before").alias(f"_{table}_before")), order)
        staged = staged.withColumn(f"_{table}", F.transform(lead, _row_maker(table, parts, filled[0])))
        rows[table] = F.col(f"_{table}")
    return {table: staged.select(F.inline(made)) for table, made in rows.items()}


def _row_maker(table: str, parts: list[Linked], first: Linked) -> Callable[[Column, Column], Column]:
    """The function from an element of the first list and its place to a finished row."""
    def row(element: Column, place: Column) -> Column:
        fields = []
        for m in parts:
            if m.values is None:
                fields.append((F.col(f"_{table}_before") + place + 1).cast("long").alias(m.columns[0]))
                continue
            items = F.col(f"_{table}_{m.columns[0]}")
            value = element if m is first else F.get(items, F.when(F.array_size(items) == 1, 0).otherwise(place))
            fields += [(value[c] if len(m.columns) > 1 else value).alias(c) for c in m.columns]
        return F.struct(*fields)
    return row
