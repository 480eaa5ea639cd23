"""Linked tables from a mapping list of all six forms (all values made up)."""

from pyspark.sql import functions as F

from patmill.operators.linked_tables import (
    computed, copied, generated, listed, map_linked_tables, single, together)


def test_all_mapping_forms(spark):
    records = spark.createDataFrame(
        [(2, "B", ["x"], [("Eve", None)]), (1, "A", ["p", "q", "r"], [("Ann", "Rome"), ("Bo", "")]), (3, "C", ["z"], None)],
        "pos int, pn string, notes array<string>, people array<struct<name string, town string>>")
    tables = map_linked_tables(records, [
        together("person", ["name", "town"], F.col("people")),
        generated("person", "id"),
        single("person", "pn", F.col("pn")),
        listed("person", "note", F.col("notes")),
        copied("link", "person_id", "person", "id"),
        single("link", "pn", F.col("pn")),
        generated("link", "link_id"),
        computed("town", ["town"], "person", lambda rows: F.filter(rows["town"], lambda t: t != "")),
    ], ["pos"])
    rows = {name: sorted(map(tuple, t.collect()), key=str) for name, t in tables.items()}
    assert rows == {
        "person": [("Ann", "Rome", 1, "A", "p"), ("Bo", "", 2, "A", "q"), ("Eve", None, 3, "B", "x")],
        "link": [(1, "A", 1), (2, "A", 2), (3, "B", 3)],
        "town": [("Rome",)],
    }
    assert tables["town"].columns == ["town"]
