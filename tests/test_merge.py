"""Merging exports: one patent per number, whatever the order and number of runs."""

import dataclasses
from datetime import datetime

from pyspark.sql import functions as F

from patmill.plans.merge import merge_exports, merged_patents
from patmill.schemas import WRITE_ORDER
from patmill.sinks.merged import MergeTarget
from tests.fixtures import make_inputs, record, records


def exported(row: tuple, day: int) -> tuple:
    return (*row[:4], datetime(2026, 1, day), *row[5:])


# File 2 arrives late: it was exported before file 1.
ROWS = [
    exported(record(0, 0, 0, pn="US9", titles=[("en", "old")], ipcs=("A23L1",)), 1),
    exported(record(0, 1, 0, pn="X0", titles=[("en", "loaded")]), 1),
    exported(record(0, 2, 0, pn="", titles=[("en", "no number")]), 1),
    exported(record(1, 0, 0, pn="US1", titles=[("en", "first")]), 3),
    exported(record(1, 1, 0, pn="US9", titles=[("en", "new")], inventors=(), ipcs=("A23L2", "Z1")), 3),
    exported(record(2, 0, 0, pn="US9", titles=[("en", "late")]), 2),
    exported(record(2, 0, 1, pn="US0", titles=[("en", "other")]), 2),
]


def content(target: MergeTarget) -> dict[str, list]:
    """All tables without the numbers of their authors, which every merge gives anew."""
    owners = {name: target.rows(name).drop("bucket", "author_id", "date_addition", "date_received", "inserted_date")
              for name in [*WRITE_ORDER, "versions"]}
    return {name: sorted(map(repr, rows.collect())) for name, rows in owners.items()}


def test_one_run_over_all_files_equals_one_run_per_file(spark, scratch):
    inputs = make_inputs(spark, records(spark, ROWS + ROWS[:1]))
    whole, single = MergeTarget(spark, f"{scratch}/whole", 4), MergeTarget(spark, f"{scratch}/single", 4)
    attempt = merge_exports(inputs, whole)
    assert sorted((r.label, r.patent_number, r.was_loaded, r.file_idx, r.english_title) for r in merged_patents(whole).collect()) == [
        ("PB000041", "X0 A1", True, 0, "loaded"), ("PB000042", "US9 A1", False, 1, "new"),
        ("PB000043", "US1 A1", False, 1, "first"), ("PB000044", "US0 A1", False, 2, "other")]
    assert spark.read.parquet(whole.audit_path(attempt, "set_aside")).select("family_pos").collect() == [(2,)]
    assert whole.table("authors").count() == whole.table("authors").distinct().count() == 7

    for file_idx in range(3):
        merge_exports(dataclasses.replace(inputs, records=inputs.records.where(F.col("file_idx") == file_idx)), single)
    assert content(single) == content(whole)
    assert single.table("authors").select("author_id").distinct().count() == 7


def test_merging_again_rewrites_nothing(spark, scratch):
    target = MergeTarget(spark, f"{scratch}/target", 8)
    inputs = make_inputs(spark, records(spark, [row for row in ROWS if row[5]]))
    merge_exports(inputs, target)
    assert merge_exports(inputs, target) is None
    newer = exported(record(5, 0, 0, pn="US1", titles=[("en", "newest")]), 9)
    merge_exports(dataclasses.replace(inputs, records=records(spark, [newer])), target)
    assert [len(r.buckets) for r in target.merges().orderBy("merged_at").collect()][1:] == [1]
    titles = {r.patent_number: r.english_title for r in merged_patents(target).collect()}
    assert titles == {"X0 A1": "loaded", "US9 A1": "new", "US1 A1": "newest", "US0 A1": "other"}
