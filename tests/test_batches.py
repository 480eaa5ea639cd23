"""Batches of an import target: equal load times, retries and stops at any step."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from patmill.plans import import_run
from patmill.plans.import_run import ImportPlan
from patmill.sinks.target import ImportInterrupted, ParquetTarget
from tests.fixtures import make_inputs, record, records

RUN_TS = datetime(2026, 1, 2, 3, 4, 5)


def plan_of(spark, target, rows, **options):
    return ImportPlan.prepare(make_inputs(spark, records(spark, rows)), run_ts=RUN_TS, target=target, **options)


def test_two_imports_with_one_load_time_both_stay(spark, scratch):
    target = ParquetTarget(spark, f"{scratch}/target")
    for number in ("US1", "US2"):
        plan_of(spark, target, [record(pn=number)]).run(target)
    got = target.committed("patents").select("label", "patent_number").collect()
    assert sorted(map(tuple, got)) == [("PB000042", "US1 A1"), ("PB000043", "US2 A1")]
    ids = [r.author_id for r in target.committed("authors").collect()]
    assert sorted(ids) == [100, 101, 102, 103]


def test_retry_leaves_no_rows_of_the_earlier_attempt(spark, scratch):
    target = ParquetTarget(spark, f"{scratch}/target")
    plan_of(spark, target, [record()], batch_id="007").run(target)
    plan_of(spark, target, [record(assignees=(), inventors=())], batch_id="007").run(target)
    assert [tuple(r) for r in target.committed("patents").select("label", "batch_id").collect()] == [("PB000042", "007")]
    assert target.committed("authors").count() == target.committed("addresses").count() == 0


def test_stop_while_writing_audit_outputs_commits_nothing(spark, scratch, monkeypatch):
    target = ParquetTarget(spark, f"{scratch}/target")
    with monkeypatch.context() as patch:
        def stop(self):
            raise ImportInterrupted("stopped before the diagnostics")
        patch.setattr(ImportPlan, "diagnostics", stop)
        with pytest.raises(ImportInterrupted):
            plan_of(spark, target, [record()], batch_id="b").run(target)
    assert target.batches().count() == target.committed("patents").count() == 0
    result = plan_of(spark, target, [record()], batch_id="b").run(target)
    assert target.committed("patents").count() == 1
    assert spark.read.parquet(result["audit"]["summary"]).first().migrated == 1


def test_null_and_odd_codes_are_all_in_the_unmatched_file(spark, scratch):
    target = ParquetTarget(spark, f"{scratch}/target")
    result = plan_of(spark, target, [record(ipcs=("Z9", None))]).run(target)
    file = spark.read.option("header", True).option("nullValue", "none").csv(result["audit"]["unmatched_codes"])
    assert sorted(r.Code or "" for r in file.collect()) == ["", "Z9"]


def test_keys_with_a_vertical_bar_and_long_labels(spark):
    from patmill.operators.lookups import first_per_key
    from patmill.operators.numbering import max_label
    keys = spark.createDataFrame([("A|B", "C", "J1"), ("A", "B|C", "J2")],
                                 "country_code string, kind_code string, journal_id string")
    assert first_per_key("journal_keys", keys).count() == 2
    labels = spark.createDataFrame([("PB000007",), ("PB" + "9" * 20,)], "label string")
    assert max_label(labels).first()[0] == 7


def test_mappings_align_lists_with_the_first_column(spark):
    from patmill.operators.mapping import many, map_records, one
    rows = spark.createDataFrame([("P", ["a", "a", "b"], ["x"], [1, 2])],
                                 "pn string, lead array<string>, single array<string>, short array<int>")
    got = map_records(rows, [many("lead", F.col("lead")), one("pn", F.col("pn")),
                             many("single", F.col("single")), many("short", F.col("short"))])
    assert [tuple(r) for r in got.collect()] == [("a", "P", "x", 1), ("a", "P", "x", 2), ("b", "P", "x", None)]
    once = map_records(rows, [one("pn", F.col("pn")), many("lead", F.col("lead"))])
    assert [tuple(r) for r in once.collect()] == [("P", "a")]


def test_values_that_do_not_fit_the_target_are_named(spark):
    from patmill.operators.target import conform_to_target
    from patmill.schemas import TARGET
    rows = spark.createDataFrame([("7", "Ann"), ("seven", "Bob")], "AUTHOR_ID string, author_name string")
    got = conform_to_target(rows, TARGET["authors"], misfits="misfits").collect()
    assert [tuple(r) for r in got] == [(7, "Ann", ""), (None, "Bob", "author_id")]


def test_conflicting_keys_stop_an_import_except_in_journal_keys(spark):
    from patmill.operators.lookups import LookupKeyConflict
    inputs = make_inputs(spark, records(spark, [record()]),
                         journal_keys=[("US", "A1", "J-US-A"), ("US", "A1", "J-US-B")])
    assert ImportPlan.prepare(inputs, strict_lookups=True).first_label == 42
    inputs.language_codes = inputs.language_codes.union(
        spark.createDataFrame([("EN", "en", "Other", "latin")], inputs.language_codes.schema))
    with pytest.raises(LookupKeyConflict, match="language_codes"):
        ImportPlan.prepare(inputs, strict_lookups=True)


def test_patents_without_a_required_value_are_set_aside(spark, monkeypatch, scratch):
    checked = import_run.validate
    # Rules that let a record without a publication date pass.
    monkeypatch.setattr(import_run, "validate", lambda *args: checked(*args).withColumn(
        "date_published", F.when(F.col("pn") != "US2", F.col("date_published"))))
    inputs = make_inputs(spark, records(spark, [record(family_pos=0, pn="US1"), record(family_pos=1, pn="US2"),
                                                record(family_pos=2, pn="US3")]))
    target = ParquetTarget(spark, scratch)
    plan = import_run.ImportPlan.prepare(inputs, target=target)
    assert [tuple(r) for r in plan.incomplete_patents().collect()] == [("PB000044", "date_published")]
    plan.run(target)
    assert {r.label for r in target.committed("patents").collect()} == {"PB000042", "PB000043"}
    assert {r.label for r in target.committed("patent_authors").collect()} == {"PB000042", "PB000043"}
