"""The waiting list of rejected records and its replay."""

import dataclasses

import pytest

from patmill.plans.import_run import ImportPlan
from patmill.plans.replay import replay_rejected_records
from patmill.sinks.target import ImportInterrupted, ParquetTarget
from tests.fixtures import make_inputs, record, records

UNKNOWN = (("xx", "Made-up text"),)


def first_run(spark, scratch):
    rows = [record(0, 0, 0, pn="US1"), record(0, 1, 0, pn="US2", abstracts=UNKNOWN),
            record(0, 2, 0, pn="US3", abstracts=UNKNOWN), record(0, 2, 0, pn="US3", abstracts=UNKNOWN),
            record(0, 3, 0, pn="US4", abstracts=()), record(0, 4, 0, pn="US5", abstracts=UNKNOWN, titles=())]
    inputs = make_inputs(spark, records(spark, rows))
    target = ParquetTarget(spark, f"{scratch}/target")
    ImportPlan.prepare(inputs, target=target).run(target, keep_rejected=True)
    language = spark.createDataFrame([("xx", "xx", "Other", "latin")], inputs.language_codes.schema)
    return target, inputs, dataclasses.replace(inputs, language_codes=inputs.language_codes.union(language))


def reasons(target):
    return sorted((r.pn, r.reason) for r in target.waiting().select("pn", "reason").collect())


def test_replay_imports_what_the_corrected_lookups_accept(spark, scratch):
    target, inputs, corrected = first_run(spark, scratch)
    assert reasons(target) == [("US2", "UNKNOWN_ABSTRACT_LANGUAGE"), ("US3", "UNKNOWN_ABSTRACT_LANGUAGE"),
                               ("US3", "UNKNOWN_ABSTRACT_LANGUAGE"), ("US4", "NO_ABSTRACT"), ("US5", "UNKNOWN_ABSTRACT_LANGUAGE")]
    assert replay_rejected_records(inputs, target).count() == 0
    replayed = replay_rejected_records(corrected, target)
    assert sorted(map(tuple, replayed.collect())) == [
        ("PB000043", "US2 A1", 0, 1, 0, "UNKNOWN_ABSTRACT_LANGUAGE"), ("PB000044", "US3 A1", 0, 2, 0, "UNKNOWN_ABSTRACT_LANGUAGE"),
        ("PB000045", "US3 A1", 0, 2, 0, "UNKNOWN_ABSTRACT_LANGUAGE")]
    assert reasons(target) == [("US4", "NO_ABSTRACT"), ("US5", "NO_TITLE")]
    assert replay_rejected_records(corrected, target).count() == 0
    assert sorted(r.label for r in target.committed("patents").collect()) == [f"PB00004{i}" for i in range(2, 6)]
    assert reasons(target) == [("US4", "NO_ABSTRACT"), ("US5", "NO_TITLE")]


def test_a_stopped_replay_leaves_the_list_as_it_was(spark, scratch, monkeypatch):
    target, _, corrected = first_run(spark, scratch)
    before = reasons(target)
    run = ImportPlan.run
    with monkeypatch.context() as patch:
        patch.setattr(ImportPlan, "run", lambda self, *args, **options: run(self, *args, stop_after=4, **options))
        with pytest.raises(ImportInterrupted):
            replay_rejected_records(corrected, target)
    assert reasons(target) == before and target.committed("patents").count() == 1
    assert replay_rejected_records(corrected, target).count() == 3


def test_a_target_that_cannot_be_read_is_not_taken_for_an_empty_one(spark, scratch, tmp_path):
    (tmp_path / "target" / "_batches").mkdir(parents=True)
    (tmp_path / "target" / "_batches" / "part-0.parquet").write_text("damaged")
    with pytest.raises(Exception, match="part-0.parquet"):
        ParquetTarget(spark, f"{scratch}/target").last_numbers("PB")
