"""Queries whose job includes writing a target table or an audit file."""

import glob
from datetime import datetime

from patmill.plans import import_jobs
from patmill.plans.import_run import ImportPlan
from patmill.sources.tables import ImportInputs
from tests.compare import spark_rows


def test_patents_table_is_appended_and_read_back(spark, data_dir):
    root = f"{data_dir}/odd"
    run_ts = datetime(2026, 1, 15, 8, 30)
    got = import_jobs.patents_table(spark, root, run_ts=run_ts)
    want = ImportPlan.prepare(ImportInputs.from_folder(spark, root), run_ts=run_ts).tables()["patents"]
    # Parquet reads every column back as nullable; names and types must match.
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    _, g_rows = spark_rows(got)
    _, w_rows = spark_rows(want)
    assert sorted(map(repr, g_rows)) == sorted(map(repr, w_rows))


def test_import_log_file_is_headed_and_in_label_order(spark, data_dir, scratch):
    out = f"{scratch}/import_log"
    rows = import_jobs.import_log(spark, f"{data_dir}/odd", out=out)
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == "Label,PublicationNumber"
        lines += body[1:]
    labels = [line.split(",", 1)[0] for line in lines]
    assert labels == sorted(labels, key=lambda s: int(s[2:]))
    assert len(labels) == rows.count()


def test_history_lists_committed_batches_only_with_zero_counts(spark, scratch):
    from patmill.schemas import TARGET, WRITE_ORDER
    from patmill.sinks.target import ImportInterrupted, ParquetTarget
    target = ParquetTarget(spark, f"{scratch}/target")
    empty = {name: spark.createDataFrame([], TARGET[name]) for name in WRITE_ORDER}
    target.write_batch("b1", empty)
    try:
        target.write_batch("b2", empty, stop_after=2)
    except ImportInterrupted:
        pass
    rows = target.history().collect()
    assert sorted((r.batch_id, r.table, r.rows) for r in rows) == sorted(("b1", t, 0) for t in WRITE_ORDER)
