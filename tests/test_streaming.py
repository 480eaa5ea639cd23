"""Streaming jobs over export files landing in a folder, across restarts."""

from pyspark.sql import functions as F

from patmill.operators.lookups import Lookups
from patmill.plans.import_run import ImportPlan
from patmill.plans.reports import reject_reason_counts
from patmill.sinks.target import ParquetTarget
from patmill.sources.tables import ImportInputs
from patmill.streaming.import_stream import run_import_stream
from patmill.streaming.reject_counts import run_reject_counts, stream_records, totals


def _land(spark, records, folder, file_idx):
    records.where(F.col("file_idx") == file_idx).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/drop-{file_idx}")


def test_reject_counts_survive_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    inputs = ImportInputs.from_folder(spark, root)
    lookups = Lookups.load(inputs)
    landing = f"{scratch}/landing"
    files = sorted(r.file_idx for r in inputs.records.select("file_idx").distinct().collect())
    _land(spark, inputs.records, landing, files[0])

    def drain():
        stream = (spark.readStream.schema(inputs.records.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(landing))
        run_reject_counts(spark, stream, lookups, f"{scratch}/counts", f"{scratch}/checkpoint")

    drain()
    for f in files[1:]:
        _land(spark, inputs.records, landing, f)
    drain()
    drain()  # a restart with nothing new must not count anything twice
    got = {r.reason: r.records for r in totals(spark, f"{scratch}/counts").collect()}
    want = {r.reason: r.records for r in reject_reason_counts(spark, root).collect()}
    assert got == want


def test_stream_import_numbers_across_batches(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    inputs = ImportInputs.from_folder(spark, root)
    target = ParquetTarget(spark, f"{scratch}/target")
    stream = stream_records(spark, root, "patent_records*.parquet", inputs.records.schema)
    run_import_stream(spark, inputs, stream, target, f"{scratch}/checkpoint", strict_lookups=False)
    stream = stream_records(spark, root, "patent_records*.parquet", inputs.records.schema)
    run_import_stream(spark, inputs, stream, target, f"{scratch}/checkpoint", strict_lookups=False)
    labels = sorted(int(r.label[2:]) for r in target.committed("patents").select("label").collect())
    accepted = [r for r in reject_reason_counts(spark, root).collect() if r.reason == "ACCEPTED"][0].records
    assert len(labels) == accepted
    assert labels == list(range(labels[0], labels[0] + len(labels)))


def test_small_files_are_imported_together(spark, data_dir, scratch):
    inputs = ImportInputs.from_folder(spark, f"{data_dir}/sf0.001")
    inputs.records.repartition(6).write.parquet(f"{scratch}/in/patent_records.parquet")
    records = stream_records(spark, f"{scratch}/in", "patent_records*.parquet", inputs.records.schema)
    target = ParquetTarget(spark, f"{scratch}/target")
    run_import_stream(spark, inputs, records, target, f"{scratch}/checkpoint", strict_lookups=False)
    assert target.batches().count() == 1
    assert target.committed("patents").count() == ImportPlan.prepare(inputs).patents().count()


def test_stream_import_over_many_files_matches_one_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    inputs = ImportInputs.from_folder(spark, root)
    target = ParquetTarget(spark, f"{scratch}/target")
    landing = f"{scratch}/landing"
    files = sorted(r.file_idx for r in inputs.records.select("file_idx").distinct().collect())
    _land(spark, inputs.records, landing, files[0])

    def drain():
        stream = (spark.readStream.schema(inputs.records.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(landing))
        run_import_stream(spark, inputs, stream, target, f"{scratch}/checkpoint", strict_lookups=False)

    drain()
    for f in files[1:]:
        _land(spark, inputs.records, landing, f)
    drain()
    drain()  # a restart with nothing new must not import anything twice
    assert target.batches().count() == len(files)
    patents = target.committed("patents").select("label", "patent_number").collect()
    numbers = sorted(int(r.label[2:]) for r in patents)
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))
    once = ImportPlan.prepare(inputs).patents().select("patent_number").collect()
    assert sorted(r.patent_number for r in patents) == sorted(r.patent_number for r in once)


def test_batch_history_counts_every_committed_row(spark, data_dir, scratch):
    from patmill.schemas import WRITE_ORDER
    root = f"{data_dir}/odd"
    inputs = ImportInputs.from_folder(spark, root)
    target = ParquetTarget(spark, f"{scratch}/target")
    landing = f"{scratch}/landing"
    files = sorted(r.file_idx for r in inputs.records.select("file_idx").distinct().collect())
    for f in files:
        _land(spark, inputs.records, landing, f)
    stream = (spark.readStream.schema(inputs.records.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(landing))
    run_import_stream(spark, inputs, stream, target, f"{scratch}/checkpoint", strict_lookups=False)
    history = target.history().collect()
    assert len(history) == len(files) * len(WRITE_ORDER)
    assert all(r.committed_at is not None for r in history)
    for name in WRITE_ORDER:
        assert sum(r.rows for r in history if r.table == name) == target.committed(name).count()
