import glob
import os
import shutil

import pytest

from patmill.streaming.reject_counts import stream_records


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_reads_a_whole_table_in_either_layout(spark, scratch, layout):
    written, table = f"{scratch}/written", f"{scratch}/in/patent_records.parquet"
    spark.range(0, 90, 1, 1 if layout == "file" else 3).write.parquet(written)
    os.makedirs(f"{scratch}/in")
    if layout == "file":
        shutil.copy(glob.glob(f"{written}/part-*")[0], table)
    else:
        shutil.copytree(written, table)
    records = stream_records(spark, f"{scratch}/in", "patent_records*.parquet", "id long")
    (records.writeStream.format("parquet").option("path", f"{scratch}/out")
     .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(90))
