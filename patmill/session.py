"""Spark session helpers and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting guards
# against hot keys such as one assignee on a tenth of all patents.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once no DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "patmill",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs cut long lineages and stage intermediate tables there so that a lost
    executor only costs a re-read, never a different numbering.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session: its own scratch folder is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="patmill-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable(df):
    """Checkpoint ``df`` to the shared folder, computing it only once.

    The frame is cached while the checkpoint is written (an eager checkpoint
    otherwise evaluates its input twice) and released afterwards. A lost
    executor then re-reads the checkpoint instead of recomputing the frame,
    so anything derived from sampling (such as range boundaries) stays fixed.
    """
    from pyspark import StorageLevel
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def written(df, name: str):
    """Write ``df`` to the shared folder and read it from there, computing it only once.

    Spark removes the files of its shuffles as soon as it is written. They would otherwise stay
    until the driver's memory is next cleaned, and several large steps would add up on disk.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, name)
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)
