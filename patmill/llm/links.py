"""Links between rows: skew-proof groups, components inside a task and across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.session import stable


def spread_groups(rows: DataFrame, key: str, item: str, size: int) -> DataFrame:
    """Deal rows out so that all pairs of a group meet, though no task needs a whole large group.

    A group of up to ``size`` rows stays together. A larger one is cut into blocks by the hash of
    ``item``, and each pair of blocks becomes a group of its own, so every pair of rows still meets.
    Adds ``meeting`` (rows with the same value belong together and follow one another within a
    partition), ``block`` and ``across`` (whether the meeting is between two different blocks).
    """
    large = stable(rows.groupBy(key).count().where(F.col("count") > size)
                   .select(F.col(key).alias("_key"), F.ceil(F.col("count") / size).alias("_blocks")))
    block = F.when(F.col("_blocks").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(item), F.col("_blocks"))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce(F.col("_blocks"), F.lit(1)).cast("int") - 1)
    return (
        rows.join(large, F.col(key) == F.col("_key"), "left")
        .withColumn("block", block)
        .withColumn("_other", F.explode(others))
        .withColumn("across", F.col("block") != F.col("_other"))
        .withColumn("meeting", F.xxhash64(key, F.least("block", "_other"), F.greatest("block", "_other")))
        .drop("_key", "_blocks", "_other")
        .repartition("meeting").sortWithinPartitions("meeting"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "meeting") -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that no group is cut between two tables."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        start = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if start:
            yield table.slice(0, start).combine_chunks()
        rest = table.slice(start)
    if rest is not None:
        yield rest.combine_chunks()


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it reaches over the edges (a[i], b[i])."""
    root = np.arange(n)
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != (above := root[root])).any():
            root = above


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return stable(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node each linked node can reach: columns ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b`` in any direction. Nodes that reach no smaller node
    are left out. Alternates large-star and small-star steps, which need about as many rounds as
    the logarithm of the longest chain. The minima are checkpointed before they are joined, so
    that Spark can split the join of a node with very many neighbours over tasks.
    """
    edges, before = _distinct_edges(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stable(both.groupBy("a").agg(F.min("b").alias("low"))
                     .select("a", F.least("a", "low").alias("low")))
        edges = _distinct_edges(both.join(low, "a").where("b > a")
                                .select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = stable(edges.groupBy("a").agg(F.min("b").alias("low")))
        edges = _distinct_edges(edges.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
            .select("edge.*"))
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
