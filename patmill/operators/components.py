"""Rows linked directly or through others, found without ever gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.session import stable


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


def groups_by_shared_keys(nodes: DataFrame, keyed: DataFrame) -> DataFrame:
    """Columns ``node`` and ``first``: the smallest node linked to each of ``nodes``, itself included.

    ``keyed`` has one row per ``node`` and ``key``; nodes with a key in common are linked. Each key
    links its nodes to the smallest of them, so that a key shared by very many makes no pairs.
    """
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("_last")).where("hub <> _last")
    edges = keyed.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    linked = connected_components(edges)
    return nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("first"))
