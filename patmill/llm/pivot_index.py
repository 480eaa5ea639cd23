"""Near-duplicate vectors by the reference points (pivots) that lie nearest to them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.llm.links import connected_components, local_components, spread_groups, whole_groups
from patmill.session import stable

#: Rows of one pivot list that meet in one task at most, twice over.
BLOCK = 1024


def choose_pivots(rows: int, dimensions: int, seed: int = 7) -> np.ndarray:
    """Random directions to describe ``rows`` vectors by.

    Their number grows with the square root of the rows (64 to 16,384), so that the lists stay
    short; their size never depends on the data otherwise.
    """
    count = int(np.clip(2 * rows ** 0.5, 64, 16_384))
    points = np.random.default_rng(seed).normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector with length 1 in double precision; None if it has no direction."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not 0 < largest < np.inf:  # also false for NaN
        return None
    vector /= largest  # keeps very large and very small components in range
    return vector / np.linalg.norm(vector)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the ``length`` nearest pivots of each vector, nearest first."""
    near = vectors @ pivots.T
    some = np.argpartition(-near, length - 1, axis=1)[:, :length]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


def _linked(batches: Iterator[pa.RecordBatch], cosine: float, shared: int) -> Iterator[pa.RecordBatch]:
    """Links within each meeting: per vector the copies it links to, and the smallest vector it reaches."""
    for table in whole_groups(batches):
        meeting = table.column("meeting").to_numpy()
        for start, end in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(
                np.concatenate([[0], np.flatnonzero(np.diff(meeting)) + 1, [len(meeting)]]))):
            if end - start < 2:
                continue
            group = table.slice(start, end - start)
            ids, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
            order = np.array(group.column("pivots").to_pylist())
            numbers, places = np.unique(order, return_inverse=True)
            listed = np.zeros((len(ids), len(numbers)), np.float32)
            np.put_along_axis(listed, places.reshape(order.shape), 1, axis=1)
            # A pair meets in the list of every pivot it shares; it counts in the first of them.
            earlier = listed[:, numbers < group.column("pivot")[0].as_py()]
            pairs = (listed @ listed.T >= shared) & (earlier @ earlier.T == 0)
            if group.column("across")[0].as_py():
                block = group.column("block").to_numpy()
                pairs &= block[:, None] != block
            np.fill_diagonal(pairs, False)
            if not pairs.any():
                continue
            vectors = np.frombuffer(b"".join(group.column("vector").to_pylist()), np.float64).reshape(len(ids), -1)
            pairs &= vectors @ vectors.T >= cosine
            by_id = np.argsort(ids)
            a, b = np.nonzero(pairs[np.ix_(by_id, by_id)])
            root = local_components(len(ids), a, b)
            linked = np.unique(a)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[by_id][linked]), pa.array(ids[by_id][root[linked]]),
                 pa.array((pairs @ copies)[by_id][linked])], ["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, length: int = 10, shared: int = 3) -> DataFrame:
    """Link vectors of equal, non-null label with a cosine of at least ``cosine``.

    Returns for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest ``vec_id`` it reaches,
    itself included) and ``kept`` (whether that is its own). Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, nor do rows without label. Exact copies
    are compared once and counted as often as they occur. Vectors with different numbers of
    dimensions do not link. An empty table gives an empty result.

    Each vector is described by its ``length`` nearest pivots. Inverted lists by label and pivot
    bring vectors together; pairs that share at least ``shared`` pivots are verified by their exact
    cosine. Vectors near 0.98 share nearly all pivots, so hardly any link is missed.
    """
    size = vectors.select(F.size("embedding").alias("size")).agg(F.count("size"), F.max("size")).first()
    rows, dimensions = size[0], max(size[1] or 1, 1)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = choose_pivots(rows, dimensions)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                units = [unit_vector(x) for x in part.column("embedding").to_pylist()]
                full = np.zeros((len(units), dimensions))
                for row, unit in zip(full, units):
                    if unit is not None:
                        row[:len(unit)] = unit
                near = nearest_pivots(full, pivots, length).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id"), part.column("label"),
                    pa.array([None if x is None else x.tobytes() for x in units], pa.binary()),
                    pa.array([None if x is None else y.tolist() for x, y in zip(units, near)], pa.list_(pa.int32())),
                ], ["vec_id", "label", "vector", "pivots"])

    points = stable(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
                    .mapInArrow(described, "vec_id long, label string, vector binary, pivots array<int>"))
    usable = points.where("label is not null and vector is not null and vec_id is not null")
    content = F.sha2("vector", 256).alias("content")
    distinct = stable(usable.select("*", content).groupBy("label", "content").agg(
        F.min("vec_id").alias("node"), F.count("vec_id").alias("copies"),
        F.first("vector").alias("vector"), F.first("pivots").alias("pivots")))
    lists = distinct.select("label", "node", "copies", "vector", "pivots", F.explode("pivots").alias("pivot")).withColumn(
        "list", F.xxhash64("label", "pivot", F.length("vector")))
    links = stable(spread_groups(lists, "list", "node", BLOCK)
                   .select("meeting", "across", "block", "pivot", "node", "copies", "vector", "pivots")
                   .mapInArrow(lambda batches: _linked(batches, cosine, shared), "a long, b long, links long"))
    direct = links.groupBy("a").agg(F.sum("links").alias("links"))
    found = stable(
        distinct.join(direct, F.col("node") == F.col("a"), "left").drop("a")
        .join(connected_components(links).withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
        .select("label", "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "node").alias("component")))
    rows_of = usable.select("vec_id", "label", content).join(found, ["label", "content"]).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = points.where("label is null or vector is null or vec_id is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows_of.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
