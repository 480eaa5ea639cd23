"""Whitening of vectors: directions of greatest variance, each scaled to variance one.

The covariance is factored by Cholesky with pivots, V = L L^T. One-sided Jacobi rotations then make
the columns of L orthogonal. Their squared norms are the eigenvalues of V and their directions its
eigenvectors; V itself is never rotated, so small eigenvalues keep their accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.session import stable


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with sums ``sums``; ``components`` has one unit eigenvector per row."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance by component."""
        return self.eigenvalues / self.trace

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``, one column per component."""
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def integer_vectors(vectors: DataFrame, steps: int = 256, column: str = "embedding") -> DataFrame:
    """Adds ``x``: the vector in whole steps of ``1 / steps``, rounded down, so that sums are exact.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so are
    vectors that are not of the most frequent length (of equally frequent ones the longest).
    """
    entries = F.transform(column, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & usable)
    length = whole.groupBy(F.size(column).alias("d")).count().agg(F.max_by("d", F.struct("count", "d"))).first()[0]
    return whole.where(F.size(column) == (length or 0)).withColumn(
        "x", F.transform(entries, lambda c: F.floor(c * steps).cast("long")))


#: Tasks that add up the sums of all others.
ADDERS = 16


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """Sum over all vectors ``x`` of what ``part`` returns for a block of them, a small matrix of ``kind``.

    Each task adds up its own blocks, a few tasks add those sums, and the driver adds the few.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(sums.as_py(), kind) for batch in batches for sums in batch.column(0))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    sums = rows.select("x").mapInArrow(partial, "sums binary").repartition(ADDERS).mapInArrow(added, "sums binary").collect()
    return sum(np.frombuffer(row.sums, kind) for row in sums)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == v`` for a positive semi-definite ``v``, one column per rank.

    Each step takes the largest entry left on the diagonal and stops where only rounding is left, so
    a constant or repeated dimension adds no column.
    """
    rest, columns = v.astype(float), []
    least = len(v) * np.finfo(float).eps * max(v.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(v)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
    return np.array(columns).T.reshape(len(v), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to double precision (one-sided Jacobi)."""
    a = factor.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(a.shape[1] - 1):
            for j in range(i + 1, a.shape[1]):
                ii, jj, ij = a[:, i] @ a[:, i], a[:, j] @ a[:, j], a[:, i] @ a[:, j]
                if abs(ij) <= 1e-15 * np.sqrt(ii * jj):
                    continue
                turned = True
                z = (jj - ii) / (2 * ij)
                t = (1.0 if z >= 0 else -1.0) / (abs(z) + np.hypot(1.0, z))
                c = 1 / np.hypot(1.0, t)
                a[:, i], a[:, j] = c * a[:, i] - c * t * a[:, j], c * t * a[:, i] + c * a[:, j]
        if not turned:
            break
    return a


def fit(rows: DataFrame, components: int = 4) -> Whitening | None:
    """Whitening to the ``components`` directions of greatest variance of the vectors ``x`` of ``rows``.

    Fewer directions are returned where the vectors vary in fewer, and None where they don't vary.
    The covariance is centred before it is multiplied out, which takes a second pass over the rows.
    """
    if rows.isEmpty():
        return None
    first = _summed(rows, lambda x: np.append(x.sum(0), len(x)), np.int64)
    sums, n = first[:-1], int(first[-1])
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(rows, scatter).reshape(len(mean), -1) / n
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (rotated ** 2).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")[:components]
    if not len(order):
        return None
    return Whitening(n, sums, eigenvalues[order], (rotated[:, order] / np.sqrt(eigenvalues[order])).T,
                     float(covariance.trace()))


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors ``x`` of ``rows`` and the identity."""
    k = len(fitted.components)

    def scatter(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return white.T @ white

    return float(np.abs(_summed(rows, scatter).reshape(k, k) / fitted.n - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 4, column: str = "embedding") -> DataFrame:
    """Whitened coordinates of all usable vectors: one row per vector and component, numbered from 1.

    The whitening is fitted on every distinct vector once, so that copies don't draw it their way.
    ``deviation`` is the squared distance of a vector from their mean times ``n`` squared, in whole
    steps and exact; ``explained`` the component's share of the variance. Rows with equal ``vec_id``
    are returned each; see :func:`integer_vectors` for the rows left out. No rows are returned where
    all vectors are equal.
    """
    rows = integer_vectors(vectors.select("vec_id", column), column=column).select("vec_id", "x")
    once = stable(rows.select("x").distinct())
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    fitted = fit(once, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(once, fitted)
    # Beyond this size, squares could leave 64 bits, and whole numbers of any size take over.
    far = 1e9 / np.sqrt(len(fitted.sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.components)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            exact = x.astype(object) if float(np.abs(x).max()) * fitted.n > far else x
            apart = exact * fitted.n - fitted.sums
            deviation = pa.array([Decimal(int(d)) for d in (apart * apart).sum(1)], pa.decimal128(38, 0))
            m = len(x)
            each = pa.array(np.repeat(np.arange(m), k))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(each),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), m),
                "n": np.full(m * k, fitted.n), "deviation": deviation.take(each),
                "whitened": fitted.apply(x).ravel(), "explained": np.tile(fitted.explained, m),
                "identity_error": np.full(m * k, error)})

    return rows.mapInArrow(project, schema)
