"""Whitening against numpy's eigenvectors of the plain covariance."""

import numpy as np
import pytest

from patmill.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x")
                                  for i, v in rows], "vec_id long, embedding array<float>, component string")


def test_coordinates_equal_those_of_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8))).astype(np.float32)
    data[:100] = data[0]
    found = whitening.whiten(vectors(spark, enumerate(data.tolist()))).collect()
    x = np.floor(256 * data.astype(float)).astype(np.int64)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 300 * 4
    white = {(r.vec_id, r.component): r for r in found}
    for k in range(4):
        expected = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
        got = np.array([white[i, k + 1].whitened for i in range(300)])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert white[0, k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-10)
    for i in range(300):
        row = white[i, 1]
        assert (row.n, int(row.deviation)) == (n, sum(int(d) ** 2 for d in n * x[i] - sums))
        assert row.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 2]), (None, [5, 2]), (2, None), (3, []), (4, [1, None]),
            (5, [float("nan"), 1]), (6, [float("inf"), 1]), (7, [1, 2, 3]), (8, [-0.0, 2])]
    found = whitening.whiten(vectors(spark, rows)).collect()
    # The second dimension is constant, so that only one component has any variance.
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.component, r.n) for r in found) == [
        (-1, 1, 4), (0, 1, 4), (0, 1, 4), (1, 1, 4), (8, 1, 4)]
    assert all(r.explained == pytest.approx(1) for r in found)


def test_large_deviations_stay_exact(spark):
    rows = [(i, [3e6 * i, -1e6 * i * i]) for i in range(60)]
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(vectors(spark, rows)).collect()}
    x = [[int(np.floor(256 * float(np.float32(c)))) for c in v] for _, v in rows]
    sums = [sum(v[d] for v in x) for d in (0, 1)]
    assert found == {i: sum((60 * v[d] - sums[d]) ** 2 for d in (0, 1)) for i, v in enumerate(x)}
    assert max(found.values()) > 2 ** 63


@pytest.mark.parametrize("rows", [[], [(1, [1, 2]), (2, [1, 2])], [(1, None)]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(vectors(spark, rows)).collect() == []


def test_factors_of_a_matrix_of_low_rank():
    rng = np.random.default_rng(1)
    root = rng.normal(size=(12, 3)) * [1, 1e-3, 1e-6]
    factor = whitening.pivoted_cholesky(root @ root.T)
    assert np.allclose(factor @ factor.T, root @ root.T, atol=1e-14)
    turned = whitening.orthogonal_columns(factor)
    assert np.allclose(turned @ turned.T, root @ root.T, atol=1e-14)
    gram = turned.T @ turned
    scale = np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    assert np.abs(gram / scale - np.eye(len(gram))).max() < 1e-13
