"""Whitening against a plain eigenvalue decomposition and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from furrow.llm import whitening


def symmetric(values: list[float]) -> np.ndarray:
    """A random matrix with the given eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize("values", [
    list(range(1, 41)), [5] * 20 + [1] * 10, [1e6, 1e3, 1.0, 1e-3], [3, 2, 0, 0], [7], [2, 2], [1 + 1e-9 * i for i in range(30)]])
def test_contours_find_every_component(values):
    matrix = symmetric(values)
    found, axes = whitening.strongest_components(matrix, 25)
    want = sorted((v for v in values if v > 0), reverse=True)[:25]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-9)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * max(values)
    assert np.abs(axes.T @ axes - np.eye(len(want))).max() < 1e-6


def test_counts_of_eigenvalues():
    diagonals = whitening.tridiagonal(symmetric([1, 2, 2, 3, 10]))
    assert [whitening.count_below(diagonals, x) for x in (0.5, 1.5, 2.5, 9.9, 11)] == [0, 1, 3, 4, 5]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    points = np.floor(rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 64).astype(int) + 1_000_000
    points[:150] = points[0]
    odd = [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [], "x"), (903, [1, 2], "x"), (None, points[7].tolist(), "x"), (7, points[7].tolist(), "x")]
    rows = [(i, x.tolist(), "x") for i, x in enumerate(points)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, component string"), 4).toPandas()
    used = np.vstack((points, points[7], points[7]))
    n, sums = len(used), used.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(used.T, bias=True))
    assert len(got) == n * 4 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert got.vec_id.isna().sum() == 4
    for k in range(1, 5):
        part = got[(got.component == k) & (got.vec_id != 7)].dropna().sort_values("vec_id")
        ids = part.vec_id.to_numpy(int)
        want = (points[ids] - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0]), want * np.sign(want[0]), atol=1e-9)
        assert np.allclose(part.explained, values[-k] / values.sum())
        assert part.deviation.tolist() == ((n * points[ids] - sums) ** 2).sum(axis=1).tolist()


def test_vectors_without_spread_give_no_rows(spark):
    rows = [(1, [5, 5]), (2, [5, 5]), (3, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whitening.whiten(vectors, 2).count() == 0 and whitening.whiten(vectors.where("vec_id = 3"), 2).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i]) for i in range(9)], "vec_id long, vector array<long>")
    assert whitening.whiten(line, 2).select("component").distinct().count() == 1
