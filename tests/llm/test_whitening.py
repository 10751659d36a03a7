"""Whitened values equal those of a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from meterbox.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int"


def slow_whitening(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whitened values, shares of the variance and squared deviations of all rows."""
    grid = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct * n - sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:count]
    whitened = (grid * n - sums) / n @ components[:, order] / np.sqrt(values[order])
    return whitened, values[order] / values.sum(), ((grid * n - sums) ** 2).sum(axis=1)


def test_whitening_matches_dense_solution(spark):
    random_values = np.random.default_rng(8)
    vectors = (random_values.normal(size=(300, 20)) * np.linspace(1, 3, 20)).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:40]])
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 20, 1), (903, [float("inf")] * 20, 1)]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + odd
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 6).toPandas()
    assert len(found) == 6 * len(vectors) and (found.n == 300).all() and (found.identity_error < 1e-9).all()
    whitened, explained, deviation = slow_whitening(vectors, 6)
    found = found.sort_values(["vec_id", "component"])
    values = found.whitened.to_numpy().reshape(-1, 6)
    signs = np.sign((values * whitened).sum(axis=0))
    assert np.allclose(values * signs, whitened, atol=1e-8)
    assert np.allclose(found.explained.to_numpy().reshape(-1, 6), explained, rtol=1e-9)
    assert (found.deviation.to_numpy().reshape(-1, 6) == deviation[:, None]).all()


def test_few_and_short_vectors(spark):
    def whiten(rows):
        return whitening.whiten(spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], SCHEMA)).collect()
    assert whiten([]) == [] and whiten([None]) == [] and whiten([[]]) == [] and whiten([[1.0, 2.0]] * 3) == []
    found = whiten([[1.0], [0.0, 0.0], [1.0, 0.0]])
    assert sorted((r.vec_id, r.component, r.n, abs(r.whitened)) for r in found) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1)]


@pytest.mark.parametrize("values", [
    np.exp(-np.arange(200) / 10), 1 + np.linspace(0, 0.2, 150), np.repeat([2.0, 1.0], [20, 60]), np.array([3.0])])
def test_eigenpairs_are_exact_to_rounding(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, size, 16)
    assert np.allclose(found, np.sort(values)[::-1][:16], atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
