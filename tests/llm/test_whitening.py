"""Whitening against numpy's own eigenvalues, and on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from carrierlake.llm.whitening import cholesky_factor, deviations, principal_axes, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 7)) * [3, 2.5, 2, 1.5, 1, 0.5, 0.1] @ rng.normal(size=(7, 7))).astype(np.float32)
    rows = [(k, v.tolist(), "clash") for k, v in enumerate([*vectors, vectors[0], vectors[0]])]
    rows += [(900, None, ""), (901, [1.0, None] + [0.0] * 5, ""), (902, [float("nan")] * 7, ""),
             (903, [float("inf")] * 7, ""), (904, [], "")]
    result = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert sorted(set(result.vec_id)) == list(range(302)) and len(result) == 302 * 4

    whole = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(result.n) == {len(distinct)} and result.identity_error.max() < 1e-9
    for k in range(4):
        part = result[result.component == k + 1].sort_values("vec_id")
        want = (whole[part.vec_id % 300 * (part.vec_id < 300)] - distinct.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-9
        assert part.explained.iloc[0] == pytest.approx(values[-1 - k] / values.sum())
        assert part.deviation.iloc[5] == ((len(distinct) * whole[5] - distinct.sum(axis=0)) ** 2).sum()


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_fewer_components_than_asked_for(spark):
    rows = [(k, [float(k), 2.0 * k, 1.0], "") for k in range(10)]
    result = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(result.component) == {1} and result.explained.iloc[0] == pytest.approx(1)
    assert result.whitened.std(ddof=0) == pytest.approx(1)


def test_factor_and_axes_of_a_matrix_with_equal_and_zero_eigenvalues():
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(9, 9)))
    matrix = turn @ np.diag([5, 5, 3, 1, 1e-6, 0, 0, 0, 0]) @ turn.T
    factor = cholesky_factor(matrix)
    assert np.abs(factor @ factor.T - matrix).max() < 1e-12
    values, axes = principal_axes(matrix)
    assert values[:5] == pytest.approx([5, 5, 3, 1, 1e-6], rel=1e-6)
    assert np.abs(axes[:, :5].T @ axes[:, :5] - np.eye(5)).max() < 1e-8


def test_deviations_beyond_a_long_are_null():
    rows, sums = np.array([[1 << 40, 0], [3, 4]]), np.array([0, 0])
    assert deviations(rows, 10, sums) == [None, 2500]
