"""Whitened components against a library's eigenvectors, and their covariance against the identity."""

from __future__ import annotations

import numpy as np
import pytest

from trialscope.llm.whitening import leading_components, whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 40), np.logspace(3, -3, 40), np.ones(40), np.repeat([3.0, 2.0, 1.0], [5, 20, 15]), np.repeat([2.0, 0.0], [6, 34]),
    1 + np.arange(40) * 1e-9, 1 + np.arange(40) * 1e-13, np.zeros(3), np.array([7.0]), np.array([2.0, 1.0])])
def test_leading_components(values):
    basis = _rotation(len(values))
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 32)
    want = np.sort(values[values > 0])[::-1][:32]
    assert np.allclose(found, want, rtol=1e-9, atol=1e-10 * values.max())
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-10 * max(1, values.max()))


def _table(vectors: np.ndarray) -> list[tuple]:
    return [(k, v.tolist(), 1) for k, v in enumerate(vectors.astype(np.float32))]


def test_whitened_embeddings(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(400, 40)) * np.linspace(2, 0.3, 40)).astype(np.float32)
    found = whitened_components(spark.createDataFrame(_table(vectors), SCHEMA).repartition(5)).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, basis = np.linalg.eigh(covariance)
    want = (centred @ basis / np.sqrt(values))[:, ::-1][:, :32]
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert table.shape == (400, 32) and list(table.columns) == list(range(1, 33))
    got = table.to_numpy()
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-8)
    assert np.abs(got.T @ got / n - np.eye(32)).max() < 1e-8 and found.identity_error.unique().max() < 1e-8
    shares = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[::-1][:32] / values.sum(), rtol=1e-9)
    deviations = found.groupby("vec_id").deviation.first()
    assert deviations.tolist() == ((n * x - sums) ** 2).sum(1).tolist() and set(found.n) == {n}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(10, None, 1), (11, [], 1), (12, [nan, 1.0, 0.0], 1), (13, [1.0, -inf, 0.0], 1), (14, [None, 1.0, 2.0], 1), (15, [1.0, 2.0], 1), (16, [1e30, 0.0, 0.0], 1)]
    good = [(1, [1.0, 0.0, 0.0], None), (1, [1.0, 0.0, 0.0], None), (2, [0.0, 1.0, 0.0], 2), (None, [0.0, 0.0, 0.0], 1), (3, [3.0, -2.0, 0.0], 1)]
    table = spark.createDataFrame(good + odd, SCHEMA).selectExpr("*", "'own' as x", "1 as whitened", "'own' as deviation")
    found = whitened_components(table).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((k, c) for k in (0, 1, 1, 2, 3) for c in (1, 2))  # the third entry never varies
    assert {r.n for r in found} == {5} and max(r.identity_error for r in found) < 1e-10
    assert whitened_components(table.limit(0)).collect() == []
    assert whitened_components(spark.createDataFrame(odd[:5], SCHEMA)).collect() == []
    assert whitened_components(spark.createDataFrame(good[:2], SCHEMA)).collect() == []
