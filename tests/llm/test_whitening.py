"""Whitening against numpy's eigenvectors and exact sums in Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roomlens.llm.whitening import count_above, leading_eigenpairs, whiten


@pytest.mark.parametrize("values", [
    [5.0], [3, 3, 2, 2, 1, 1], 10.0 ** np.linspace(0, -9, 12), np.ones(12), 1 + 1e-9 * np.arange(12), [4, 2, 0, 0, 0],
    np.linspace(1, 1.01, 40),
])
def test_leading_eigenpairs(values):
    values = np.sort(np.array(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(matrix, 8)
    assert len(found) == min(8, (values > 1e-12).sum())
    assert np.allclose(found, values[: len(found)], rtol=0, atol=1e-13 * values[0])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert count_above(matrix, values[0] * 0.9999999) == (values > values[0] * 0.9999999).sum()


def test_no_variance_has_no_components():
    assert len(leading_eigenpairs(np.zeros((3, 3)), 8)[0]) == 0


def test_whitened_rows(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((900, 12)) * np.linspace(1, 3, 12)
    vectors[10:20] = vectors[10]
    odd = [(None, vectors[3].tolist()), (7, vectors[5].tolist()), (901, None), (902, []), (903, [math.nan] * 12), (904, [None] * 12), (905, [math.inf] * 12), (906, [1.0] * 5)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(*r, "kept") for r in rows], "vec_id int, embedding array<double>, n string").repartition(7)
    found = whiten(table, count=8)
    assert found.schema["vec_id"].dataType.simpleString() == "int"
    found = found.collect()

    used = np.floor(np.concatenate([vectors, vectors[[3, 5]]]) * 1024).astype(int) + 100_000
    n, total = len(used), used.sum(axis=0)
    covariance = np.cov(used.T, bias=True)
    values, components = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    plain = (used - total / n) @ components[:, :8] / np.sqrt(values[:8])
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-12
    own = {i: {r.component: r for r in found if r.vec_id == i} for i in range(30) if i != 7}
    for i, parts in own.items():
        assert int(parts[1].deviation) == sum((n * int(x) - int(t)) ** 2 for x, t in zip(used[i], total))
        for k in range(8):
            assert abs(abs(parts[k + 1].whitened) - abs(plain[i, k])) < 1e-9
            assert abs(parts[k + 1].explained - values[k] / np.trace(covariance)) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_variance(spark, rows):
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0
