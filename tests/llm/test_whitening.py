"""Whitening against a dense eigensolver, on made-up vectors."""

import numpy as np
import pytest

from geolattice.llm.whitening import count_below, fit_whitening, leading_eigenpairs, whiten


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_eigenpairs(size):
    rng = np.random.default_rng(size)
    half = rng.standard_normal((size, size)) * np.logspace(0, 3, size)
    matrix = half @ half.T
    want = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = leading_eigenpairs(matrix, min(8, size))
    assert np.allclose(values, want[: len(values)], rtol=1e-12, atol=1e-12 * want[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * want[0]
    assert count_below(matrix, want.mean()) == (want < want.mean()).sum()


def test_tied_eigenvalues():
    values, vectors = leading_eigenpairs(np.diag([5.0, 2, 5, 2, 0, 5, 1, 0]), 8)
    assert np.allclose(values, [5, 5, 5, 2, 2, 1, 0, 0], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(8), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 6)) * [9, 7, 5, 3, 2, 1] * 100).astype(int) + 100_000
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    odd = [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [], "x"), (903, [1, 2], "x"), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<long>, whitened string")
    model = fit_whitening(df, "v", 4)
    used = np.array([*vectors, vectors[0]])
    assert model.n == 301 and model.sums.tolist() == used.sum(0).tolist()
    covariance = np.cov(used.T, bias=True)
    assert np.allclose(model.eigenvalues, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-10)
    assert np.allclose(model.explained, model.eigenvalues / np.trace(covariance))
    got = np.array([r.whitened for r in whiten(df, model, "v").collect()])
    assert got.shape == (301, 4)
    assert np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9


def test_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, v array<double>")
    model = fit_whitening(same, "v")
    assert len(model.eigenvalues) == 0
    assert [r.whitened for r in whiten(same, model, "v").collect()] == [[], [], []]
    broken = spark.createDataFrame([(1, [float("nan")]), (2, [float("inf")])], "vec_id long, v array<double>")
    assert fit_whitening(broken, "v") is None
    assert whiten(broken, None, "v").count() == 0
