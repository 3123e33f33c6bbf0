"""Whitened embeddings against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from sensor_analytics.llm import whitening


def matrix_with(values: list[float], seed: int = 0) -> np.ndarray:
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5, 0.1], [4, 4, 4, 1, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5], [1e-9, 1e-12, 0, 0, 0], [7], [2, 1],
    list(np.linspace(1.0, 1.1, 64)),
])
def test_slicing_numbers_the_leading_eigenvalues(values):
    matrix = matrix_with(values)
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    wanted = [v for v in sorted(values, reverse=True)[:4] if v > 1e-13 * max(values)]
    assert np.allclose(found, wanted, rtol=1e-11, atol=1e-14 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(wanted)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))


def test_no_variance_gives_no_component():
    assert len(whitening.leading_eigenpairs(np.zeros((3, 3)), 4)[0]) == 0


SCHEMA = "vec_id long, embedding array<float>, n string"


def test_rows_equal_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)]
    # repeats, which count once, and vectors that cannot be used
    rows += [(1000 + i, data[0].tolist(), None) for i in range(200)] + [(None, data[1].tolist(), None)]
    rows += [(-1, None, None), (-2, [], None), (-3, [1.0] * 5 + [None], None), (-4, [1.0] * 5 + [float("nan")], None),
             (-5, [float("-inf")] * 6, None), (-6, [1.0, 2.0], None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 501 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-9

    x = np.floor(data.astype(float) * 256).astype(int)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    own = found[found["vec_id"].between(0, 299)].sort_values("vec_id")
    result = np.stack(own["whitened"])
    assert np.allclose(result * np.sign((result * white).sum(axis=0)), white, atol=1e-8)
    assert own["deviation"].tolist() == [int(((300 * row - x.sum(axis=0)) ** 2).sum()) for row in x]
    assert np.allclose(own["explained"].iloc[0], values / np.trace(covariance))


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(same).collect()] == [(1, 0, [])] * 2
    assert whitening.whiten(spark.createDataFrame([(1, None, None)], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
