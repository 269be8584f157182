"""Whitening against the eigenvectors that numpy finds."""

import numpy as np
import pytest

from starloom.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string, place long"


def symmetric(values, seed=3):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    matrix = basis * np.array(values, float) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("matrix", [
    symmetric(np.arange(1, 41)), symmetric([5.0] * 4 + [2.0] * 4 + [0.0] * 4), symmetric(np.logspace(0, -12, 20)),
    np.eye(5), np.zeros((3, 3)), np.ones((6, 6)), np.array([[2.0]]), np.diag([1.0, 3.0, 2.0])])
def test_splitting_finds_the_eigenvectors(matrix):
    values, vectors = whitening.eigenvectors(matrix)
    size = np.linalg.norm(matrix) + 1
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * size)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-12


def test_polar_factor_is_orthogonal():
    matrix = np.random.default_rng(1).normal(size=(12, 12))
    left, _, right = np.linalg.svd(matrix)
    assert np.allclose(whitening.polar_factor(matrix), left @ right, atol=1e-12)


def test_whitened_vectors_equal_a_direct_computation(spark):
    made = np.random.default_rng(2).normal(size=(300, 6)) * [3, 1, 1, 2, 1, 0.5] + [0, 5, -2, 0, 0, 1]
    made[:, 4] = 0.25  # no variance: no component
    rows = [(i, v.tolist(), "text", i) for i, v in enumerate(made)] + [(7, made[7].tolist(), "text", 1)]
    odd = [(400, None), (401, []), (402, [1.0, 2.0]), (403, [1.0, None, 0.0, 0.0, 0.0, 0.0]),
           (404, [float("nan")] + [0.0] * 5), (405, [float("inf")] + [0.0] * 5)]
    vectors = spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], SCHEMA)
    fitted = whitening.fit(vectors, components=32)
    out = whitening.whiten(vectors, fitted)
    got = sorted(out.collect())
    assert out.columns == ["vec_id", "embedding", "place", "deviation", "whitened"]
    assert [r.vec_id for r in got] == sorted([*range(300), 7]) and fitted.rows == 301

    x = (np.floor(64 * np.array([r.embedding for r in got])) + 1_000_000).astype(np.int64)
    off = len(x) * x - x.sum(axis=0)
    assert [int(r.deviation) for r in got] == (off**2).sum(axis=1).tolist()
    values, directions = np.linalg.eigh((off / len(x)).T @ (off / len(x)) / len(x))
    values, directions = values[:0:-1], directions[:, :0:-1]
    expected, found = off / len(x) @ directions / np.sqrt(values), np.array([r.whitened for r in got])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(fitted.explained, values / values.sum())
    assert whitening.identity_error(out, fitted) < 1e-10


def test_deviations_past_64_bits_stay_exact(spark):
    vectors = spark.createDataFrame([(0, [1e6]), (1, [-1e6])] * 40, "vec_id long, embedding array<double>")
    deviation = whitening.whiten(vectors, whitening.fit(vectors)).first()["deviation"]
    assert int(deviation) == (80 * 64 * 10**6) ** 2


def test_tables_without_a_usable_vector(spark):
    for rows in ([], [(1, None, None, None), (2, [], None, None)]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        fitted = whitening.fit(vectors)
        out = whitening.whiten(vectors, fitted)
        assert out.collect() == [] and whitening.identity_error(out, fitted) == 0
