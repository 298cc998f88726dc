"""Whitening against numpy's own eigenvectors and exact whole numbers."""

import math

import numpy as np
import pytest

from eventloom.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, component string, label int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "v", "c", 1) for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 1, 1, 5]), np.zeros((3, 3)), np.eye(4) * 3, np.ones((6, 6)), np.array([[0, 1.0], [1, 0]]), np.diag(10.0 ** -np.arange(12)),
    np.cov(np.random.default_rng(1).normal(size=(40, 300))), np.cov(np.random.default_rng(2).normal(size=(30, 9)))])
def test_eigenvectors(matrix):
    values, vectors = whitening.eigenvectors(matrix)
    size = max(np.linalg.norm(matrix), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-14
    assert np.linalg.norm(matrix @ vectors - vectors * values) < 1e-13 * size


def test_whitened_equals_brute_force(spark):
    random = np.random.default_rng(4)
    good = [(i, [float(np.float32(c)) for c in row]) for i, row in enumerate(random.normal(size=(80, 12)) * np.linspace(0.1, 1, 12))]
    good += [good[3], good[3], (None, good[5][1])]
    odd = [(100, None), (101, [None] + [0.1] * 11), (102, [math.nan] * 12), (103, [math.inf] + [0.0] * 11)]
    found = whitening.whitened(frame(spark, good + odd)).collect()
    whole = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in good]
    n, sums = len(whole), [sum(x) for x in zip(*whole)]
    values, vectors = np.linalg.eigh(np.cov(np.array(whole, float).T, bias=True))
    expected = {}
    for (i, _), x in zip(good, whole):
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums))
        for k in range(8):
            expected[i, k + 1] = (deviation, abs((np.array(x) - np.array(sums) / n) @ vectors[:, -1 - k]) / math.sqrt(values[-1 - k]))
    assert len(found) == 8 * n
    for r in found:
        deviation, size = expected[r["vec_id"], r["component"]]
        assert r["n"] == n and r["deviation"] == deviation and abs(r["whitened"]) == pytest.approx(size, abs=1e-8)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum()) and r["identity_error"] < 1e-8


def test_distances_stay_exact_beyond_64_bits():
    rows = 3_000_000_000
    found = whitening.Whitening(rows, np.array([rows * 100_000, rows * 100_001]), np.zeros((2, 0)), np.zeros(0))
    assert int(found.deviations(np.array([[101_000, 99_001]]))[0].as_py()) == 2 * (1000 * rows) ** 2


def test_tables_without_variance(spark):
    for vectors in ([], [(1, None)], [(1, [])], [(1, [0.5, 0.5])], [(1, [0.5]), (2, [0.5])]):
        assert whitening.whitened(frame(spark, vectors)).collect() == []
    short = whitening.whitened(frame(spark, [(1, [0.5, 0.25]), (2, [0.5]), (3, [])])).collect()
    assert {r["vec_id"] for r in short} == {1, 2, 3} and {r["component"] for r in short} == {1, 2}
