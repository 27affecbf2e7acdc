"""Whitened embeddings against numpy's own eigenvectors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from wordloom.llm.eigenpairs import eigenvalues_above, largest_eigenpairs
from wordloom.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("values", [
    range(40), [5] * 10 + [1] * 30, [1e6] + [1] * 39, [1] * 40, [7, 3] + [0] * 38, [1 + 1e-9 * i for i in range(40)], [3],
])
def test_eigenpairs(values):
    """Spread, equal, nearly equal and missing eigenvalues."""
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    for shift in (-1, 0.5, 2.5, 6.5):
        assert eigenvalues_above(matrix, shift) == (values > shift).sum()
    found, vectors = largest_eigenpairs(matrix, 8)
    want = np.sort(values)[::-1][:8]
    assert np.allclose(found, want[want > 0], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * values.max()
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def check(rows, vectors):
    """``rows`` of the result against a plain computation over the ``vectors`` (id, entries)."""
    numbers = np.floor(1024 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int) + 100_000
    n, total = len(numbers), numbers.sum(axis=0)
    centred = numbers - total / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = defaultdict(list)
    for r in rows:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        found[r.vec_id, int(r.deviation)].append((r.component, r.whitened))
    want = defaultdict(int)
    for (vec, _), row in zip(vectors, numbers.tolist()):
        want[vec, sum((n * x - int(s)) ** 2 for x, s in zip(row, total))] += 1
    assert {k: len(v) // min(8, len(total)) for k, v in found.items()} == want
    whitened = np.array([[w for _, w in sorted(found[k])] for k in found if want[k] == 1])
    if len(whitened) == n:
        assert np.allclose(np.cov(whitened.T, bias=True), np.eye(len(whitened.T)), atol=1e-9)


def test_whitening(spark):
    """Odd vectors are left out; repeated rows and rows without id count."""
    random = np.random.default_rng(5)
    vectors = [(i, (random.normal(size=12) * range(1, 13)).tolist()) for i in range(60)]
    odd = [(100, None), (101, []), (102, [1.0] * 11 + [None]), (103, [float("nan")] * 12), (104, [float("inf")] * 12), (105, [1.0])]
    frame = spark.createDataFrame([(*row, 7, "clashing") for row in vectors + odd], SCHEMA)
    check(whiten(frame).collect(), vectors)
    repeated = [*vectors, vectors[3], (None, vectors[4][1])]
    check(whiten(spark.createDataFrame([(*row, 7, "clashing") for row in repeated], SCHEMA)).collect(), repeated)


def test_large_entries_stay_exact(spark):
    vectors = [(i, [float(i * 2**16), float(i * 7 % 50 * 2**15)]) for i in range(50)]
    check(whiten(spark.createDataFrame([(*row, 7, "clashing") for row in vectors], SCHEMA)).collect(), vectors)


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0])] * 3, [(1, None)]])
def test_without_variance(spark, vectors):
    assert whiten(spark.createDataFrame([(*row, 7, "clashing") for row in vectors], SCHEMA)).collect() == []
