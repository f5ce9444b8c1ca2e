"""Eigenpairs and whitened embeddings against plain computations, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from streamtally.llm.eigen import count_above, largest_eigenpairs
from streamtally.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


def _matrices():
    rng = np.random.default_rng(2)
    yield np.cov(rng.standard_normal((400, 40)).T * np.linspace(1, 9, 40)[:, None])
    yield np.cov(rng.standard_normal((7, 40)).T)
    yield np.diag([5.0] * 20 + [1.0] * 30)
    # One eigenvalue far above a dense group.
    spread = np.linalg.qr(rng.standard_normal((60, 60)))[0]
    yield spread @ np.diag([900.0, *np.linspace(61, 60, 59)]) @ spread.T
    yield np.diag([1e5, 3.0, 1.0])
    yield np.zeros((4, 4))
    yield np.array([[2.0]])


@pytest.mark.parametrize("matrix", list(_matrices()))
def test_eigenpairs_equal_a_full_decomposition(matrix):
    every = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = largest_eigenpairs(matrix, 16)
    assert len(values) == min(16, (every > max(every[0], 0) * 1e-9).sum())
    assert np.allclose(values, every[: len(values)], rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * max(every[0], 1))
    assert count_above(matrix, 1.5) == (every > 1.5).sum()


def test_whitened_vectors_have_unit_covariance_over_the_distinct_ones(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.1, 3, 12)).astype(np.float32)
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    # One vector repeated often, and rows that can't be used.
    rows += [(1000 + i, vectors[0].tolist(), "copy") for i in range(500)]
    rows += [(2000, None, None), (2001, [None] * 12, None), (2002, [float("nan")] * 12, None), (2003, [float("inf")] * 12, None), (2004, [1.0], None), (2005, [], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(table, components=5)
    found = {r.vec_id: r for r in whiten(table, model, key="vec_id").collect()}
    assert sorted(found) == [*range(300), *range(1000, 1500)]

    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    want = (x - fit.mean(axis=0)) @ directions / np.sqrt(values)
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert np.allclose(model.explained, values / np.trace(covariance)) and model.identity_error < 1e-9
    assert [found[i].deviation for i in range(300)] == ((x * len(fit) - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found[1000].whitened == found[0].whitened


def test_tables_without_components(spark):
    for rows in ([], [(1, None, None)], [(1, [0.5, 1.0], None), (2, [0.5, 1.0], None)]):
        table = spark.createDataFrame(rows, SCHEMA)
        model = fit_whitening(table)
        assert len(model.explained) == 0 and all(r.whitened == [] for r in whiten(table, model, key="vec_id").collect())


def test_far_entries_do_not_overflow(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0], None), (2, [-3e38, 1.0], None)], SCHEMA)
    found = whiten(table, fit_whitening(table), key="vec_id").collect()
    assert [r.deviation for r in found] == [None, None] and all(abs(abs(r.whitened[0]) - 1) < 1e-9 for r in found)
