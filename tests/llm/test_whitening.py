"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fareline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


@pytest.mark.parametrize("size", [1, 2, 7, 40])
@pytest.mark.parametrize("rank", [1, 5, 40])
def test_components_are_eigenvectors(size, rank):
    columns = np.random.default_rng(size).normal(size=(size, min(rank, size))) * np.logspace(0, -3, min(rank, size))
    covariance = columns @ columns.T
    values, vectors = whitening.principal_components(covariance)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][: len(values)], rtol=1e-9, atol=1e-14 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(covariance @ vectors, vectors * values, atol=1e-13 * values[0])


def test_equal_eigenvalues():
    values, vectors = whitening.principal_components(np.diag([2.0, 5.0, 2.0, 5.0]))
    assert np.allclose(values, [5, 5, 2, 2]) and np.allclose(np.abs(vectors).sum(1), 1)


def _rows():
    drawn = np.random.default_rng(1).normal(size=(60, 5)) * [3, 1, 2, 0.5, 0.1]
    good = [(i, [float(np.float32(x)) for x in row]) for i, row in enumerate(drawn)]
    good += [(100 + i, good[7][1]) for i in range(50)] + [(None, good[8][1]), (3, good[9][1])]
    return good, [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [float("nan")] * 5), (203, [float("inf")] * 5), (204, [1.0]), (205, [])]


def test_whitened_vectors(spark):
    good, bad = _rows()
    table = spark.createDataFrame([(*row, 1, "x") for row in good + bad], SCHEMA).repartition(4)
    got = whitening.whitened(table).collect()
    steps = {id: np.floor(256 * np.array(row)).astype(int) for id, row in good[:60] + good[60:-1]}
    fitted = np.unique([np.floor(256 * np.array(row)).astype(int) for _, row in good], axis=0)
    n, sums = len(fitted), fitted.sum(0)
    covariance = np.cov(fitted.T, bias=True)
    values, vectors = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    assert len(got) == 4 * len(good) and {r.n for r in got} == {n}
    for k in range(4):
        rows = [r for r in got if r.component == k + 1 and r.id != 3]
        want = np.array([(steps[r.id] - sums / n) @ vectors[:, k] for r in rows]) / np.sqrt(values[k])
        found = np.array([r.whitened for r in rows])
        assert np.allclose(found, want, atol=1e-10) or np.allclose(found, -want, atol=1e-10)
        assert all(r.deviation == ((n * steps[r.id] - sums) ** 2).sum() for r in rows)
        assert np.isclose(rows[0].explained, values[k] / np.trace(covariance)) and rows[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_huge_entries(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0])], "vec_id long, embedding array<float>")
    assert [r.deviation for r in whitening.whitened(table).collect()] == [None, None]
