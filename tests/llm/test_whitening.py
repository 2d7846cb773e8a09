"""Whitening against a full eigendecomposition by numpy, and its parts on matrices with known answers."""

import math

import numpy as np
import pytest

from slotwise.llm import whitening


def test_eigenpairs_of_close_and_equal_eigenvalues():
    draw = np.random.default_rng(1)
    q, _ = np.linalg.qr(draw.normal(size=(40, 40)))
    wanted = np.concatenate([[9, 9, 9, 5, 5 - 1e-9, 4], np.linspace(3, 0, 34)])
    matrix = (q * wanted) @ q.T
    values, vectors = whitening.principal_components((matrix + matrix.T) / 2, 12)
    assert np.allclose(values, wanted[:12], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_matrices_without_or_with_one_direction():
    assert len(whitening.principal_components(np.zeros((3, 3)))[0]) == 0
    values, vectors = whitening.principal_components(np.diag([0.0, 4.0, 0.0]))
    assert values == pytest.approx([4]) and np.abs(vectors[:, 0]) == pytest.approx([0, 1, 0])
    assert whitening.principal_components(np.array([[2.0]]))[0] == pytest.approx([2])


def test_matches_numpy_on_odd_vectors(spark, scratch):
    draw = np.random.default_rng(2)
    mixed = draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20)) * 0.2
    rows = [(k, v.tolist(), "x") for k, v in enumerate(mixed)]
    rows += [(1000 + k, mixed[0].tolist(), "x") for k in range(150)]  # copies do not move the mean
    good = len(rows)
    rows += [(2000, None, "x"), (2001, [None] * 20, "x"), (2002, [math.nan] * 20, "x"), (2003, [math.inf] + [0.0] * 19, "x"),
             (2004, [1.0, 2.0], "x"), (2005, [], "x")]
    found = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string"),
                               f"{scratch}/fit").toPandas()
    x = np.floor(np.array([r[1] for r in rows[:good]]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centre = (n * x - sums) / n
    values, vectors = np.linalg.eigh(np.cov(((n * fit - sums) / n).T, bias=True))
    wanted = centre @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(got.index) == [r[0] for r in rows[:good]] and list(got.columns) == list(range(1, 17))
    assert np.allclose(np.abs(got.to_numpy()), np.abs(wanted), atol=1e-8)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:16] / values.sum())
    exact = dict(zip([r[0] for r in rows[:good]], ((n * x - sums) ** 2).sum(1), strict=True))
    assert all(exact[k] == d for k, d in zip(found["vec_id"], found["deviation"], strict=True))


def test_nothing_to_whiten(spark, scratch):
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for name, rows in (("none", []), ("one", [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), ("null", [(1, None)])):
        found = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), f"{scratch}/{name}")
        assert found.columns == columns and found.collect() == []
