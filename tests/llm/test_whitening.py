"""Contour eigenvectors against numpy's, and whitened vectors against a plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.contour import count_above, leading_eigenpairs, tridiagonal
from ledgerlens.llm.whitening import fit_whitening, whitened, whitened_components

RNG = np.random.default_rng(1)
TURN = np.linalg.qr(RNG.normal(size=(48, 48)))[0]
MATRICES = {
    "flat": np.cov(RNG.normal(size=(2000, 48)).T),
    "steep": TURN @ np.diag(10.0 ** -np.arange(0, 8, 1 / 6)) @ TURN.T,
    "repeated": TURN @ np.diag(np.repeat([5.0, 3, 3, 1], 12)) @ TURN.T,
    "low rank": np.cov(RNG.normal(size=(10, 48)).T),
    "identity": np.eye(48),
    "one": np.array([[4.0]]),
    "zero": np.zeros((5, 5)),
    # The more vectors, the closer the variances of directions without structure.
    "two above a dense rest": TURN @ np.diag([60.0, 50, *(30 + 1e-3 * np.arange(46))]) @ TURN.T,
    "two above an equal rest": TURN @ np.diag([60.0, 50, *(30 + 1e-7 * np.arange(46))]) @ TURN.T,
}


@pytest.mark.parametrize("name", MATRICES)
def test_no_leading_eigenpair_is_missed(name):
    matrix = (MATRICES[name] + MATRICES[name].T) / 2
    values, vectors = leading_eigenpairs(matrix, 20)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(20, (expected > 1e-11 * expected[0]).sum())
    np.testing.assert_allclose(values, expected[: len(values)], atol=1e-12 * max(1, expected[0]))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-10)


def test_inertia_counts_eigenvalues():
    matrix = MATRICES["flat"]
    form, values = tridiagonal(matrix), np.linalg.eigvalsh(matrix)
    for shift in RNG.uniform(values[0], values[-1], 50):
        assert count_above(shift, *form) == (values > shift).sum()


def test_components_match_a_plain_computation(spark):
    x = (RNG.normal(size=(300, 6)) @ RNG.normal(size=(6, 6)) * 60).astype(int) + 1_000_000
    odd = [(1000, None), (1001, [1, None, 3, 4, 5, 6]), (1002, [1, 2]), (1003, [])]
    rows = [*((k, [int(v) for v in r]) for k, r in enumerate(x)), (5, [int(v) for v in x[5]]), *odd]
    data = np.vstack((x, x[5:6]))
    got = whitened_components(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3), 4).toPandas()
    assert len(got) == 301 * 4 and set(got.n) == {301} and got.identity_error.max() < 1e-9
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 301)
    for k in range(1, 5):
        part = got[got.component == k].sort_values("vec_id")
        plain = (x - data.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        mine = part.drop_duplicates("vec_id").whitened.to_numpy()
        np.testing.assert_allclose(mine * np.sign(mine[0] * plain[0]), plain, atol=1e-8)
        np.testing.assert_allclose(part.explained, values[-k] / values.sum(), rtol=1e-9)
    exact = {k: sum((301 * int(v) - int(s)) ** 2 for v, s in zip(r, data.sum(axis=0))) for k, r in enumerate(x)}
    assert dict(zip(got.vec_id, got.deviation)) == exact


def test_incomplete_vectors_are_left_out_and_columns_stay(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (2, [1.0, 3.0]), (3, [5.0, 2.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [-inf, 1.0])]
    df = spark.createDataFrame(rows, "centre long, v array<double>")
    out = whitened(df, "v", fit_whitening(df, "v", 5), "w")
    assert out.columns == ["centre", "v", "w"] and sorted(r.centre for r in out.collect()) == [1, 2, 3]


@pytest.mark.parametrize("vectors", [[], [None], [[None]], [[1, 2]], [[1, 2], [1, 2]], [[]]])
def test_vectors_that_do_not_vary_give_no_rows(spark, vectors):
    df = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, vector array<long>")
    assert whitened_components(df).count() == 0
