"""Whitening against a plain calculation, and eigenvectors that lie close together."""

import numpy as np
import pytest

from revspan.llm import whitening


def test_eigenvectors_are_exact_to_double_precision():
    rng = np.random.default_rng(3)
    turned = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        turned = turned @ (1.5 * np.eye(40, dtype=np.longdouble) - 0.5 * turned.T @ turned)
    spread = np.array([9, 9 - 1e-9, 9 - 2e-9, 5, 4, 4, *np.linspace(1, 0.1, 34)], np.longdouble)
    matrix = turned * spread @ turned.T
    values, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(values - spread).max() < 1e-17 * 100
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-17
    single = [0, 1, 2, 3, *range(6, 40)]  # the two equal ones have no eigenvectors of their own
    assert np.abs(np.abs(np.diag(vectors.T @ turned))[single] - 1).max() < 1e-16
    assert np.abs((vectors.T @ turned)[3:, :3]).max() < 1e-17


@pytest.mark.parametrize("clustered", [False, True])
def test_whitening_equals_a_plain_calculation(spark, clustered):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 6)) * ([3, 3, 2, 1, 1, 0.5] if clustered else [5, 4, 3, 2, 1, 0.5]) + 100
    vectors = [*data.tolist(), data[0].tolist(), None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")],
               [float("inf")] * 6, [1.0], []]
    rows = spark.createDataFrame([(i % 290 or None, v, "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, packed string").repartition(5)
    found, model = whitening.whiten(rows)
    found = found.collect()
    x = np.floor(np.array(data, np.float32).astype(float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert model.count == n and len(found) == 301
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    plain = (x - sums / n) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {int(r.deviation): np.array(r.whitened) for r in found}
    signs = np.sign(got[int(((n * x[0] - sums) ** 2).sum())] * plain[0])
    for own, expected in zip(x, plain):
        assert np.allclose(got[int(((n * own - sums) ** 2).sum())], signs * expected, atol=1e-9)
    assert model.identity_error < 1e-12
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_vectors_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, model = whitening.whiten(same)
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in found.orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])]
    none, model = whitening.whiten(same.where("vec_id > 5"))
    assert model is None and none.count() == 0


def test_large_entries_have_exact_deviations(spark):
    rows = spark.createDataFrame([(0, [1e12, 3.0]), (1, [-1e12, 5.0])], "vec_id long, embedding array<double>")
    found, _ = whitening.whiten(rows)
    x = [int(2 * 256e12), -2 * 256]
    assert {int(r.deviation) for r in found.collect()} == {x[0] ** 2 + x[1] ** 2}
