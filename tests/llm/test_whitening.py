"""Whitening against the eigenvectors of the covariance matrix."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.llm.whitening import scaled_vectors, whiten


def by_vector(found):
    out = {}
    for r in found:
        out.setdefault((r.vec_id, r.deviation), {})[r.component] = r.whitened
    return out


def test_same_as_eigenvectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.5, (300, 12)) * np.linspace(0.1, 2, 12) + rng.normal(0, 1, (300, 1))
    # One dimension never varies, and one repeats another.
    x[:, 3], x[:, 4] = 0.25, x[:, 5]
    rows = [(i, [float(c) for c in v], i) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [1.0, None], 0), (902, [math.inf], 0), (903, [math.nan], 0)]
    made = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<float>, n int").repartition(4)
    found = whiten(scaled_vectors(made), 20).collect()

    whole = np.array([[math.floor(float(np.float32(c)) * 64) + 1_000_000 for c in v] for _, v, _ in rows + rows[:2]])
    n, total = len(whole), whole.sum(axis=0)
    centred = whole - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = [i for i in np.argsort(-values) if values[i] > 1e-9 * values.max()]
    assert len(order) == 10
    assert len(found) == n * len(order)
    assert {r.n for r in found} == {n}
    for c, i in enumerate(order, 1):
        expected = dict(zip(range(300), centred @ vectors[:, i] / math.sqrt(values[i]), strict=False))
        mine = [r for r in found if r.component == c]
        side = np.sign(mine[0].whitened * expected[mine[0].vec_id])
        for r in mine:
            assert abs(r.whitened * side - expected[r.vec_id]) < 1e-8
            assert abs(r.explained - values[i] / values.sum()) < 1e-10
            assert r.deviation == int(((n * whole[r.vec_id] - total) ** 2).sum())
            assert r.identity_error < 1e-9


def test_rows_without_deviation(spark):
    kind = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 7]), (2, [5, 7])], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, []), (None, [])], kind)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    far = spark.createDataFrame([(1, [2**40]), (2, [0]), (None, [0])], "vec_id long, vector array<long>")
    found = whiten(far, shift=0).collect()
    assert {r.vec_id: r.deviation for r in found} == {1: None, 2: None, None: None}
