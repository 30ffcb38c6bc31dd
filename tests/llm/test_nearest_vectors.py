"""Top-k search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.llm import nearest_vectors
from ledgerlens.llm.nearest_vectors import nearest, whole_vectors


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)]) for i in range(120)]
    rows += [(i, rows[5][1]) for i in range(200, 240)]
    rows += [(300, None), (301, [1.0, None]), (302, [math.inf]), (303, [math.nan]), (None, [1.0]), (304, []), (305, [9.0]), rows[3]]
    made = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(4)
    whole = {
        i: [math.floor(float(np.float32(x)) * 1024) for x in v]
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    vectors = whole_vectors(made)
    assert {r.vec_id: r.vector for r in vectors.collect()} == whole
    found = {}
    for r in nearest(vectors, vectors.filter("vec_id % 10 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in [i for i in whole if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        assert sorted(found.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    assert not found


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors(spark, n):
    vectors = spark.createDataFrame([(i, [1, 2]) for i in range(n)], "vec_id long, vector array<long>")
    assert nearest(vectors, vectors).count() == n * (n - 1)
