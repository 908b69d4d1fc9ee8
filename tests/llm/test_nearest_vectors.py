"""The vector search against all inner products, over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from scoreflow.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, shard int, score double, `row` string"


def _exact(rows, k, asked):
    usable = [(i, np.array(v, dtype=np.float64)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    want = {}
    for i, v in usable:
        if asked(i):
            near = sorted((-(v * w).sum(), j) for j, w in usable if j != i and len(v) == len(w))[:k]
            want[i] = [(j, -s) for s, j in near]
    return want


def _found(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(5)
    rows = [(i, np.float32(pick.normal(size=8) * pick.uniform(0.5, 3)).tolist()) for i in range(1, 300)]
    rows += [(i, rows[6][1]) for i in range(300, 360)]  # copies: ties by id
    nan, inf = float("nan"), float("inf")
    return rows + [(400, None), (405, []), (410, [0.0] * 8), (415, [nan] * 8), (420, [inf] + [1.0] * 7), (425, [None] + [1.0] * 7),
                   (None, [1.0] * 8), (430, [1.0, 2.0]), (435, [2.0, 1.0]), (440, [1.0, 1.0, 1.0]), (2**60 + 5, [1.0] * 8)]


def test_full_recall_equals_all_inner_products(spark, vectors):
    df = spark.createDataFrame([(i, v, 1, 2.0, "x") for i, v in vectors], SCHEMA)
    got, want = _found(nearest_vectors(df, "vec_id % 5 = 0", k=7, recall=1.0)), _exact(vectors, 7, lambda i: i % 5 == 0)
    want.pop(440, None)  # nothing has its length
    assert {q: [j for j, _ in near] for q, near in got.items()} == {q: [j for j, _ in near] for q, near in want.items()}
    for q, near in got.items():
        assert [s for _, s in near] == pytest.approx([s for _, s in want[q]], rel=1e-12)
    assert nearest_vectors(df.where("false"), "true").count() == 0


def test_recall_is_kept_on_vectors_without_structure(spark):
    pick = np.random.default_rng(6)
    rows = [(i, pick.normal(size=32).tolist()) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got, want = _found(nearest_vectors(df, "vec_id % 50 = 0", k=10)), _exact(rows, 10, lambda i: i % 50 == 0)
    hits = sum(len({j for j, _ in got[q]} & {j for j, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
