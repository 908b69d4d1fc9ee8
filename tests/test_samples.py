"""Sampling, folds, quotas and medians."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreflow.operators import medians as M
from scoreflow.operators import sampling as S
from scoreflow.plans import samples as P
from scoreflow.plans import samples_sql as Q
from tests.oracle import assert_same


def test_quota_largest_remainder():
    assert S.quotas({0: 92, 1: 8}, 30) == {0: 28, 1: 2}
    assert S.quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert S.quotas({0: 3, 1: 4}, 10) == {0: 3, 1: 4}


@pytest.mark.parametrize(
    "job,sql,kwargs",
    [
        (P.stratified_sample, Q.STRATIFIED_SAMPLE_SQL, {}),
        (P.stratified_kfold, Q.STRATIFIED_KFOLD_SQL, {}),
        (P.stratified_holdout, Q.STRATIFIED_HOLDOUT_SQL, {}),
    ],
    ids=["sample", "kfold", "holdout"],
)
def test_matches_sql(spark, raw, job, sql, kwargs):
    assert_same(job(spark, raw, **kwargs), raw, sql)


def test_exact_sample_sizes_and_independence_of_partitioning(spark, sf01):
    a = P.stratified_sample(spark, sf01, n=300)
    counts = {r.TARGET: r["count"] for r in a.groupBy("TARGET").count().collect()}
    assert sum(counts.values()) == 300
    labels = P._labels(spark, sf01).repartition(7, "TARGET")
    b = S.stratified_sample(labels, 300, 42)
    assert sorted(r.SK_ID_CURR for r in a.collect()) == sorted(r.SK_ID_CURR for r in b.collect())


def test_folds_disjoint_complete_balanced(spark, sf01):
    folds = P.stratified_kfold(spark, sf01)
    total = folds.count()
    assert folds.select("SK_ID_CURR").distinct().count() == total
    per = folds.groupBy("fold", "TARGET").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in per if r.TARGET == label]
        assert max(sizes) - min(sizes) <= 1
    overall = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(overall) - min(overall) <= 1 and sum(overall) == total


def test_exact_median_interpolates_and_skips_empty(spark):
    df = spark.createDataFrame(
        [(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)], "a double, b double"
    )
    assert M.exact_medians(df, ["a", "b"]) == {"a": 2.5, "b": None}
    assert M.exact_medians(df, ["a"], accuracy=100) == {"a": 2.5}


def test_few_values_are_ranked_for_an_exact_median(spark):
    draw = F.xxhash64("id")
    gaps = F.when(draw % 3 == 0, float("nan")).when(draw % 100 == 1, draw % 1000)
    df = spark.range(0, 60_000, 1, 6).select((draw / 1e9).alias("spread"), (draw % 7).alias("few"), F.col("id").alias("rising"), gaps.alias("gaps"))
    cols = df.columns
    table = df.toPandas().astype(float)
    assert M.counted_medians(df, cols) == {c: (table[c].count(), np.nanmedian(table[c])) for c in cols}
    counts, bounds = M._brackets(df, cols, M.DEFAULT_ACCURACY)
    assert counts == dict(table.count())
    assert M._inside(df, cols, bounds).count() < 0.03 * sum(counts.values())


def test_median_stage_fills_and_drops_empty_columns(spark):
    df = spark.createDataFrame(
        [(1.0, None, 1), (2.0, None, 0), (3.0, None, 1), (10.0, None, 0), (None, None, 1)],
        "a double, b double, y int",
    )
    model = M.MedianAssembler(inputCols=["a", "b"]).fit(df)
    assert model.getMedians() == [2.5, None]
    assert model.vector_columns() == ["a"]
    vecs = [r.features[0] for r in model.transform(df).collect()]
    assert vecs == [1.0, 2.0, 3.0, 10.0, 2.5]


def test_approx_median_within_tolerance(spark, sf01):
    exact = {r.feature: r for r in P.training_medians(spark, sf01).collect()}
    approx = {r.feature: r for r in P.approx_training_medians(spark, sf01).collect()}
    assert set(exact) == set(approx)
    flat = P.training_feature_table(spark, sf01)
    for name in list(exact)[:20]:
        e, a = exact[name], approx[name]
        assert e.non_missing == a.non_missing and e.in_vector == a.in_vector
        if e.median is None:
            assert a.median is None
            continue
        vals = [r[0] for r in flat.select(name).collect() if r[0] is not None and r[0] == r[0]]
        n = len(vals)
        below = sum(v < a.median for v in vals)
        above = sum(v > a.median for v in vals)
        assert a.median in vals
        assert below <= 0.5 * n + 0.001 * n and above <= 0.5 * n + 0.001 * n


def test_a_quota_that_ends_among_repeated_keys_is_met_exactly(spark):
    rows = [(k // 7 if k % 5 else None, k % 2, k) for k in range(200)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int, row int")
    for n in (1, 30, 77, 200, 300):
        drawn = S.stratified_sample(df, n).collect()
        assert len(drawn) == len({r.row for r in drawn}) == min(n, 200)
        assert abs(sum(r.TARGET for r in drawn) - len(drawn) / 2) <= 0.5
