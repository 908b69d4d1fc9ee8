"""Features updated from deliveries equal those built from all rows at once."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scoreflow.operators import rollup as R
from scoreflow.plans import refresh as U
from scoreflow.plans.features import history_features
from scoreflow.sources import store
from scoreflow.sources.tables import HISTORY_TABLES, read_table


def values(df):
    return {r[R.KEY]: r.asDict() for r in df.collect()}


def assert_equal(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        for name, v in row.items():
            g = got[key][name]
            assert g == v or (g is not None and v is not None and math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-9)), (key, name, g, v)


def test_updates_equal_a_full_build(spark, odd, tmp_path):
    base = str(tmp_path)
    # Half of the rows each, so that loans, months and repeated rows fall on both sides.
    half = F.xxhash64(F.monotonically_increasing_id()) % 2 == 0
    tables = {t: read_table(spark, odd, t).withColumn("_half", half) for t in HISTORY_TABLES}
    first = {t: df.where("_half").drop("_half") for t, df in tables.items()}
    second = {t: df.where("NOT _half").drop("_half") for t, df in tables.items()}
    with pytest.raises(ValueError, match="loans"):
        U.take_in(spark, base, "a", {t: df for t, df in first.items() if t != "bureau_balance"})

    run = U.take_in(spark, base, "a", first)
    assert not store.path_exists(spark, f"{run}/new")  # all rows are new, so their sums are stored once
    known = values(U.stored_features(spark, base))
    assert_equal(known, values(R.merge_blocks(R.block_frames(first))))
    assert set(known) == {r[0] for r in U.updated_applicants(spark, run).collect()}

    # An update that died before its last part: it is never read.
    spark.range(1).write.parquet(f"{store.new_run_path(base, U.UPDATES)}/features")
    run = U.take_in(spark, base, "b", second)
    want = values(history_features(spark, odd))
    assert_equal(values(U.stored_features(spark, base)), want)
    assert U.take_in(spark, base, "a", first) is None and U.take_in(spark, base, "b", second) is None
    assert U.deliveries_taken(spark, base) == {"a", "b"}
    updated = {r[R.KEY]: r for r in U.updated_applicants(spark, run).collect()}
    assert {k for k, r in updated.items() if r.is_new} == set(want) - set(known)


def test_late_loans_bring_their_months_along(spark, odd, tmp_path):
    base = str(tmp_path)
    empty = {t: read_table(spark, odd, t).limit(0) for t in HISTORY_TABLES}
    months = spark.createDataFrame([(5, -2, "1"), (5, -1, "0")], "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string")
    loan = spark.createDataFrame([(1, 5)], "SK_ID_CURR bigint, SK_ID_BUREAU bigint")
    loans = empty["bureau"].unionByName(loan, allowMissingColumns=True)
    run = U.take_in(spark, base, "months", {**empty, "bureau_balance": months})
    assert U.updated_applicants(spark, run).isEmpty()
    (row,) = U.updated_applicants(spark, U.take_in(spark, base, "loan", {"bureau": loans})).collect()
    assert row.is_new and row.features["bureau_balance_bb_status_is_dpd_sum_mean"] == 1
    (row,) = U.updated_applicants(spark, U.take_in(spark, base, "more months", {"bureau_balance": months})).collect()
    assert not row.is_new and row.features["bureau_balance_bb_status_is_dpd_sum_mean"] == 2
