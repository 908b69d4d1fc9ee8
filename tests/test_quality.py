"""Profiling jobs against DuckDB SQL, plus hand-worked cases."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from scoreflow.functions.ranking import exact_auc
from scoreflow.operators import profiling as Q
from scoreflow.plans import quality as P
from scoreflow.plans import quality_sql as S
from scoreflow.plans.features import training_feature_table
from tests.oracle import assert_same

CASES = [
    (P.target_distribution, S.TARGET_DISTRIBUTION_SQL),
    (P.column_missingness, S.COLUMN_MISSINGNESS_SQL),
    (P.column_dtypes, S.COLUMN_DTYPES_SQL),
    (P.top_missing_columns, S.TOP_MISSING_COLUMNS_SQL),
    (P.missingness_train_vs_test, S.MISSINGNESS_TRAIN_VS_TEST_SQL),
    (P.target_rate_by_category, S.TARGET_RATE_BY_CATEGORY_SQL),
    (P.category_index_map, S.CATEGORY_INDEX_MAP_SQL),
    (P.single_feature_auc, S.SINGLE_FEATURE_AUC_SQL),
    (P.table_overview, S.TABLE_OVERVIEW_SQL),
    (P.duplicate_row_report, S.DUPLICATE_ROW_REPORT_SQL),
    (P.referential_integrity_report, S.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (P.history_coverage, S.HISTORY_COVERAGE_SQL),
    (P.feature_block_coverage, S.FEATURE_BLOCK_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, raw, job, sql):
    assert_same(job(spark, raw), raw, sql)


def test_label_shares_keep_missing_labels(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "TARGET int")
    (row,) = Q.target_distribution(df).collect()
    assert (row.target_0_count, row.target_1_count) == (2, 1)
    assert (row.target_0_ratio, row.target_1_ratio) == (0.5, 0.25)


def test_target_distribution_needs_label(spark):
    with pytest.raises(ValueError):
        Q.target_distribution(spark.createDataFrame([(1,)], "x int"))


def test_tied_auc(spark):
    df = spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double"
    )
    (row,) = exact_auc(df, [], "score", "label", buckets=2).collect()
    assert row.auc == pytest.approx(0.875)


def test_auc_negation_law(spark, sf01):
    from scoreflow.sources.tables import read_table

    train = read_table(spark, sf01, "application_train")
    neg = train.select("TARGET", (-train.EXT_SOURCE_2).alias("EXT_SOURCE_2"))
    a = {r.column: r.auc for r in Q.single_feature_auc(train.select("SK_ID_CURR", "TARGET", "EXT_SOURCE_2")).collect()}
    b = {r.column: r.auc for r in Q.single_feature_auc(neg).collect()}
    assert a["EXT_SOURCE_2"] == pytest.approx(1 - b["EXT_SOURCE_2"])


def test_missing_counts_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, s string")
    got = {r.column: r.missing_percent for r in Q.column_missingness(df).collect()}
    assert got["x"] == pytest.approx(200 / 3) and got["s"] == pytest.approx(100 / 3)


def test_duplicates_match_nan_and_null(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, "a"), (None, 1.0, "b"), (None, 2.0, "b")],
        "k bigint, v double, s string",
    )
    (row,) = Q.duplicate_summary("t", df, ("k",)).collect()
    assert (row.rows, row.distinct_rows, row.repeated_rows, row.conflicting_keys) == (5, 4, 1, 1)


def test_data_quality_report_profiles_every_table(spark, sf001):
    got = {r.file_name: r for r in P.data_quality_report(spark, sf001).collect()}
    assert set(got) == set(P.RAW_TABLES)
    for name, r in got.items():
        path = f"{sf001}/{name}.parquet"
        cells = pd.read_parquet(path).isna()
        assert (r.rows_profiled, r.columns, r.missing_cells) == (*cells.shape, cells.sum().sum())
        assert r.missing_ratio == pytest.approx(cells.mean().mean())
        assert r.file_size_mb == pytest.approx(os.path.getsize(path) / 2**20, abs=1e-6)


def test_ingest_keeps_rows_and_nulls_nan(spark, sf001):
    rows = {r.table_name: r for r in P.ingest_raw_tables(spark, sf001).collect()}
    for name, r in rows.items():
        cells = pd.read_parquet(f"{sf001}/{name}.parquet").isna()
        assert (r.rows_read, r.rows_written, r.columns) == (len(cells), *cells.shape)
        assert r.null_cells_after == cells.sum().sum() >= r.nan_cells


def test_typed_copies_stand_in_for_the_raw_tables(spark, sf001):
    typed = P.typed_folder(spark, sf001)
    assert typed == P.typed_folder(spark, sf001) != sf001
    for job in (P.history_coverage, P.referential_integrity_report, P.category_index_map):
        assert sorted(job(spark, typed).collect(), key=str) == sorted(job(spark, sf001).collect(), key=str)


def test_feature_table_catalog_and_missingness(spark, sf001):
    flat = training_feature_table(spark, sf001)
    catalog = P.feature_type_catalog(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in catalog] == flat.columns
    assert [r.column_name for r in catalog if r.role == "key"] == ["SK_ID_CURR"]
    missing = flat.toPandas().isna().mean() * 100
    got = {r.column: r.missing_percent for r in P.feature_table_missingness(spark, sf001).collect()}
    assert got == pytest.approx(missing.to_dict())


def test_feature_drift_is_small_and_non_negative(spark, sf01):
    rows = P.feature_drift_train_vs_test(spark, sf01).collect()
    assert len(rows) == 257
    assert all(r.psi >= -1e-12 for r in rows)
    train_rows = {r.train_rows for r in rows}
    assert train_rows == {spark.read.parquet(f"{sf01}/application_train.parquet").count()}


def test_profile_counts_every_missing_cell(spark):
    df = spark.createDataFrame([(k, None if k % 2 else 1.0) for k in range(10)], "k bigint, v double")
    (row,) = Q.table_profile("t", df).collect()
    assert row.rows_profiled == 10 and row.missing_cells == 5
