"""Feature roll-ups against DuckDB SQL, plus the worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from scoreflow.operators import rollup as R
from scoreflow.plans import features as P
from scoreflow.plans import features_sql as S
from tests.oracle import assert_same

CASES = [
    (P.applicant_debt_ratio, S.APPLICANT_DEBT_RATIO_SQL),
    (P.bureau_features, S.BUREAU_FEATURES_SQL),
    (P.bureau_balance_by_loan, S.BUREAU_BALANCE_BY_LOAN_SQL),
    (P.bureau_balance_features, S.BUREAU_BALANCE_FEATURES_SQL),
    (P.previous_application_features, S.PREVIOUS_APPLICATION_FEATURES_SQL),
    (P.pos_cash_features, S.POS_CASH_FEATURES_SQL),
    (P.installments_features, S.INSTALLMENTS_FEATURES_SQL),
    (P.credit_card_features, S.CREDIT_CARD_FEATURES_SQL),
    (P.bureau_balance_status_flags, S.BUREAU_BALANCE_STATUS_FLAGS_SQL),
    (P.installment_payment_terms, S.INSTALLMENT_PAYMENT_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, raw, job, sql):
    assert_same(job(spark, raw), raw, sql)


def test_block_widths():
    widths = {b.prefix: len(b.value_names) for b in R.BLOCKS}
    assert widths == {
        "bureau": 40,
        "bureau_balance": 19,
        "previous": 61,
        "pos_cash": 16,
        "installments": 28,
        "credit_card": 67,
    }
    assert len(R.feature_names()) == len(set(R.feature_names())) == 231


def test_ratio_rollup_edge_cases(spark):
    bureau = spark.createDataFrame(
        [(1, 10, 100.0, 50.0), (1, 11, 0.0, 20.0), (1, 12, 200.0, None), (2, 20, None, None), (None, 30, 5.0, 5.0)],
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double",
    )
    spec = R.BlockSpec("bureau", "bureau", ("AMT_CREDIT_SUM",), R.BUREAU.derived)
    got = {r.SK_ID_CURR: r for r in R.rollup(bureau, spec).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert one.bureau_record_count == 3
    assert one.bureau_amt_credit_sum_mean == pytest.approx(100.0)
    assert one.bureau_debt_credit_ratio_mean == one.bureau_debt_credit_ratio_max == 0.5
    assert one.bureau_debt_credit_ratio_min == 0.5
    assert got[2].bureau_record_count == 1 and got[2].bureau_debt_credit_ratio_mean is None


def test_two_level_bureau_balance(spark):
    bureau = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 12)], "SK_ID_CURR bigint, SK_ID_BUREAU bigint"
    )
    months = spark.createDataFrame(
        [(10, 0, "1"), (10, -1, "0"), (10, -2, "X"), (10, -3, None), (11, 0, "5"), (99, 0, "1")],
        "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    )
    loans = {r.SK_ID_BUREAU: r for r in R.loan_month_summary(months).collect()}
    assert loans[10].bb_status_is_dpd_mean == 0.25 and loans[10].bb_status_is_dpd_sum == 1
    assert loans[10].bb_status_is_unknown_mean == 0.25
    (row,) = R.bureau_balance_rollup(bureau, months).collect()
    assert row.bureau_balance_record_count == 3
    assert row.bureau_balance_bb_status_is_dpd_mean_mean == pytest.approx(0.625)


def test_instalment_terms_keep_missing(spark):
    rows = spark.createDataFrame(
        [(-30.0, -25.0, 100.0, 80.0), (-30.0, -35.0, 0.0, 10.0), (-30.0, None, 100.0, None)],
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double",
    )
    d = dict(R.INSTALLMENTS.derived)
    out = rows.select(
        d["PAYMENT_DIFF"]().alias("diff"), d["PAYMENT_PERC"]().alias("perc"), d["DAYS_LATE"]().alias("late")
    ).collect()
    assert [r.diff for r in out] == [-20.0, 10.0, None]
    assert [r.perc for r in out] == [0.8, None, None]
    assert [r.late for r in out] == [5.0, 0.0, None]


def test_merge_and_enrich_keep_missing_blocks(spark):
    a = spark.createDataFrame([(1, 5)], "SK_ID_CURR bigint, a_record_count bigint")
    b = spark.createDataFrame([(2, 7), (4, 1)], "SK_ID_CURR bigint, b_record_count bigint")
    specs = (R.BlockSpec("a", "a", ()), R.BlockSpec("b", "b", ()))
    merged = R.merge_blocks({"a": a, "b": b}, specs)
    got = {r.SK_ID_CURR: (r.a_record_count, r.b_record_count) for r in merged.collect()}
    assert got == {1: (5, None), 2: (None, 7), 4: (None, 1)}
    apps = spark.createDataFrame([Row(SK_ID_CURR=k) for k in (1, 2, 3)])
    enriched = {r.SK_ID_CURR: r for r in apps.join(merged, "SK_ID_CURR", "left").collect()}
    assert set(enriched) == {1, 2, 3}
    assert enriched[3].a_record_count is None and enriched[3].b_record_count is None


def test_feature_tables_shape(spark, sf001):
    train = P.build_feature_tables(spark, sf001)
    apps = spark.read.parquet(f"{sf001}/application_train.parquet")
    assert train.count() == apps.count()
    assert train.columns == apps.columns + ["features"]
    sizes = {r[0] for r in train.selectExpr("size(features)").distinct().collect()}
    assert sizes == {231}
    test = P.test_feature_table(spark, sf001)
    assert test.count() == spark.read.parquet(f"{sf001}/application_test.parquet").count()
    merged = P.merge_feature_blocks(spark, sf001)
    assert merged.count() == merged.select("SK_ID_CURR").distinct().count()
    assert merged.where("size(filter(map_values(features), v -> v IS NOT NULL)) = 0").count() == 0


def test_full_width_feature_table_matches_sql(spark, raw):
    flat = P.training_feature_table(spark, raw)
    assert len(flat.columns) == 41 + 231
    assert_same(flat, raw, S.TRAINING_FEATURE_TABLE_SQL)


def test_training_medians_match_sql(spark, raw):
    from scoreflow.plans.samples import training_medians

    assert_same(training_medians(spark, raw), raw, S.TRAINING_MEDIANS_SQL)
