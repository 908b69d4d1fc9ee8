"""Arrears ledger and survival table."""

from __future__ import annotations

import pytest

from scoreflow.plans import loans as L
from scoreflow.plans import loans_sql as S
from tests.oracle import assert_same

CASES = [(L.loan_arrears_ledger, S.LOAN_ARREARS_LEDGER_SQL), (L.arrears_survival, S.ARREARS_SURVIVAL_SQL)]
PAYMENTS = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, "
    "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, raw, job, sql):
    assert_same(job(spark, raw), raw, sql)


def test_payments_settle_the_oldest_instalment_first(spark):
    rows = [
        (1, 7, 1.0, 1, -30.0, -25.0, 0.1, 0.05),
        (1, 7, 1.0, 1, -30.0, -10.0, 0.1, 0.05),
        (1, 7, 1.0, 1, -30.0, -10.0, 0.1, 0.05),  # an exact repeat
        (1, 7, 1.0, 2, -20.0, -5.0, 0.2, 0.3),
        (1, 7, 1.0, 3, -1.0, None, 0.1, None),
    ]
    found = L.arrears_ledger(spark.createDataFrame(rows, PAYMENTS)).orderBy("day")
    assert [tuple(r)[2:] for r in found.collect()] == [
        (-30.0, 0.1, 0.0, 0.1, -30.0),
        (-25.0, 0.0, 0.05, 0.05, -30.0),
        (-20.0, 0.2, 0.0, 0.25, -30.0),
        (-10.0, 0.0, 0.05, 0.2, -20.0),
        (-5.0, 0.0, 0.3, -0.1, None),
        (-1.0, 0.1, 0.0, 0.0, None),
    ]
    assert L.arrears_ledger(spark.createDataFrame([], PAYMENTS)).isEmpty()


def test_loans_observed_in_part_leave_the_table_without_failing(spark):
    months = [(1, -9, 0), (1, -7, 30), (1, -6, 90), (2, -3, 0), (2, -3, 0), (2, -2, 29), (3, -4, 0), (3, -1, None), (4, 0, 45)]
    loans = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A")], "SK_ID_PREV bigint, NAME_CONTRACT_TYPE string")
    found = L.survival_table(spark.createDataFrame(months, "SK_ID_PREV bigint, MONTHS_BALANCE bigint, SK_DPD bigint"), loans)
    assert sorted(map(tuple, found.collect())) == [
        ("A", 0, 3, 0, 1.0),
        ("A", 1, 3, 0, 1.0),
        ("A", 2, 2, 1, 0.5),
        ("A", 3, 1, 0, 0.5),
        ("__MISSING__", 0, 1, 1, 0.0),
    ]
