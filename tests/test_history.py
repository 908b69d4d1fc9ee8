"""Status transitions and point-in-time payment records."""

from __future__ import annotations

import pytest

from scoreflow.plans import history as H
from scoreflow.plans import history_sql as S
from tests.oracle import assert_same

CASES = [
    (H.bureau_status_transitions, S.BUREAU_STATUS_TRANSITIONS_SQL),
    (H.history_at_previous_decision, S.HISTORY_AT_PREVIOUS_DECISION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, raw, job, sql):
    assert_same(job(spark, raw), raw, sql)


def test_gaps_and_repeated_months_give_no_transition(spark):
    rows = [(1, -5, "0"), (1, -5, "0"), (1, -4, "1"), (1, -2, "0"), (2, -4, None), (2, -3, "1"), (None, -3, "0"), (3, None, "0")]
    found = H.status_transitions(spark.createDataFrame(rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string"))
    assert sorted(map(tuple, found.collect())) == [("0", "1", 1, 1, 1.0), ("__MISSING__", "1", 1, 1, 1.0)]


def test_payments_count_from_the_day_after(spark):
    previous = spark.createDataFrame([(1, 7, -10), (2, 7, -5), (3, 8, -5)], "SK_ID_PREV bigint, SK_ID_CURR bigint, DAYS_DECISION bigint")
    payments = spark.createDataFrame(
        [(7, -20.0, -15.0, 10.0, 5.0), (7, -12.0, -10.0, 10.0, 10.0), (7, -11.0, None, 10.0, None)],
        "SK_ID_CURR bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double",
    )
    found = sorted(tuple(r)[3:] for r in H.record_at_decision(previous, payments).collect() if r.SK_ID_CURR == 7)
    assert found == [(1, 0.5, 5.0, 5.0, 2), (2, 0.75, 3.5, 5.0, 1)]
    (none,) = (tuple(r)[3:] for r in H.record_at_decision(previous, payments).where("SK_ID_CURR = 8").collect())
    assert none == (0, None, None, None, 0)
