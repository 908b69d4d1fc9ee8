"""Default-rate codes of text columns."""

from __future__ import annotations

from scoreflow.plans import encoding as E
from scoreflow.plans.encoding_sql import ORDERED_CATEGORY_CODES_SQL
from tests.oracle import assert_same

COLUMNS = "SK_ID_CURR bigint, TARGET int, COLOUR string, SIZE string"


def test_matches_sql(spark, sf01):
    assert_same(E.ordered_category_codes(spark, sf01), sf01, ORDERED_CATEGORY_CODES_SQL)


def test_a_label_reaches_later_rows_only(spark):
    rows = [(i, i % 2, "red" if i % 3 else None, "s") for i in range(40)]
    others = spark.createDataFrame([(100, None, "red", "unseen"), (100, None, "red", "s")], COLUMNS)

    def codes(given):
        found = E.ordered_codes(spark.createDataFrame(given, COLUMNS).repartition(3), others).collect()
        return {r.SK_ID_CURR: (r.position, r.codes) for r in found if r.position}, [r.codes for r in found if not r.position]

    before, unplaced = codes(rows)
    assert sorted(p for p, _ in before.values()) == list(range(1, 41))
    assert sorted(c["SIZE"] for c in unplaced) == [20.5 / 41, 0.5]
    order = sorted(rows, key=lambda r: before[r[0]][0])
    for n, row in enumerate(order):
        same = [r[1] for r in order[:n] if r[2] == row[2]]
        assert before[row[0]][1] == {"COLOUR": (sum(same) + 0.5) / (len(same) + 1), "SIZE": (sum(r[1] for r in order[:n]) + 0.5) / (n + 1)}
    changed = order[20]
    after, _ = codes([(*r[:1], 1 - r[1], *r[2:]) if r == changed else r for r in rows])
    assert all(after[r[0]] == before[r[0]] for r in order[:21])
    assert after[order[21][0]] != before[order[21][0]]
