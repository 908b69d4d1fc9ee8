"""Reference SQL (DuckDB dialect) for the feature jobs, used as test oracles.

Each constant states in plain SQL what the matching job in
``scoreflow.plans.features`` returns, over the raw tables registered as
views under their own names. NaN is turned into NULL before aggregating,
as the typed reads do.
"""

from __future__ import annotations

from scoreflow.operators import rollup as R
from scoreflow.sources.tables import SCHEMAS


def _clean(col: str) -> str:
    return f"(CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END)"


def _ratio(a: str, b: str) -> str:
    return (
        f"CASE WHEN {_clean(b)} = 0 THEN NULL ELSE {_clean(a)} / {_clean(b)} END"
    )


# Row-level derived measures, in SQL.
_DERIVED_SQL = {
    "DEBT_CREDIT_RATIO": _ratio("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM"),
    "APP_CREDIT_RATIO": _ratio("AMT_APPLICATION", "AMT_CREDIT"),
    "PAYMENT_DIFF": f"{_clean('AMT_PAYMENT')} - {_clean('AMT_INSTALMENT')}",
    "PAYMENT_PERC": _ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
    "DAYS_LATE": (
        f"CASE WHEN {_clean('DAYS_ENTRY_PAYMENT')} - {_clean('DAYS_INSTALMENT')} < 0 THEN 0.0 "
        f"ELSE {_clean('DAYS_ENTRY_PAYMENT')} - {_clean('DAYS_INSTALMENT')} END"
    ),
    "LIMIT_USE_RATIO": _ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"),
    "PAYMENT_MIN_RATIO": _ratio("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY"),
}


def _rollup_sql(spec: R.BlockSpec, source: str, nested: bool | None = None) -> str:
    rows = ", ".join(
        [spec.key]
        + [f"{_clean(m)} AS {m}" for m in spec.measures]
        + [f"{_DERIVED_SQL[n]} AS {n}" for n, _ in spec.derived]
    )
    stats = []
    for m in spec.measure_names:
        base = f"{spec.prefix}_{m.lower()}"
        if spec.nested if nested is None else nested:
            stats.append(
                f"struct_pack(mean := avg({m}), max := max({m}), min := min({m})) AS {base}"
            )
        else:
            stats += [
                f"avg({m}) AS {base}_mean",
                f"max({m}) AS {base}_max",
                f"min({m}) AS {base}_min",
            ]
    return (
        f"SELECT {spec.key}, count(*) AS {spec.count_name}, {', '.join(stats)}\n"
        f"FROM (SELECT {rows} FROM {source} WHERE {spec.key} IS NOT NULL) AS r\n"
        f"GROUP BY {spec.key}"
    )


BUREAU_FEATURES_SQL = _rollup_sql(R.BUREAU, "bureau")
PREVIOUS_APPLICATION_FEATURES_SQL = _rollup_sql(R.PREVIOUS, "previous_application")
POS_CASH_FEATURES_SQL = _rollup_sql(R.POS_CASH, "pos_cash_balance")
INSTALLMENTS_FEATURES_SQL = _rollup_sql(R.INSTALLMENTS, "installments_payments")
CREDIT_CARD_FEATURES_SQL = _rollup_sql(R.CREDIT_CARD, "credit_card_balance")

BUREAU_BALANCE_STATUS_FLAGS_SQL = """
SELECT SK_ID_BUREAU, MONTHS_BALANCE, STATUS,
       CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END::INTEGER AS STATUS_IS_DPD,
       CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END::INTEGER AS STATUS_IS_UNKNOWN
FROM bureau_balance
"""

BUREAU_BALANCE_BY_LOAN_SQL = """
SELECT SK_ID_BUREAU,
       avg(MONTHS_BALANCE) AS bb_months_balance_mean,
       max(MONTHS_BALANCE) AS bb_months_balance_max,
       min(MONTHS_BALANCE) AS bb_months_balance_min,
       avg(dpd) AS bb_status_is_dpd_mean,
       CAST(sum(dpd) AS BIGINT) AS bb_status_is_dpd_sum,
       avg(unk) AS bb_status_is_unknown_mean
FROM (SELECT SK_ID_BUREAU, MONTHS_BALANCE,
             CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END AS dpd,
             CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END AS unk
      FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL) AS m
GROUP BY SK_ID_BUREAU
"""


def _bureau_balance_features_sql() -> str:
    stats = ", ".join(
        f"avg(CAST({s} AS DOUBLE)) AS bureau_balance_{s}_mean, "
        f"CAST(max({s}) AS DOUBLE) AS bureau_balance_{s}_max, "
        f"CAST(min({s}) AS DOUBLE) AS bureau_balance_{s}_min"
        for s in R.LOAN_STATS
    )
    return (
        f"WITH loans AS ({BUREAU_BALANCE_BY_LOAN_SQL})\n"
        f"SELECT b.SK_ID_CURR, count(*) AS bureau_balance_record_count, {stats}\n"
        "FROM bureau AS b LEFT JOIN loans AS l ON b.SK_ID_BUREAU = l.SK_ID_BUREAU\n"
        "WHERE b.SK_ID_CURR IS NOT NULL\n"
        "GROUP BY b.SK_ID_CURR"
    )


BUREAU_BALANCE_FEATURES_SQL = _bureau_balance_features_sql()

INSTALLMENT_PAYMENT_TERMS_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       {_clean('DAYS_INSTALMENT')} AS DAYS_INSTALMENT,
       {_clean('DAYS_ENTRY_PAYMENT')} AS DAYS_ENTRY_PAYMENT,
       {_clean('AMT_INSTALMENT')} AS AMT_INSTALMENT,
       {_clean('AMT_PAYMENT')} AS AMT_PAYMENT,
       {_DERIVED_SQL['PAYMENT_DIFF']} AS PAYMENT_DIFF,
       {_DERIVED_SQL['PAYMENT_PERC']} AS PAYMENT_PERC,
       {_DERIVED_SQL['DAYS_LATE']} AS DAYS_LATE
FROM installments_payments
"""

APPLICANT_DEBT_RATIO_SQL = f"""
SELECT a.SK_ID_CURR, r.bureau_record_count,
       r.bureau_debt_credit_ratio_mean, r.bureau_debt_credit_ratio_max,
       r.bureau_debt_credit_ratio_min
FROM application_train AS a
LEFT JOIN (
    SELECT SK_ID_CURR, count(*) AS bureau_record_count,
           avg(ratio) AS bureau_debt_credit_ratio_mean,
           max(ratio) AS bureau_debt_credit_ratio_max,
           min(ratio) AS bureau_debt_credit_ratio_min
    FROM (SELECT SK_ID_CURR, {_DERIVED_SQL['DEBT_CREDIT_RATIO']} AS ratio
          FROM bureau WHERE SK_ID_CURR IS NOT NULL) AS b
    GROUP BY SK_ID_CURR
) AS r ON a.SK_ID_CURR = r.SK_ID_CURR
"""


def _feature_table_sql(applications: str) -> str:
    blocks = [
        (R.BUREAU, _rollup_sql(R.BUREAU, "bureau")),
        (R.BUREAU_BALANCE, BUREAU_BALANCE_FEATURES_SQL),
        (R.PREVIOUS, _rollup_sql(R.PREVIOUS, "previous_application", nested=False)),
        (R.POS_CASH, POS_CASH_FEATURES_SQL),
        (R.INSTALLMENTS, INSTALLMENTS_FEATURES_SQL),
        (R.CREDIT_CARD, _rollup_sql(R.CREDIT_CARD, "credit_card_balance", nested=False)),
    ]
    cols = []
    for spec, _ in blocks:
        cols += [
            f"b_{spec.prefix}.{n}" if n == spec.count_name else f"CAST(b_{spec.prefix}.{n} AS DOUBLE) AS {n}"
            for n in spec.value_names
        ]
    joins = "\n".join(
        f"LEFT JOIN ({sql}) AS b_{spec.prefix} ON a.SK_ID_CURR = b_{spec.prefix}.SK_ID_CURR" for spec, sql in blocks
    )
    app = ", ".join(
        f"CASE WHEN isnan(a.{c}) THEN NULL ELSE a.{c} END AS {c}" if t == "double" else f"a.{c}"
        for c, t in SCHEMAS[applications].columns
    )
    return f"SELECT {app}, {', '.join(cols)}\nFROM {applications} AS a\n{joins}"


# The training feature table with the 231 history values as columns.
TRAINING_FEATURE_TABLE_SQL = _feature_table_sql("application_train")


def _training_medians_sql() -> str:
    numeric = [
        c for c, t in SCHEMAS["application_train"].columns
        if t in ("bigint", "int", "double") and c not in ("SK_ID_CURR", "TARGET")
    ] + R.feature_names()
    branches = "\nUNION ALL ".join(
        f"SELECT '{c}' AS feature, {i + 1} AS position, count(x) AS non_missing, "
        f"quantile_cont(x, 0.5) AS median, count(x) > 0 AS in_vector "
        f"FROM (SELECT CAST({c} AS DOUBLE) AS x FROM flat) AS v"
        for i, c in enumerate(numeric)
    )
    return f"WITH flat AS ({TRAINING_FEATURE_TABLE_SQL})\n{branches}"


TRAINING_MEDIANS_SQL = _training_medians_sql()
