"""Reference SQL (DuckDB dialect) for the profiling jobs, used as test oracles.

Per-column statements are spelled out from the declared table schemas, one
``UNION ALL`` branch per column.
"""

from __future__ import annotations

from scoreflow.plans.quality import COVERAGE_TABLES, LINKS, NATURAL_KEYS
from scoreflow.sources.tables import RAW_TABLES, SCHEMAS

_APP = SCHEMAS["application_train"].columns


def _missing(col: str, typ: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if typ == "double" else f"({col} IS NULL)"


def _missingness(table: str, alias: str = "missing_percent") -> str:
    branches = [
        f"SELECT '{c}' AS \"column\", "
        f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if({_missing(c, t)}) / count(*) END AS {alias} "
        f"FROM {table}"
        for c, t in SCHEMAS[table].columns
    ]
    return "\nUNION ALL ".join(branches)


TARGET_DISTRIBUTION_SQL = """
SELECT count_if(TARGET = 0) AS target_0_count, count_if(TARGET = 1) AS target_1_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(TARGET = 0) / count(*) END AS target_0_ratio,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(TARGET = 1) / count(*) END AS target_1_ratio
FROM application_train
"""

COLUMN_MISSINGNESS_SQL = _missingness("application_train")

COLUMN_DTYPES_SQL = """
SELECT column_name AS "column",
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      ELSE lower(data_type) END AS dtype
FROM information_schema.columns WHERE table_name = 'application_train'
"""

TOP_MISSING_COLUMNS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, "column", missing_percent FROM (
  SELECT row_number() OVER (ORDER BY missing_percent DESC, "column" ASC) AS rank, *
  FROM ({COLUMN_MISSINGNESS_SQL}) AS m
) AS r WHERE rank <= 15
"""

MISSINGNESS_TRAIN_VS_TEST_SQL = f"""
SELECT tr."column", tr.train_missing_percent, te.test_missing_percent,
       te.test_missing_percent - tr.train_missing_percent AS difference
FROM ({_missingness('application_train', 'train_missing_percent')}) AS tr
JOIN ({_missingness('application_test', 'test_missing_percent')}) AS te ON tr."column" = te."column"
WHERE tr."column" <> 'TARGET'
"""

_TEXT = [c for c, t in _APP if t == "string"]
_CATEGORIES = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, '__MISSING__') AS category, TARGET FROM application_train"
    for c in _TEXT
)

TARGET_RATE_BY_CATEGORY_SQL = f"""
SELECT column_name, category, count(*) AS rows, count_if(TARGET = 1) AS positives,
       count_if(TARGET = 1) / count(*) AS target_rate
FROM ({_CATEGORIES}) AS c GROUP BY column_name, category
"""

CATEGORY_INDEX_MAP_SQL = f"""
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS category_index,
       rows
FROM (SELECT column_name, category, count(*) AS rows FROM ({_CATEGORIES}) AS c
      GROUP BY column_name, category) AS g
"""

_NUMERIC = [c for c, t in _APP if t in ("bigint", "int", "double") and c not in ("SK_ID_CURR", "TARGET")]
_VALUES = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS v, TARGET FROM application_train "
    f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
    for c in _NUMERIC
)

SINGLE_FEATURE_AUC_SQL = f"""
WITH per_value AS (
  SELECT "column", v, count(*) AS n, count_if(TARGET = 1) AS pos, count_if(TARGET = 0) AS neg
  FROM ({_VALUES}) AS x GROUP BY "column", v
), ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY "column" ORDER BY v
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_value
)
SELECT "column", CAST(sum(n) AS BIGINT) AS rows_used, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked GROUP BY "column"
"""


def _first(table: str) -> str:
    return SCHEMAS[table].names[0]


TABLE_OVERVIEW_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"CAST({len(SCHEMAS[t].columns)} AS INTEGER) AS column_count, "
    f"(SELECT list(v ORDER BY v) FROM (SELECT CAST({_first(t)} AS BIGINT) AS v FROM {t} "
    f"WHERE {_first(t)} IS NOT NULL ORDER BY v LIMIT 5) AS p) AS preview_first_values"
    for t in RAW_TABLES
)


def _duplicates(t: str) -> str:
    key = NATURAL_KEYS[t]
    if key:
        cols = ", ".join(key)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
        conflicts = (
            f"(SELECT count(*) FROM (SELECT {cols} FROM (SELECT DISTINCT * FROM {t}) AS d "
            f"WHERE {not_null} GROUP BY {cols} HAVING count(*) > 1) AS k)"
        )
    else:
        conflicts = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) AS d) AS distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) AS d) AS repeated_rows, "
        f"{conflicts} AS conflicting_keys"
    )


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL ".join(_duplicates(t) for t in RAW_TABLES)


def _link(child: str, key: str, parent_name: str, parents: tuple[str, ...]) -> str:
    parent_keys = " UNION ".join(f"SELECT {key} FROM {p}" for p in parents)
    return (
        f"SELECT '{child}' AS child_table, '{key}' AS key_column, '{parent_name}' AS parent_table, "
        f"count(*) AS child_rows, count_if(c.{key} IS NULL) AS null_key_rows, "
        f"count_if(c.{key} IS NOT NULL AND p.{key} IS NULL) AS orphan_rows, "
        f"count(DISTINCT CASE WHEN c.{key} IS NOT NULL AND p.{key} IS NULL THEN c.{key} END) AS orphan_keys "
        f"FROM {child} AS c LEFT JOIN (SELECT DISTINCT {key} FROM ({parent_keys}) AS u "
        f"WHERE {key} IS NOT NULL) AS p ON c.{key} = p.{key}"
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL ".join(_link(*link) for link in LINKS)

_COUNTS = "\n".join(
    f"LEFT JOIN (SELECT SK_ID_CURR, count(*) AS n FROM {t} GROUP BY SK_ID_CURR) AS {out} "
    f"ON a.SK_ID_CURR = {out}.SK_ID_CURR"
    for t, out in COVERAGE_TABLES
)

HISTORY_COVERAGE_SQL = f"""
SELECT a.SK_ID_CURR, a.in_train,
       coalesce(bureau_rows.n, 0) AS bureau_rows,
       CAST(coalesce(bb.n, 0) AS BIGINT) AS bureau_balance_rows,
       coalesce(previous_rows.n, 0) AS previous_rows,
       coalesce(pos_cash_rows.n, 0) AS pos_cash_rows,
       coalesce(installments_rows.n, 0) AS installments_rows,
       coalesce(credit_card_rows.n, 0) AS credit_card_rows
FROM (SELECT SK_ID_CURR, true AS in_train FROM application_train
      UNION ALL SELECT SK_ID_CURR, false AS in_train FROM application_test) AS a
{_COUNTS}
LEFT JOIN (
  SELECT l.SK_ID_CURR, sum(m.n) AS n
  FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau
        WHERE SK_ID_CURR IS NOT NULL AND SK_ID_BUREAU IS NOT NULL) AS l
  JOIN (SELECT SK_ID_BUREAU, count(*) AS n FROM bureau_balance GROUP BY SK_ID_BUREAU) AS m
    ON l.SK_ID_BUREAU = m.SK_ID_BUREAU
  GROUP BY l.SK_ID_CURR
) AS bb ON a.SK_ID_CURR = bb.SK_ID_CURR
"""

# The history table whose applicants each block covers.
_BLOCK_SOURCES = (
    ("bureau", "bureau"),
    ("bureau_balance", "bureau"),
    ("previous", "previous_application"),
    ("pos_cash", "pos_cash_balance"),
    ("installments", "installments_payments"),
    ("credit_card", "credit_card_balance"),
)

FEATURE_BLOCK_COVERAGE_SQL = "\nUNION ALL ".join(
    f"SELECT '{block}' AS block, count_if(c) AS covered_applicants, "
    f"count_if(c) / count(*) AS coverage_share, "
    f"avg(CASE WHEN c THEN TARGET END) AS covered_target_rate, "
    f"avg(CASE WHEN NOT c THEN TARGET END) AS uncovered_target_rate "
    f"FROM (SELECT TARGET, SK_ID_CURR IN (SELECT SK_ID_CURR FROM {src} WHERE SK_ID_CURR IS NOT NULL) AS c "
    f"FROM application_train) AS a"
    for block, src in _BLOCK_SOURCES
)
