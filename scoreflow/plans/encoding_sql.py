"""DuckDB SQL stating what the jobs in ``encoding`` return."""

ORDERED_CATEGORY_CODES_SQL = """
WITH texts AS (
    UNPIVOT (
        SELECT SK_ID_CURR, coalesce(COLUMNS('^(NAME_.*|CODE_GENDER|FLAG_OWN_CAR|FLAG_OWN_REALTY|OCCUPATION_TYPE|WEEKDAY_.*|ORGANIZATION_TYPE|EMERGENCYSTATE_MODE)$'), '__MISSING__')
        FROM (FROM application_train UNION ALL BY NAME FROM application_test)
    ) ON COLUMNS(* EXCLUDE SK_ID_CURR) INTO NAME column_name VALUE category
),
placed AS (
    SELECT SK_ID_CURR, TARGET,
        row_number() OVER (ORDER BY md5(concat_ws(':', 'codes', '42', CAST(SK_ID_CURR AS VARCHAR))), SK_ID_CURR) AS position
    FROM application_train
),
coded AS (
    SELECT SK_ID_CURR, position, column_name,
        (count(*) FILTER (TARGET = 1) OVER w - CASE WHEN TARGET = 1 THEN 1 ELSE 0 END + 0.5) /
            (count(position) OVER w + CASE WHEN position IS NULL THEN 1 ELSE 0 END) AS code
    FROM texts LEFT JOIN placed USING (SK_ID_CURR)
    WINDOW w AS (PARTITION BY column_name, category ORDER BY position NULLS LAST)
)
SELECT SK_ID_CURR, position, map(list(column_name ORDER BY column_name), list(code ORDER BY column_name)) AS codes
FROM coded GROUP BY ALL
"""
