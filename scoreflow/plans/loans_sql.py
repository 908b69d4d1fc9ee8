"""DuckDB SQL stating what the jobs in ``loans`` return."""

LOAN_ARREARS_LEDGER_SQL = """
WITH rows AS (
    SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION AS version, NUM_INSTALMENT_NUMBER AS number,
        DAYS_INSTALMENT AS due_day, AMT_INSTALMENT AS amount,
        CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS paid_day,
        CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS payment
    FROM installments_payments
),
instalments AS (SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, version, number, due_day, amount FROM rows),
events AS (
    SELECT SK_ID_PREV, SK_ID_CURR, due_day AS day, CAST(amount AS DECIMAL(18, 3)) AS due, 0 AS paid FROM instalments
    UNION ALL
    SELECT SK_ID_PREV, SK_ID_CURR, paid_day, 0, CAST(payment AS DECIMAL(18, 3)) FROM rows
    WHERE paid_day IS NOT NULL AND payment IS NOT NULL
),
days AS (SELECT SK_ID_PREV, SK_ID_CURR, day, sum(due) AS due, sum(paid) AS paid FROM events GROUP BY ALL),
totals AS (
    SELECT *, sum(due) OVER w AS all_due, sum(paid) OVER w AS all_paid FROM days
    WINDOW w AS (PARTITION BY SK_ID_PREV, SK_ID_CURR ORDER BY day)
)
SELECT t.SK_ID_PREV, t.SK_ID_CURR, t.day, CAST(any_value(t.due) AS DOUBLE) AS due,
    CAST(any_value(t.paid) AS DOUBLE) AS paid, CAST(any_value(t.all_due - t.all_paid) AS DOUBLE) AS arrears,
    min(o.day) AS overdue_since
FROM totals t LEFT JOIN totals o ON t.SK_ID_PREV IS NOT DISTINCT FROM o.SK_ID_PREV
    AND t.SK_ID_CURR IS NOT DISTINCT FROM o.SK_ID_CURR AND o.day <= t.day AND o.all_due > t.all_paid
GROUP BY ALL
"""

ARREARS_SURVIVAL_SQL = """
WITH months AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE AS month, SK_DPD FROM pos_cash_balance
    UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance
),
ends AS (
    SELECT SK_ID_PREV, min(month) FILTER (SK_DPD >= 30) IS NOT NULL AS failed,
        coalesce(min(month) FILTER (SK_DPD >= 30), max(month)) - min(month) AS age
    FROM months WHERE SK_ID_PREV IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
types AS (SELECT SK_ID_PREV, min(NAME_CONTRACT_TYPE) AS contract_type FROM previous_application GROUP BY ALL),
loans AS (
    SELECT coalesce(contract_type, '__MISSING__') AS contract_type, age, failed FROM ends LEFT JOIN types USING (SK_ID_PREV)
),
ages AS (SELECT contract_type, unnest(range(0, max(age) + 1)) AS age FROM loans GROUP BY contract_type),
risk AS (
    SELECT a.contract_type, a.age, count(*) AS at_risk, count(*) FILTER (l.failed AND l.age = a.age) AS failed
    FROM ages a JOIN loans l ON a.contract_type = l.contract_type AND l.age >= a.age GROUP BY ALL
)
SELECT contract_type, age, at_risk, failed,
    product(1 - failed / at_risk) OVER (PARTITION BY contract_type ORDER BY age) AS survival
FROM risk
"""
