"""DuckDB SQL stating what the jobs in ``history`` return."""

BUREAU_STATUS_TRANSITIONS_SQL = """
WITH months AS (
    SELECT SK_ID_BUREAU AS loan, MONTHS_BALANCE AS month, max(coalesce(STATUS, '__MISSING__')) AS status
    FROM bureau_balance
    WHERE SK_ID_BUREAU IS NOT NULL AND MONTHS_BALANCE IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions, count(DISTINCT a.loan) AS loans
    FROM months a JOIN months b ON a.loan = b.loan AND b.month = a.month + 1
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM pairs
"""

HISTORY_AT_PREVIOUS_DECISION_SQL = """
WITH payments AS (
    SELECT SK_ID_CURR,
        CASE WHEN NOT isnan(DAYS_INSTALMENT) THEN DAYS_INSTALMENT END AS due,
        CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS paid,
        CASE WHEN AMT_INSTALMENT <> 0 AND NOT isnan(AMT_INSTALMENT) AND NOT isnan(AMT_PAYMENT)
            THEN AMT_PAYMENT / AMT_INSTALMENT END AS share
    FROM installments_payments
),
decisions AS (
    SELECT row_number() OVER () AS n, SK_ID_PREV, SK_ID_CURR, DAYS_DECISION FROM previous_application
)
SELECT any_value(SK_ID_PREV) AS SK_ID_PREV, any_value(d.SK_ID_CURR) AS SK_ID_CURR,
    any_value(DAYS_DECISION) AS DAYS_DECISION,
    count(*) FILTER (paid < DAYS_DECISION) AS paid_rows,
    avg(share) FILTER (paid < DAYS_DECISION) AS payment_perc_mean,
    avg(CASE WHEN paid - due < 0 THEN 0 ELSE paid - due END) FILTER (paid < DAYS_DECISION) AS days_late_mean,
    max(CASE WHEN paid - due < 0 THEN 0 ELSE paid - due END) FILTER (paid < DAYS_DECISION) AS days_late_max,
    count(*) FILTER (due < DAYS_DECISION AND (paid < DAYS_DECISION) IS NOT TRUE) AS open_overdue_rows
FROM decisions d LEFT JOIN payments p ON d.SK_ID_CURR = p.SK_ID_CURR
GROUP BY n
"""
