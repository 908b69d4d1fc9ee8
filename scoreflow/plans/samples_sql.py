"""Reference SQL (DuckDB dialect) for the sampling jobs, used as test oracles.

Rows are ordered inside each class by md5 of ``salt:seed:key``, then by key;
class quotas follow the largest-remainder rule (ties: larger class, then
lower label).
"""

from __future__ import annotations


def _order(salt: str, seed: int = 42) -> str:
    return f"md5(concat_ws(':', '{salt}', '{seed}', CAST(SK_ID_CURR AS VARCHAR)))"


def _quota_cte(source: str, n: int) -> str:
    return f"""
counts AS (SELECT TARGET, count(*) AS c FROM {source} GROUP BY TARGET),
total AS (SELECT sum(c) AS t FROM counts),
base AS (
  SELECT TARGET, c, CAST(floor({n} * c / t) AS BIGINT) AS q, ({n} * c) % t AS rem, t
  FROM counts, total
),
short AS (SELECT {n} - sum(q) AS s FROM base),
quota AS (
  SELECT TARGET,
         CASE WHEN t <= {n} THEN c
              ELSE q + CASE WHEN row_number() OVER (ORDER BY rem DESC, c DESC, TARGET ASC) <= s THEN 1 ELSE 0 END
         END AS quota
  FROM base, short
)"""


def _sample(source: str, n: int, salt: str) -> str:
    return f"""
WITH {_quota_cte(source, n)},
ranked AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (PARTITION BY TARGET ORDER BY {_order(salt)}, SK_ID_CURR) AS r
  FROM {source}
)
SELECT ranked.SK_ID_CURR, ranked.TARGET FROM ranked JOIN quota USING (TARGET) WHERE r <= quota
"""


STRATIFIED_SAMPLE_SQL = _sample("application_train", 120000, "sample")

STRATIFIED_KFOLD_SQL = f"""
WITH counts AS (SELECT TARGET, count(*) AS c FROM application_train GROUP BY TARGET),
offsets AS (
  SELECT TARGET, coalesce(sum(c) OVER (ORDER BY TARGET ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 3 AS o
  FROM counts
),
ranked AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (PARTITION BY TARGET ORDER BY {_order('fold')}, SK_ID_CURR) AS r
  FROM application_train
)
SELECT SK_ID_CURR, TARGET, CAST((o + r - 1) % 3 AS INTEGER) AS fold FROM ranked JOIN offsets USING (TARGET)
"""

STRATIFIED_HOLDOUT_SQL = f"""
WITH sample AS ({_sample("application_train", 70000, "sample")}),
{_quota_cte("sample", 5000)},
ranked AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (PARTITION BY TARGET ORDER BY {_order('holdout')}, SK_ID_CURR) AS r
  FROM sample
)
SELECT SK_ID_CURR, TARGET, r <= quota AS explain FROM ranked JOIN quota USING (TARGET)
"""
