"""Row-level derived measures used by the history roll-ups.

All of them stay JVM-side column expressions, so they run inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# STATUS codes of a monthly bureau balance that mean days past due.
PAST_DUE_STATUSES = ("1", "2", "3", "4", "5")
# STATUS code of a month whose status is unknown.
UNKNOWN_STATUS = "X"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the divisor is 0 or a side is missing."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def payment_diff(paid: Column, due: Column) -> Column:
    """Paid minus due; negative means underpaid."""
    return paid.cast("double") - due.cast("double")


def days_late(paid_day: Column, due_day: Column) -> Column:
    """Paid day minus due day floored at 0; missing when either day is missing.

    ``greatest(d, 0)`` would turn a missing payment day into 0, making an
    unpaid instalment look on time, so the floor keeps null as null.
    """
    d = paid_day.cast("double") - due_day.cast("double")
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def past_due_flag(status: Column) -> Column:
    """1 when STATUS is exactly one of the past-due codes, otherwise 0 (null too)."""
    return F.when(status.isin(*PAST_DUE_STATUSES), F.lit(1)).otherwise(F.lit(0))


def unknown_flag(status: Column) -> Column:
    """1 when STATUS is exactly the unknown code, otherwise 0 (null too)."""
    return F.when(status == F.lit(UNKNOWN_STATUS), F.lit(1)).otherwise(F.lit(0))
