"""Jobs that follow loans and applicants through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.functions.expressions import days_late, safe_ratio
from scoreflow.operators.profiling import MISSING_CATEGORY
from scoreflow.sources.tables import read_table

KEY = "SK_ID_CURR"
LOAN_KEY = "SK_ID_BUREAU"


def status_transitions(bureau_balance: DataFrame) -> DataFrame:
    """Per pair of monthly statuses: steps from one to the other in the next month, loans, and share.

    Every month ends one step and starts the next, so one grouping by loan
    and month pairs the statuses without joining the table to itself. Of
    differing statuses for one loan and month the highest counts.
    """
    status = F.coalesce("STATUS", F.lit(MISSING_CATEGORY))
    nothing = F.lit(None).cast("string")
    month = F.col("MONTHS_BALANCE")
    ends = F.array(
        F.struct(month.alias("month"), status.alias("from_status"), nothing.alias("to_status")),
        F.struct((month - 1).alias("month"), nothing.alias("from_status"), status.alias("to_status")),
    )
    steps = (
        bureau_balance.where(F.col(LOAN_KEY).isNotNull() & month.isNotNull())
        .select(LOAN_KEY, F.inline(ends))
        .groupBy(LOAN_KEY, "month")
        .agg(F.max("from_status").alias("from_status"), F.max("to_status").alias("to_status"))
        .where("from_status IS NOT NULL AND to_status IS NOT NULL")
    )
    pairs = (
        steps.groupBy("from_status", "to_status", LOAN_KEY)
        .agg(F.count(F.lit(1)).alias("steps"))
        .groupBy("from_status", "to_status")
        .agg(F.sum("steps").alias("transitions"), F.count(F.lit(1)).alias("loans"))
    )
    from_here = Window.partitionBy("from_status")  # one row per next status
    return pairs.withColumn("share", F.col("transitions") / F.sum("transitions").over(from_here))


def bureau_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Roll rates of all bureau loans from month to month."""
    return status_transitions(read_table(spark, raw_dir, "bureau_balance"))


def record_at_decision(previous: DataFrame, installments: DataFrame) -> DataFrame:
    """Each earlier application with the applicant's repayment record before its decision day.

    Payments and decisions are first added up per applicant and day, and a
    running sum over the days then gives what was known before each. An
    applicant's window holds at most one row a day, however many payments and
    applications they have. An instalment counts as overdue from its due day
    until it is paid: one up on the due day, one down once both days are past.
    """
    due, paid = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    share = safe_ratio(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT"))
    late = days_late(paid, due)
    none, no = F.lit(None).cast("double"), F.lit(0)

    def event(day, paid_rows, share, late, overdue):
        return F.struct(
            day.cast("double").alias("day"),
            paid_rows.alias("paid_rows"),
            share.alias("share"),
            late.alias("late"),
            overdue.alias("overdue"),
            F.lit(False).alias("decision"),
        )

    settled = F.when(due.isNotNull() & paid.isNotNull(), F.greatest(due, paid))
    events = F.array(
        event(paid, F.lit(1), share, late, no),
        event(due, no, none, none, F.lit(1)),
        event(settled, no, none, none, F.lit(-1)),
    )
    decisions = previous.select(
        KEY,
        F.col("DAYS_DECISION").cast("double").alias("day"),
        no.alias("paid_rows"),
        none.alias("share"),
        none.alias("late"),
        no.alias("overdue"),
        F.lit(True).alias("decision"),
    )
    days = (
        installments.select(KEY, F.inline(events))
        .unionByName(decisions)
        .where(F.col(KEY).isNotNull() & F.col("day").isNotNull())
        .groupBy(KEY, "day")
        .agg(
            F.sum("paid_rows").alias("paid_rows"),
            F.sum("share").alias("share"),
            F.count("share").alias("shares"),
            F.sum("late").alias("late"),
            F.count("late").alias("lates"),
            F.max("late").alias("latest"),
            F.sum("overdue").alias("overdue"),
            F.max("decision").alias("decision"),
        )
    )
    before = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(c).over(before).alias(c) for c in ("paid_rows", "share", "shares", "late", "lates", "overdue")]
    known = days.select(KEY, "day", "decision", F.max("latest").over(before).alias("latest"), *sums).where("decision")
    rows = previous.select("SK_ID_PREV", KEY, "DAYS_DECISION", F.col("DAYS_DECISION").cast("double").alias("day"))
    return rows.join(known, [KEY, "day"], "left").select(
        "SK_ID_PREV",
        KEY,
        "DAYS_DECISION",
        F.coalesce("paid_rows", F.lit(0)).cast("bigint").alias("paid_rows"),
        F.try_divide("share", "shares").alias("payment_perc_mean"),
        F.try_divide("late", "lates").alias("days_late_mean"),
        F.col("latest").alias("days_late_max"),
        F.coalesce("overdue", F.lit(0)).cast("bigint").alias("open_overdue_rows"),
    )


def history_at_previous_decision(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every earlier application with what was known of the applicant's payments on its decision day."""
    return record_at_decision(
        read_table(spark, raw_dir, "previous_application"), read_table(spark, raw_dir, "installments_payments")
    )
