"""Jobs that follow single loans: the arrears ledger and the survival table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.operators.profiling import MISSING_CATEGORY
from scoreflow.sources.tables import read_table

LOAN = ["SK_ID_PREV", "SK_ID_CURR"]
INSTALMENT = ["NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
SERIOUS_DPD = 30


def _thousandths(amount: str) -> Column:
    """Whole thousandths, so that sums are exact; null where there is no finite amount."""
    return F.round(F.col(amount) * 1000).try_cast("bigint")


def arrears_ledger(installments: DataFrame) -> DataFrame:
    """Per loan and day with an instalment or a payment: both sums, what is in arrears, and since when.

    Rows that agree in everything but the payment pay towards one instalment,
    which falls due once. Amounts are added up per loan and day first, so a
    loan's window holds at most one row a day. Payments settle the oldest
    instalments first: the oldest open one is the first whose running total
    due exceeds all that was paid. A window ordered by these totals, largest
    first, finds it in one pass.
    """
    rows = installments.select(*LOAN, *INSTALMENT, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT").distinct()
    paid_day = F.when(F.col("AMT_PAYMENT").isNotNull(), F.col("DAYS_ENTRY_PAYMENT"))
    paid = rows.select(*LOAN, paid_day.alias("day"), F.lit(0).cast("bigint").alias("due"), _thousandths("AMT_PAYMENT").alias("paid"))
    due = installments.select(*LOAN, *INSTALMENT).distinct().select(
        *LOAN, F.col("DAYS_INSTALMENT").alias("day"), _thousandths("AMT_INSTALMENT").alias("due"), F.lit(0).cast("bigint").alias("paid")
    )
    days = (
        due.unionByName(paid)
        .where("day IS NOT NULL")
        .groupBy(*LOAN, "day")
        .agg(F.coalesce(F.sum("due"), F.lit(0)).alias("due"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))
    )
    so_far = Window.partitionBy(*LOAN).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.withColumn("all_due", F.sum("due").over(so_far)).withColumn("all_paid", F.sum("paid").over(so_far))
    marks = F.array(
        F.struct(F.col("all_due").alias("total"), F.col("day").alias("due_day")),
        F.struct(F.col("all_paid").alias("total"), F.lit(None).cast("double").alias("due_day")),
    )
    above = Window.partitionBy(*LOAN).orderBy(F.desc("total")).rangeBetween(Window.unboundedPreceding, -1)
    arrears = F.col("all_due") - F.col("all_paid")
    return (
        totals.select("*", F.inline(marks))
        .withColumn("oldest_open", F.min("due_day").over(above))
        .where("due_day IS NULL")
        .select(
            *LOAN,
            "day",
            (F.col("due") / 1000).alias("due"),
            (F.col("paid") / 1000).alias("paid"),
            (arrears / 1000).alias("arrears"),
            F.when(arrears > 0, F.col("oldest_open")).alias("overdue_since"),
        )
    )


def loan_arrears_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The arrears ledger of all loans with instalments."""
    return arrears_ledger(read_table(spark, raw_dir, "installments_payments"))


def survival_table(months: DataFrame, loans: DataFrame, serious_dpd: int = SERIOUS_DPD) -> DataFrame:
    """Per contract type and loan age: loans still observed, loans that fail, and the share free of failure.

    ``months`` holds SK_ID_PREV, MONTHS_BALANCE and SK_DPD, ``loans`` the
    contract type per SK_ID_PREV. A loan fails in its first month with at
    least ``serious_dpd`` days past due; any other loan counts until its last
    month (the Kaplan-Meier estimate). Of differing types for one loan the
    first in code-point order counts.
    """
    month = F.col("MONTHS_BALANCE")
    fails = F.min(F.when(F.col("SK_DPD") >= serious_dpd, month))
    ends = (
        months.where(F.col("SK_ID_PREV").isNotNull() & month.isNotNull())
        .groupBy("SK_ID_PREV")
        .agg((F.coalesce(fails, F.max(month)) - F.min(month)).cast("int").alias("age"), fails.isNotNull().alias("failed"))
    )
    types = loans.groupBy("SK_ID_PREV").agg(F.min("NAME_CONTRACT_TYPE").alias("contract_type"))
    counts = (
        ends.join(types, "SK_ID_PREV", "left")
        .groupBy(F.coalesce("contract_type", F.lit(MISSING_CATEGORY)).alias("contract_type"), "age")
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if("failed").alias("failed"))
    )
    # From here on there is one row per type and month of age.
    ages = counts.groupBy("contract_type").agg(F.explode(F.sequence(F.lit(0), F.max("age"))).alias("age"))
    of_type = Window.partitionBy("contract_type")
    later = of_type.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = of_type.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ages.join(counts, ["contract_type", "age"], "left")
        .select(
            "contract_type",
            "age",
            F.sum(F.coalesce("ended", F.lit(0))).over(later).alias("at_risk"),
            F.coalesce("failed", F.lit(0)).alias("failed"),
        )
        .withColumn("survival", F.product(1 - F.col("failed") / F.col("at_risk")).over(earlier))
    )


def arrears_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long loans of each contract type stay free of serious arrears."""
    columns = ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"]
    pos, cards = (read_table(spark, raw_dir, t).select(*columns) for t in ("pos_cash_balance", "credit_card_balance"))
    return survival_table(pos.unionByName(cards), read_table(spark, raw_dir, "previous_application"))
