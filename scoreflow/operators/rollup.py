"""Per-applicant roll-ups of the one-to-many history tables.

A feature block is data: the history table, the output prefix, the measure
columns in order, and row-level derived measures. Aggregating a block is one
``groupBy(SK_ID_CURR).agg(...)``: a row count, then mean, max and min of each
measure, all algebraic, so Spark combines partial aggregates map-side and a
single applicant holding a large share of the rows never lands whole in one
task. Rows with a null key are dropped; null values (NaN was made null on
read) are skipped by every statistic; a statistic with no value is null.

``bureau_balance`` reaches applicants only through ``bureau``: months are
first summarised per loan, the loan summaries are attached to the bureau
rows, and those are rolled up per applicant like any other block.

Six blocks give 231 named values per applicant. ``merge_blocks`` stacks
them, one struct each, and groups once by applicant.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.expressions import (
    days_late,
    past_due_flag,
    payment_diff,
    safe_ratio,
    unknown_flag,
)

KEY = "SK_ID_CURR"
LOAN_KEY = "SK_ID_BUREAU"
STATS = ("mean", "max", "min")


@dataclass(frozen=True)
class BlockSpec:
    """One history table rolled up per applicant."""

    prefix: str
    table: str
    measures: tuple[str, ...]
    derived: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())
    nested: bool = False
    key: str = KEY

    @property
    def measure_names(self) -> tuple[str, ...]:
        return self.measures + tuple(name for name, _ in self.derived)

    @property
    def count_name(self) -> str:
        return f"{self.prefix}_record_count"

    def stat_name(self, measure: str, stat: str) -> str:
        return f"{self.prefix}_{measure.lower()}_{stat}"

    @property
    def value_names(self) -> list[str]:
        """Count first, then mean, max and min of every measure, in order."""
        return [self.count_name] + [
            self.stat_name(m, s) for m in self.measure_names for s in STATS
        ]


BUREAU = BlockSpec(
    prefix="bureau",
    table="bureau",
    measures=(
        "DAYS_CREDIT",
        "CREDIT_DAY_OVERDUE",
        "DAYS_CREDIT_ENDDATE",
        "DAYS_ENDDATE_FACT",
        "AMT_CREDIT_MAX_OVERDUE",
        "CNT_CREDIT_PROLONG",
        "AMT_CREDIT_SUM",
        "AMT_CREDIT_SUM_DEBT",
        "AMT_CREDIT_SUM_LIMIT",
        "AMT_CREDIT_SUM_OVERDUE",
        "DAYS_CREDIT_UPDATE",
        "AMT_ANNUITY",
    ),
    derived=(
        ("DEBT_CREDIT_RATIO", lambda: safe_ratio(F.col("AMT_CREDIT_SUM_DEBT"), F.col("AMT_CREDIT_SUM"))),
    ),
)

# Per-loan statistics of the monthly bureau balance, in output order.
LOAN_STATS = (
    "bb_months_balance_mean",
    "bb_months_balance_max",
    "bb_months_balance_min",
    "bb_status_is_dpd_mean",
    "bb_status_is_dpd_sum",
    "bb_status_is_unknown_mean",
)

BUREAU_BALANCE = BlockSpec(prefix="bureau_balance", table="bureau_balance", measures=LOAN_STATS)

PREVIOUS = BlockSpec(
    prefix="previous",
    table="previous_application",
    measures=(
        "AMT_ANNUITY",
        "AMT_APPLICATION",
        "AMT_CREDIT",
        "AMT_DOWN_PAYMENT",
        "AMT_GOODS_PRICE",
        "HOUR_APPR_PROCESS_START",
        "NFLAG_LAST_APPL_IN_DAY",
        "RATE_DOWN_PAYMENT",
        "RATE_INTEREST_PRIMARY",
        "RATE_INTEREST_PRIVILEGED",
        "DAYS_DECISION",
        "SELLERPLACE_AREA",
        "CNT_PAYMENT",
        "DAYS_FIRST_DRAWING",
        "DAYS_FIRST_DUE",
        "DAYS_LAST_DUE_1ST_VERSION",
        "DAYS_LAST_DUE",
        "DAYS_TERMINATION",
        "NFLAG_INSURED_ON_APPROVAL",
    ),
    derived=(("APP_CREDIT_RATIO", lambda: safe_ratio(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT"))),),
    nested=True,
)

POS_CASH = BlockSpec(
    prefix="pos_cash",
    table="pos_cash_balance",
    measures=("MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF"),
)

INSTALLMENTS = BlockSpec(
    prefix="installments",
    table="installments_payments",
    measures=(
        "NUM_INSTALMENT_VERSION",
        "NUM_INSTALMENT_NUMBER",
        "DAYS_INSTALMENT",
        "DAYS_ENTRY_PAYMENT",
        "AMT_INSTALMENT",
        "AMT_PAYMENT",
    ),
    derived=(
        ("PAYMENT_DIFF", lambda: payment_diff(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT"))),
        ("PAYMENT_PERC", lambda: safe_ratio(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT"))),
        ("DAYS_LATE", lambda: days_late(F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT"))),
    ),
)

CREDIT_CARD = BlockSpec(
    prefix="credit_card",
    table="credit_card_balance",
    measures=(
        "MONTHS_BALANCE",
        "AMT_BALANCE",
        "AMT_CREDIT_LIMIT_ACTUAL",
        "AMT_DRAWINGS_ATM_CURRENT",
        "AMT_DRAWINGS_CURRENT",
        "AMT_DRAWINGS_OTHER_CURRENT",
        "AMT_DRAWINGS_POS_CURRENT",
        "AMT_INST_MIN_REGULARITY",
        "AMT_PAYMENT_CURRENT",
        "AMT_PAYMENT_TOTAL_CURRENT",
        "AMT_RECEIVABLE_PRINCIPAL",
        "AMT_RECIVABLE",
        "AMT_TOTAL_RECEIVABLE",
        "CNT_DRAWINGS_ATM_CURRENT",
        "CNT_DRAWINGS_CURRENT",
        "CNT_DRAWINGS_OTHER_CURRENT",
        "CNT_DRAWINGS_POS_CURRENT",
        "CNT_INSTALMENT_MATURE_CUM",
        "SK_DPD",
        "SK_DPD_DEF",
    ),
    derived=(
        ("LIMIT_USE_RATIO", lambda: safe_ratio(F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL"))),
        (
            "PAYMENT_MIN_RATIO",
            lambda: safe_ratio(F.col("AMT_PAYMENT_CURRENT"), F.col("AMT_INST_MIN_REGULARITY")),
        ),
    ),
    nested=True,
)

BLOCKS: tuple[BlockSpec, ...] = (BUREAU, BUREAU_BALANCE, PREVIOUS, POS_CASH, INSTALLMENTS, CREDIT_CARD)


def feature_names(blocks: tuple[BlockSpec, ...] = BLOCKS) -> list[str]:
    """The rolled-up value names of all blocks, in block order."""
    return [name for b in blocks for name in b.value_names]


def block_of(name: str, blocks: tuple[BlockSpec, ...] = BLOCKS) -> str | None:
    """Prefix of the block that produces value ``name``."""
    for b in blocks:
        if name in b.value_names:
            return b.prefix
    return None


def measure_rows(history: DataFrame, spec: BlockSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key plus every measure of ``spec`` as double, one row per history row; columns in ``keep`` follow."""
    derived = [expr().alias(name) for name, expr in spec.derived]
    casts = [F.expr(f"CAST(`{m}` AS DOUBLE) AS `{m}`") for m in spec.measures]
    return history.where(F.col(spec.key).isNotNull()).select(F.col(spec.key), *casts, *derived, *keep)


def rollup(history: DataFrame, spec: BlockSpec) -> DataFrame:
    """Flat block: key, row count, then mean/max/min of each measure as double."""
    rows = measure_rows(history, spec)
    aggs = [F.expr(f"count(1) AS `{spec.count_name}`")]
    for m in spec.measure_names:
        aggs += [
            F.expr(f"avg(`{m}`) AS `{spec.stat_name(m, 'mean')}`"),
            F.expr(f"max(`{m}`) AS `{spec.stat_name(m, 'max')}`"),
            F.expr(f"min(`{m}`) AS `{spec.stat_name(m, 'min')}`"),
        ]
    return rows.groupBy(spec.key).agg(*aggs)


def partial_rollup(history: DataFrame, spec: BlockSpec, weight: Column | None = None) -> DataFrame:
    """What ``rollup`` needs of some history rows, in a form that adds up with that of others.

    Key, row count, and per measure the sum, the number of values, and the
    extremes. A row counts ``weight`` times.
    """
    times = F.lit(1) if weight is None else weight
    rows = measure_rows(history.withColumn("_times", times), spec, keep=("_times",))
    aggs = [F.sum("_times").alias(spec.count_name)]
    for m in spec.measure_names:
        aggs += [
            F.sum(F.col(m) * F.col("_times")).alias(f"{m}__sum"),
            F.sum(F.when(F.col(m).isNotNull(), F.col("_times"))).alias(f"{m}__values"),
            F.max(m).alias(f"{m}__max"),
            F.min(m).alias(f"{m}__min"),
        ]
    return rows.groupBy(spec.key).agg(*aggs)


def add_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from stacked partial results; columns ending in max and min keep the extremes, others add up."""
    merge = {"max": F.max, "min": F.min}
    values = [c for c in partials.columns if c not in keys]
    return partials.groupBy(*keys).agg(*[merge.get(c.rsplit("_", 1)[-1], F.sum)(c).alias(c) for c in values])


def finished_rollup(partials: DataFrame, spec: BlockSpec) -> DataFrame:
    """The flat block that ``rollup`` gives for all rows behind the partial results."""
    stats = []
    for m in spec.measure_names:
        stats += [
            F.try_divide(f"{m}__sum", f"{m}__values").alias(spec.stat_name(m, "mean")),
            F.col(f"{m}__max").alias(spec.stat_name(m, "max")),
            F.col(f"{m}__min").alias(spec.stat_name(m, "min")),
        ]
    return partials.select(spec.key, spec.count_name, *stats)


def nest_stats(flat: DataFrame, spec: BlockSpec) -> DataFrame:
    """Struct layout: one ``<prefix>_<measure>`` struct of mean, max, min per measure."""
    exprs = [f"`{spec.key}`", f"`{spec.count_name}`"]
    for m in spec.measure_names:
        fields = ", ".join(f"'{s}', `{spec.stat_name(m, s)}`" for s in STATS)
        exprs.append(f"named_struct({fields}) AS `{spec.prefix}_{m.lower()}`")
    return flat.selectExpr(*exprs)


def status_flags(bureau_balance: DataFrame) -> DataFrame:
    """Each monthly status with its past-due and unknown flags (never null)."""
    return bureau_balance.select(
        "SK_ID_BUREAU",
        "MONTHS_BALANCE",
        "STATUS",
        past_due_flag(F.col("STATUS")).alias("STATUS_IS_DPD"),
        unknown_flag(F.col("STATUS")).alias("STATUS_IS_UNKNOWN"),
    )


def loan_month_summary(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau loan: month mean/max/min, past-due share and count, unknown share.

    Every month row counts, a null status included (it flags as neither).
    """
    flags = status_flags(bureau_balance.where(F.col(LOAN_KEY).isNotNull()))
    return flags.groupBy(LOAN_KEY).agg(
        F.avg("MONTHS_BALANCE").alias("bb_months_balance_mean"),
        F.max("MONTHS_BALANCE").cast("bigint").alias("bb_months_balance_max"),
        F.min("MONTHS_BALANCE").cast("bigint").alias("bb_months_balance_min"),
        F.avg("STATUS_IS_DPD").alias("bb_status_is_dpd_mean"),
        F.sum("STATUS_IS_DPD").cast("bigint").alias("bb_status_is_dpd_sum"),
        F.avg("STATUS_IS_UNKNOWN").alias("bb_status_is_unknown_mean"),
    )


def bureau_balance_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Loan summaries attached to bureau rows, then rolled up per applicant.

    Loans without months keep their bureau row (so they count) with null
    statistics; months of loans absent from bureau are dropped by the join.
    """
    loans = bureau.where(F.col(KEY).isNotNull()).select(KEY, LOAN_KEY)
    per_loan = loans.join(loan_month_summary(bureau_balance), LOAN_KEY, "left")
    return rollup(per_loan, BUREAU_BALANCE)


def block_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six flat blocks from typed history tables keyed by table name."""
    out = {}
    for spec in BLOCKS:
        if spec is BUREAU_BALANCE:
            out[spec.prefix] = bureau_balance_rollup(tables["bureau"], tables["bureau_balance"])
        else:
            out[spec.prefix] = rollup(tables[spec.table], spec)
    return out


def merge_blocks(blocks: dict[str, DataFrame], specs: tuple[BlockSpec, ...] = BLOCKS) -> DataFrame:
    """One wide row per applicant present in any block.

    A block's values travel as one struct and the other blocks' as single
    nulls, so every history table is read once and an applicant has at most
    one row per block to group. A block without a row for the applicant
    leaves all its names null, record count included.
    """
    stacked = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [blocks[s.prefix].select(KEY, F.struct(*s.value_names).alias(s.prefix)) for s in specs],
    )
    grouped = stacked.groupBy(KEY).agg(*[F.first(s.prefix, ignorenulls=True).alias(s.prefix) for s in specs])
    merged = grouped.select(KEY, *[f"{s.prefix}.*" for s in specs])
    names = feature_names(specs)
    counts = {s.count_name for s in specs}
    return merged.selectExpr(
        f"`{KEY}`",
        *[f"`{n}`" if n in counts else f"CAST(`{n}` AS DOUBLE) AS `{n}`" for n in names],
    )


def feature_map(names: list[str]) -> Column:
    """``map<string,double>`` of the named columns, nulls kept as values."""
    keys = ", ".join(f"'{n}'" for n in names)
    values = ", ".join(f"CAST(`{n}` AS DOUBLE)" for n in names)
    return F.expr(f"map_from_arrays(array({keys}), array({values}))")
