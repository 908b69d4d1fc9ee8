"""Applicant features kept up to date from deliveries of new history rows.

What is stored are sums, counts and extremes, which add up: per applicant for
the five tables that name them, and per loan for the monthly statuses, with
the links from loans to applicants. An update reads the new delivery and this
store, never an earlier delivery. Months may come before their loan; they count
once it is there.

Each update writes a new run and completes it with a marker. A run that died
on the way is never read, so its delivery is taken in again from the run
before. Every run lists the deliveries behind it, and one already listed is
skipped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from scoreflow.operators import rollup as R
from scoreflow.sources import store

UPDATES = "history_updates"
NAMING = tuple(s for s in R.BLOCKS if s is not R.BUREAU_BALANCE)  # blocks whose rows name their applicant
LOANS, LINKS = "loans", "links"
LINK = [R.KEY, R.LOAN_KEY]


def _month_sums(bureau_balance: DataFrame) -> DataFrame:
    """Per loan: what ``loan_month_summary`` needs of some months, in a form that adds up."""
    month = F.col("MONTHS_BALANCE")
    return (
        R.status_flags(bureau_balance.where(F.col(R.LOAN_KEY).isNotNull()))
        .groupBy(R.LOAN_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(month).alias("months"),
            F.sum(month).alias("month_sum"),
            F.max(month).cast("bigint").alias("month_max"),
            F.min(month).cast("bigint").alias("month_min"),
            F.sum("STATUS_IS_DPD").alias("past_due"),
            F.sum("STATUS_IS_UNKNOWN").alias("unknown"),
        )
    )


def _loan_block(links: DataFrame, loans: DataFrame) -> DataFrame:
    """The monthly-status block: loan summaries over each applicant's bureau rows."""
    summaries = loans.select(
        R.LOAN_KEY,
        F.try_divide("month_sum", "months").alias("bb_months_balance_mean"),
        F.col("month_max").alias("bb_months_balance_max"),
        F.col("month_min").alias("bb_months_balance_min"),
        (F.col("past_due") / F.col("rows")).alias("bb_status_is_dpd_mean"),
        F.col("past_due").alias("bb_status_is_dpd_sum"),
        (F.col("unknown") / F.col("rows")).alias("bb_status_is_unknown_mean"),
    )
    spec = R.BUREAU_BALANCE
    return R.finished_rollup(R.partial_rollup(links.join(summaries, R.LOAN_KEY, "left"), spec, F.col("bureau_rows")), spec)


def _partials(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str]]]:
    """The delivery's sums with their keys, by the name they are stored under."""
    found = {s.prefix: (R.partial_rollup(tables[s.table], s), [s.key]) for s in NAMING if s.table in tables}
    if "bureau" in tables:
        rows = tables["bureau"].where(F.col(R.KEY).isNotNull())
        found[LINKS] = (rows.groupBy(*LINK).agg(F.count(F.lit(1)).alias("bureau_rows")), LINK)
    if "bureau_balance" in tables:
        found[LOANS] = (_month_sums(tables["bureau_balance"]), [R.LOAN_KEY])
    return found


def deliveries_taken(spark: SparkSession, base: str) -> set[str]:
    """Names of the deliveries behind the stored features."""
    run = store.latest_run(spark, base, UPDATES, last_part="deliveries")
    return {r.delivery for r in spark.read.parquet(f"{run}/deliveries").collect()} if run else set()


def take_in(spark: SparkSession, base: str, delivery: str, tables: dict[str, DataFrame]) -> str | None:
    """Add the history rows of ``delivery`` to the features stored below ``base``; the path of the new run.

    ``tables`` holds typed history tables by name. The first delivery must
    hold all six, if only with no rows; later ones may leave tables out. A
    delivery already taken in changes nothing and gives None. In the run,
    ``features`` has one row per applicant with any history, and ``touched``
    the applicants whose features this delivery concerns, with ``is_new``.
    """
    taken = deliveries_taken(spark, base)
    if delivery in taken:
        return None
    before = store.latest_run(spark, base, UPDATES, last_part="deliveries")
    names = [s.prefix for s in NAMING] + [LINKS, LOANS]
    partials = _partials(tables)
    if before is None and set(partials) != set(names):
        raise ValueError(f"the first delivery lacks history tables: {sorted(set(names) - set(partials))}")
    run = store.new_run_path(base, UPDATES)
    fresh = f"{run}/new" if before else run  # the first delivery's sums are all there is

    def write(name: str) -> None:
        if name in partials:
            new, keys = partials[name]
            new.write.parquet(f"{fresh}/{name}")
        if before:
            stacked = spark.read.parquet(f"{before}/{name}")
            if name in partials:
                stacked = R.add_partials(stacked.unionByName(spark.read.parquet(f"{fresh}/{name}")), keys)
            stacked.write.parquet(f"{run}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:  # independent jobs
        list(pool.map(inheritable_thread_target(spark)(write), names))

    stored = {name: spark.read.parquet(f"{run}/{name}") for name in names}
    blocks = {s.prefix: R.finished_rollup(stored[s.prefix], s) for s in NAMING}
    blocks[R.BUREAU_BALANCE.prefix] = _loan_block(stored[LINKS], stored[LOANS])
    R.merge_blocks(blocks).write.parquet(f"{run}/features")

    named = [spark.read.parquet(f"{fresh}/{s.prefix}").select(R.KEY) for s in NAMING if s.prefix in partials]
    if LOANS in partials:
        named.append(stored[LINKS].join(spark.read.parquet(f"{fresh}/{LOANS}"), R.LOAN_KEY, "left_semi").select(R.KEY))
    touched = reduce(DataFrame.unionByName, named).distinct() if named else spark.createDataFrame([], f"{R.KEY} bigint")
    if before:
        known = spark.read.parquet(f"{before}/features").select(R.KEY, F.lit(False).alias("is_new"))
        touched = touched.join(known, R.KEY, "left")
    else:
        touched = touched.withColumn("is_new", F.lit(True))
    touched.select(R.KEY, F.coalesce("is_new", F.lit(True)).alias("is_new")).write.parquet(f"{run}/touched")
    spark.createDataFrame([(d,) for d in sorted({*taken, delivery})], "delivery string").write.parquet(f"{run}/deliveries")
    return run


def stored_features(spark: SparkSession, base: str) -> DataFrame:
    """The features of all applicants after the newest complete update."""
    run = store.latest_run(spark, base, UPDATES, last_part="deliveries")
    if run is None:
        raise FileNotFoundError(f"no delivery has been taken in below {base}")
    return spark.read.parquet(f"{run}/features")


def updated_applicants(spark: SparkSession, run: str) -> DataFrame:
    """The applicants an update touched, whether they are new, and the map of all their features."""
    features = spark.read.parquet(f"{run}/features").select(R.KEY, R.feature_map(R.feature_names()).alias("features"))
    return spark.read.parquet(f"{run}/touched").join(features, R.KEY)
