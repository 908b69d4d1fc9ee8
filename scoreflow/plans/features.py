"""Feature-building jobs over the raw history tables.

Each job reads only the tables it needs with declared types (NaN becomes
null on read), so Parquet scans are pruned to the referenced columns. The
feature tables are stored once (the six roll-ups, the merged history
features, then the training and test tables) and reused until a rebuild is
forced; see ``scoreflow.sources.store`` for the complete-write rule.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from scoreflow.operators import rollup as R
from scoreflow.session import dataset_dir
from scoreflow.sources import store
from scoreflow.sources.tables import SCHEMAS, read_table

TRAIN_FEATURES = "features_train"
TEST_FEATURES = "features_test"
HISTORY_FEATURES = "features_history"
# Both tables of one build lie in one run, which counts once its last part is written.
FEATURE_RUNS = "feature_tables"


def _history(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, raw_dir, t) for t in {s.table for s in R.BLOCKS} | {"bureau"}}


def bureau_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per applicant: bureau loan count and mean/max/min of 12 measures and the debt ratio."""
    return R.rollup(read_table(spark, raw_dir, "bureau"), R.BUREAU)


def bureau_balance_by_loan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per bureau loan: summary of its monthly statuses."""
    return R.loan_month_summary(read_table(spark, raw_dir, "bureau_balance"))


def bureau_balance_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per applicant: mean/max/min across their bureau loans of the loan summaries."""
    return R.bureau_balance_rollup(
        read_table(spark, raw_dir, "bureau"), read_table(spark, raw_dir, "bureau_balance")
    )


def previous_application_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per applicant: earlier applications, one mean/max/min struct per measure."""
    spec = R.PREVIOUS
    return R.nest_stats(R.rollup(read_table(spark, raw_dir, spec.table), spec), spec)


def pos_cash_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per applicant: monthly point-of-sale and cash loan snapshots."""
    return R.rollup(read_table(spark, raw_dir, R.POS_CASH.table), R.POS_CASH)


def installments_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per applicant: instalment payments with paid difference, share and days late."""
    return R.rollup(read_table(spark, raw_dir, R.INSTALLMENTS.table), R.INSTALLMENTS)


def credit_card_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per applicant: monthly card snapshots, one mean/max/min struct per measure."""
    spec = R.CREDIT_CARD
    return R.nest_stats(R.rollup(read_table(spark, raw_dir, spec.table), spec), spec)


def bureau_balance_status_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every monthly bureau status with its past-due and unknown flags."""
    return R.status_flags(read_table(spark, raw_dir, "bureau_balance"))


def installment_payment_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every instalment payment with paid-minus-due, paid share and days late."""
    inst = read_table(spark, raw_dir, "installments_payments")
    derived = dict(R.INSTALLMENTS.derived)
    return inst.select(
        "SK_ID_PREV",
        "SK_ID_CURR",
        "NUM_INSTALMENT_NUMBER",
        "DAYS_INSTALMENT",
        "DAYS_ENTRY_PAYMENT",
        "AMT_INSTALMENT",
        "AMT_PAYMENT",
        derived["PAYMENT_DIFF"]().alias("PAYMENT_DIFF"),
        derived["PAYMENT_PERC"]().alias("PAYMENT_PERC"),
        derived["DAYS_LATE"]().alias("DAYS_LATE"),
    )


def applicant_debt_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per training applicant: bureau loan count and mean/max/min debt-to-credit ratio.

    Applicants without bureau rows keep their row with every value null.
    """
    spec = R.BlockSpec(prefix="bureau", table="bureau", measures=(), derived=R.BUREAU.derived)
    per_applicant = R.rollup(read_table(spark, raw_dir, "bureau"), spec)
    apps = read_table(spark, raw_dir, "application_train").select(R.KEY)
    return apps.join(per_applicant, R.KEY, "left")


def history_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flat merge of the six blocks: one row per applicant with any history."""
    return R.merge_blocks(R.block_frames(_history(spark, raw_dir)))


def merge_feature_blocks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per applicant with any history and a map of all 231 values."""
    flat = history_features(spark, raw_dir)
    return flat.select(R.KEY, R.feature_map(R.feature_names()).alias("features"))


def enrich(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Applications, unchanged, left-joined to the flat history values.

    Applicants without history get every value null, record counts included.
    """
    return applications.join(history, R.KEY, "left").select(
        *applications.columns, *R.feature_names()
    )


def stored_feature_tables(
    spark: SparkSession, raw_dir: str, force_rebuild: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The flat training and test feature tables, built once and then reused.

    The pair is reused only when both were completely written; otherwise the
    history features are stored first (so both joins read them instead of
    recomputing six roll-ups) and both tables are written again.
    """
    base = dataset_dir(spark, raw_dir)
    run = None if force_rebuild else store.latest_run(spark, base, FEATURE_RUNS, last_part="complete")
    if run is None:
        run = store.new_run_path(base, FEATURE_RUNS)
        hist_path = store.write_parquet(history_features(spark, raw_dir), base, HISTORY_FEATURES)
        history = spark.read.parquet(hist_path)

        def write(split: tuple[str, str]) -> None:
            table, name = split
            enrich(read_table(spark, raw_dir, table), history).write.parquet(f"{run}/{name}")

        # The two joins are independent jobs; run them side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(
                pool.map(
                    inheritable_thread_target(spark)(write),
                    [("application_train", TRAIN_FEATURES), ("application_test", TEST_FEATURES)],
                )
            )
        spark.range(1).write.parquet(f"{run}/complete")  # only now does the pair count
    return spark.read.parquet(f"{run}/{TRAIN_FEATURES}"), spark.read.parquet(f"{run}/{TEST_FEATURES}")


def scoring_feature_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The flat test feature table.

    Scoring needs no training table: where no pair is stored yet, the test
    table is built and stored alone.
    """
    base = dataset_dir(spark, raw_dir)
    pair = store.latest_run(spark, base, FEATURE_RUNS, last_part="complete")
    path = f"{pair}/{TEST_FEATURES}" if pair else store.latest_run(spark, base, TEST_FEATURES)
    if path is None:
        test = read_table(spark, raw_dir, "application_test")
        path = store.write_parquet(enrich(test, history_features(spark, raw_dir)), base, TEST_FEATURES)
    return spark.read.parquet(path)


def as_feature_map(flat: DataFrame) -> DataFrame:
    """Application columns plus the ``features`` map, the published layout."""
    names = set(R.feature_names())
    app_cols = [c for c in flat.columns if c not in names]
    return flat.select(*app_cols, R.feature_map(R.feature_names()).alias("features"))


def training_feature_table(spark: SparkSession, raw_dir: str, force_rebuild: bool = False) -> DataFrame:
    """The flat training feature table (application columns, then 231 values)."""
    return stored_feature_tables(spark, raw_dir, force_rebuild)[0]


def build_feature_tables(spark: SparkSession, raw_dir: str, force_rebuild: bool = False) -> DataFrame:
    """Build (or reuse) and store both feature tables; return the training one."""
    return as_feature_map(stored_feature_tables(spark, raw_dir, force_rebuild)[0])


def test_feature_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every test application with the 231 history values, as stored for scoring."""
    return as_feature_map(scoring_feature_table(spark, raw_dir))


def application_columns(name: str = "application_train") -> list[str]:
    return SCHEMAS[name].names
