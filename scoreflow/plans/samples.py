"""Sampling and median jobs over the training applications and feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreflow.operators import medians as M
from scoreflow.operators import sampling as S
from scoreflow.operators.profiling import numeric_columns
from scoreflow.plans.features import training_feature_table
from scoreflow.sources.tables import read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SEED = 42
# Row caps of the jobs that sample the training applications.
TRAIN_ROWS = 120_000
CV_ROWS = 90_000
COMPARE_ROWS = 40_000
EXPLAIN_ROWS = 70_000
EXPLAINED_ROWS = 5_000
FOLDS = 3


def _labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "application_train").select(KEY, LABEL)


def stratified_sample(spark: SparkSession, raw_dir: str, n: int = TRAIN_ROWS, seed: int = SEED) -> DataFrame:
    """Exact-size, class-proportional, reproducible sample of training applicants."""
    return S.stratified_sample(_labels(spark, raw_dir), n, seed, KEY, LABEL).select(KEY, LABEL)


def stratified_kfold(spark: SparkSession, raw_dir: str, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Every training applicant in one of ``k`` folds with equal class shares."""
    return S.assign_folds(_labels(spark, raw_dir), k, seed, KEY, LABEL).select(KEY, LABEL, "fold")


def stratified_holdout(
    spark: SparkSession,
    raw_dir: str,
    n: int = EXPLAIN_ROWS,
    m: int = EXPLAINED_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """The explanation sample with ``explain`` marking the rows whose predictions get explained."""
    sample = S.stratified_sample(_labels(spark, raw_dir), n, seed, KEY, LABEL)
    return S.mark_holdout(sample, m, seed, KEY, LABEL).select(KEY, LABEL, "explain")


def model_features(flat: DataFrame) -> list[str]:
    """Numeric and boolean columns except key and label, in table order."""
    return numeric_columns(flat, exclude=(KEY, LABEL))


def _median_table(spark: SparkSession, flat: DataFrame, exact: bool) -> DataFrame:
    cols = model_features(flat)
    if exact:
        found = M.counted_medians(flat, cols)
    else:
        counts, medians = M.non_missing_counts(flat, cols), M.approx_medians(flat, cols)
        found = {c: (counts[c], medians[c]) for c in cols}
    rows = [(c, i + 1, *found[c], found[c][1] is not None) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "feature string, position int, non_missing bigint, median double, in_vector boolean"
    )


def training_medians(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact median of every numeric feature over all training rows."""
    return _median_table(spark, training_feature_table(spark, raw_dir), exact=True)


def approx_training_medians(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median of every numeric feature, for fits too large to buffer exact ones."""
    return _median_table(spark, training_feature_table(spark, raw_dir), exact=False)
