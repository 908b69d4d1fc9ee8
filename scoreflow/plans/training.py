"""Training jobs: the baseline model, its cross-validation, and the preset comparison.

Inputs are the stored training feature table, sampled exactly and
reproducibly (see ``scoreflow.operators.sampling``). Each sampled frame is
written once to the working folder, which cuts its lineage before the many
fitting jobs read it. Fitted models, fold tables and reports are stored as
runs; a run counts only once its last part (the metrics or report) is
completely written, and a stored run is reused unless a rebuild is forced.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreflow.operators import learners as L
from scoreflow.operators import sampling as S
from scoreflow.operators.correlation import correlated_pairs
from scoreflow.plans.features import training_feature_table
from scoreflow.plans.samples import (
    COMPARE_ROWS,
    CV_ROWS,
    FOLDS,
    KEY,
    LABEL,
    SEED,
    TRAIN_ROWS,
    model_features,
)
from scoreflow.session import dataset_dir
from scoreflow.sources import store

BASELINE_RUNS = "models/baseline"
COMPARISON_RUNS = "reports/model_comparison"

METRICS_SCHEMA = (
    "validation_roc_auc double, cv_auc_scores array<double>, cv_auc_mean double, "
    "cv_auc_std double, cv_folds int, cv_rows_used bigint, train_rows_used bigint, model string"
)
FOLDS_SCHEMA = "fold int, heldout_rows bigint, heldout_positives bigint, fit_rows bigint, auc double"
COMPARISON_SCHEMA = (
    "model string, status string, reason string, rows_used bigint, cv_folds int, "
    "cv_auc_scores array<double>, cv_auc_mean double, cv_auc_std double, rank int, is_best boolean"
)


class ModelMissingError(FileNotFoundError):
    """No completely stored model where one is required."""


def _check_inputs(flat: DataFrame) -> list[str]:
    if LABEL not in flat.columns:
        raise ValueError(f"the training table has no {LABEL} column")
    numeric = model_features(flat)
    if not numeric:
        raise ValueError("the training table has no numeric feature")
    return numeric


def materialize(df: DataFrame, run: str, name: str, rows: int) -> DataFrame:
    """Write ``df`` as part ``name`` of a run (cutting its lineage) and read it back, cached."""
    spark = df.sparkSession
    parts = L.training_partitions(rows)
    path = f"{run}/{name}"
    df.repartition(parts, KEY).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).persist()


def _sample_with_folds(
    spark: SparkSession, flat: DataFrame, n: int | None, k: int, seed: int, salt: str, base: str, name: str
) -> tuple[DataFrame, int]:
    sample = S.stratified_sample(flat, n, seed, KEY, LABEL, salt=salt)
    folded = S.assign_folds(sample, k, seed, KEY, LABEL)
    rows = sum(S.class_counts(folded, LABEL).values())
    return materialize(folded, base, name, rows), rows


def train_baseline_run(
    spark: SparkSession,
    raw_dir: str,
    force_rebuild: bool = False,
    preset: L.Preset = L.BASELINE,
    train_rows: int | None = TRAIN_ROWS,
    cv_rows: int | None = CV_ROWS,
    folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int = FOLDS,
) -> str:
    """Path of the stored baseline run, training it first when absent."""
    base = dataset_dir(spark, raw_dir)
    if not force_rebuild:
        found = store.latest_run(spark, base, BASELINE_RUNS, last_part="metrics")
        if found:
            return found
    flat = training_feature_table(spark, raw_dir)
    numeric = _check_inputs(flat)
    run = store.new_run_path(base, BASELINE_RUNS)

    train_sample = S.stratified_sample(flat, train_rows, seed, KEY, LABEL, salt="sample")
    train_n = sum(S.class_counts(train_sample, LABEL).values())
    train = materialize(train_sample, run, "train_rows", train_n)
    cv_cap = None if cv_rows is None else min(cv_rows, train_n)
    cv_sample = S.stratified_sample(train, cv_cap, seed, KEY, LABEL, salt="cv")
    cv_data = materialize(S.assign_folds(cv_sample, folds, seed, KEY, LABEL), run, "cv_rows", cv_cap or train_n)
    prepared = L.prepare_folds(cv_data, numeric, LABEL, KEY, folds, parallelism)
    # The final fit does not depend on the folds, so it grows next to them.
    model, cv = L.fit_and_validate(train, numeric, prepared, preset, LABEL, KEY)
    results = cv.folds
    cv.predictions.write.parquet(f"{run}/heldout")
    for cached in (cv.predictions, *prepared):
        cached.unpersist()
    scores = [r.auc for r in results]
    mean, std = L.mean_std(scores)

    model.write().save(f"{run}/model")
    spark.createDataFrame(
        [(r.fold, r.heldout_rows, r.heldout_positives, r.fit_rows, r.auc) for r in results], FOLDS_SCHEMA
    ).coalesce(1).write.parquet(f"{run}/folds")
    metrics = spark.createDataFrame(
        [(mean, scores, mean, std, folds, sum(r.heldout_rows for r in results), train_n, preset.name)],
        METRICS_SCHEMA,
    )
    metrics.coalesce(1).write.option("ignoreNullFields", "false").json(f"{run}/metrics")
    train.unpersist()
    cv_data.unpersist()
    return run


def train_baseline(spark: SparkSession, raw_dir: str, force_rebuild: bool = False) -> DataFrame:
    """Train (or reuse) the baseline model; one row of cross-validation metrics.

    Stores the fitted pipeline (medians, ordered inputs, trees), the per-fold
    results and the metrics as JSON.
    """
    run = train_baseline_run(spark, raw_dir, force_rebuild)
    return spark.read.schema(METRICS_SCHEMA).json(f"{run}/metrics")


def cross_validate_folds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per fold of the baseline cross-validation: sizes, positives and exact AUC."""
    run = train_baseline_run(spark, raw_dir)
    return spark.read.schema(FOLDS_SCHEMA).parquet(f"{run}/folds")


def tune_boosting_rounds(spark: SparkSession, raw_dir: str, patience: int | None = 10, preset: L.Preset = L.BASELINE) -> DataFrame:
    """Losses per fold and boosting round, to see how many rounds the baseline needs.

    Takes the rows, folds and settings of the baseline's cross-validation, but
    a fold stops after ``patience`` rounds without a new lowest held-out loss.
    """
    run = train_baseline_run(spark, raw_dir)
    inputs = input_columns(load_model(spark, f"{run}/model"))
    rows = spark.read.parquet(f"{run}/cv_rows")
    prepared = L.prepare_folds(rows, inputs, LABEL, KEY, rows.agg(F.max("fold")).first()[0] + 1)
    table = []
    for fold, losses in enumerate(L.round_losses(prepared, preset, LABEL, patience)):
        best = min(range(len(losses)), key=lambda k: losses[k][1])
        table += [(fold, k + 1, fit, held, k == best) for k, (fit, held) in enumerate(losses)]
    for cached in prepared:
        cached.unpersist()
    return spark.createDataFrame(table, "fold int, round int, fit_log_loss double, heldout_log_loss double, is_best boolean")


def baseline_model_path(spark: SparkSession, raw_dir: str, train_if_missing: bool = True) -> str:
    base = dataset_dir(spark, raw_dir)
    run = store.latest_run(spark, base, BASELINE_RUNS, last_part="metrics")
    if run is None:
        if not train_if_missing:
            raise ModelMissingError(f"no stored baseline model below {base}")
        run = train_baseline_run(spark, raw_dir)
    return f"{run}/model"


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a stored pipeline; a missing model is an error."""
    if not store.path_exists(spark, f"{path}/metadata"):
        raise ModelMissingError(f"no stored model at {path}")
    return PipelineModel.load(path)


def input_columns(model: PipelineModel) -> list[str]:
    """The ordered, de-duplicated input columns a stored pipeline expects."""
    seen, out = set(), []
    for c in L.assembler_of(model).getInputCols():
        if c not in seen:
            seen.add(c)
            out.append(c)
    return out


def model_schema(spark: SparkSession, model_path: str) -> DataFrame:
    """(position, feature, expected_feature_count) read from a stored model."""
    cols = input_columns(load_model(spark, model_path))
    return spark.createDataFrame(
        [(i + 1, c, len(cols)) for i, c in enumerate(cols)],
        "position int, feature string, expected_feature_count int",
    )


def model_input_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ordered input columns of the stored baseline model."""
    return model_schema(spark, baseline_model_path(spark, raw_dir))


def redundant_feature_pairs(
    spark: SparkSession, raw_dir: str, least_rows: int = 30, least_correlation: float = 0.95
) -> DataFrame:
    """Pairs of the baseline's inputs that carry nearly the same information in the training feature table."""
    inputs = input_columns(load_model(spark, baseline_model_path(spark, raw_dir)))
    return correlated_pairs(training_feature_table(spark, raw_dir), inputs, least_rows, least_correlation)


def _skipped(preset: L.Preset, rows_used: int, folds: int, err: Exception) -> list:
    return [preset.name, "skipped", f"{type(err).__name__}: {err}", rows_used, folds, None, None, None]


def compare_models_run(
    spark: SparkSession,
    raw_dir: str,
    force_rebuild: bool = False,
    presets: tuple[L.Preset, ...] = L.COMPARED,
    rows: int | None = COMPARE_ROWS,
    folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int = FOLDS,
) -> str:
    """Path of the stored comparison run, running the comparison first when absent."""
    base = dataset_dir(spark, raw_dir)
    if not force_rebuild:
        found = store.latest_run(spark, base, COMPARISON_RUNS, last_part="report")
        if found:
            return found
    flat = training_feature_table(spark, raw_dir)
    numeric = _check_inputs(flat)
    run = store.new_run_path(base, COMPARISON_RUNS)
    data, rows_used = _sample_with_folds(spark, flat, rows, folds, seed, "sample", run, "rows")
    prepared = L.prepare_folds(data, numeric, LABEL, KEY, folds, parallelism)

    results, valid = {}, []
    for preset in presets:
        try:
            preset.growth()
            valid.append(preset)
        except ValueError as err:  # settings the learner refuses; lost tasks stay failures
            results[preset] = _skipped(preset, rows_used, folds, err)
    try:
        # All presets' fold fits grow in the same jobs.
        for preset, cv in zip(valid, L.cross_validate(prepared, valid, LABEL, KEY) if valid else []):
            cv.predictions.unpersist()
            scores = [r.auc for r in cv.folds]
            results[preset] = [preset.name, "ok", None, rows_used, folds, scores, *L.mean_std(scores)]
    except (ValueError, IllegalArgumentException) as err:  # rows that no preset can be fitted on
        results |= {preset: _skipped(preset, rows_used, folds, err) for preset in valid}
    results = [results[preset] for preset in presets]
    ok = sorted(
        (r for r in results if r[1] == "ok" and r[6] is not None), key=lambda r: (-r[6], r[0])
    )
    ranks = {r[0]: i + 1 for i, r in enumerate(ok)}
    table = spark.createDataFrame(
        [tuple(r) + (ranks.get(r[0]), ranks.get(r[0]) == 1) for r in results], COMPARISON_SCHEMA
    )
    for cached in (data, *prepared):
        cached.unpersist()
    _write_table_csv(table, f"{run}/table")
    ranking = [r[0] for r in ok]
    report = spark.createDataFrame(
        [(folds, rows_used, [tuple(r) for r in results], ranking)],
        T.StructType(
            [
                T.StructField("cv_folds", T.IntegerType()),
                T.StructField("rows_used", T.LongType()),
                T.StructField(
                    "models",
                    T.ArrayType(
                        T.StructType(
                            [
                                T.StructField("model", T.StringType()),
                                T.StructField("status", T.StringType()),
                                T.StructField("reason", T.StringType()),
                                T.StructField("rows_used", T.LongType()),
                                T.StructField("cv_folds", T.IntegerType()),
                                T.StructField("cv_auc_scores", T.ArrayType(T.DoubleType())),
                                T.StructField("cv_auc_mean", T.DoubleType()),
                                T.StructField("cv_auc_std", T.DoubleType()),
                            ]
                        )
                    ),
                ),
                T.StructField("ranking", T.ArrayType(T.StringType())),
            ]
        ),
    )
    table.coalesce(1).write.parquet(f"{run}/results")
    report.coalesce(1).write.option("ignoreNullFields", "false").json(f"{run}/report")
    return run


def _write_table_csv(table: DataFrame, path: str) -> None:
    flat = table.withColumn("cv_auc_scores", F.to_json("cv_auc_scores"))
    flat.select("model", "status", "cv_auc_mean", "cv_auc_std", "reason", "rank", "is_best", "cv_auc_scores").coalesce(
        1
    ).write.option("header", "true").csv(path)


def compare_models(spark: SparkSession, raw_dir: str, force_rebuild: bool = False) -> DataFrame:
    """Cross-validate the three presets on one sample and shared folds, ranked by mean AUC."""
    run = compare_models_run(spark, raw_dir, force_rebuild)
    return spark.read.schema(COMPARISON_SCHEMA).parquet(f"{run}/results")


def stored_comparison(spark: SparkSession, raw_dir: str) -> DataFrame | None:
    """The latest stored comparison table, or None when there is none."""
    base = dataset_dir(spark, raw_dir)
    run = store.latest_run(spark, base, COMPARISON_RUNS, last_part="report")
    return None if run is None else spark.read.option("header", "true").csv(f"{run}/table")


def heldout_predictions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out class-1 probabilities of the baseline cross-validation, one row per CV row."""
    run = train_baseline_run(spark, raw_dir)
    if not store.is_complete(spark, f"{run}/heldout"):
        raise ModelMissingError(f"the baseline run {run} stored no held-out predictions")
    return spark.read.parquet(f"{run}/heldout")


def calibration_by_decile(spark: SparkSession, raw_dir: str, bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed default rate per predicted-probability decile.

    Bins come from approximate quantiles of the held-out probabilities, so
    rows are binned without a global sort.
    """
    preds = heldout_predictions(spark, raw_dir)
    probs = [i / bins for i in range(1, bins)]
    bounds = preds.agg(F.percentile_approx("probability_1", probs, 10000)).first()[0] or []
    above = [F.when(F.col("probability_1") > b, 1).otherwise(0) for b in bounds]
    binned = preds.withColumn("decile", sum(above, F.lit(1)))
    return binned.groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability_1").alias("mean_predicted"),
        F.avg(F.col(LABEL).cast("double")).alias("observed_rate"),
        F.min("probability_1").alias("min_predicted"),
        F.max("probability_1").alias("max_predicted"),
    ).select(
        F.col("decile").cast("int"), "rows", "mean_predicted", "observed_rate", "min_predicted", "max_predicted"
    )
