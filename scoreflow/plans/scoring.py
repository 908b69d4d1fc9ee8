"""Scoring jobs: test applications, JSON scoring records in batch, and responses.

Every job loads the stored baseline pipeline once on the driver (a missing
model is an error) and applies it with ``transform``: no shuffle, no Python
on the rows. Gaps in the inputs take the medians stored in the model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.operators import learners as L
from scoreflow.operators import requests as RQ
from scoreflow.plans.features import scoring_feature_table
from scoreflow.plans.training import (
    baseline_model_path,
    input_columns,
    load_model,
    model_schema,
)
from scoreflow.session import dataset_dir
from scoreflow.sources import store
from scoreflow.sources.tables import read_table, table_path

KEY = "SK_ID_CURR"


def score_applications(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """(SK_ID_CURR, probability) of every application row."""
    return L.positive_probability(model, applications).select(KEY, F.col("probability_1").alias("probability"))


def fill_template(template: DataFrame | None, scores: DataFrame) -> DataFrame:
    """Scores placed in the template's TARGET, matched by key, never by position."""
    if template is None:
        return scores.select(KEY, F.col("probability").alias("TARGET"))
    return template.select(KEY).join(scores, KEY, "left").select(KEY, F.col("probability").alias("TARGET"))


def score_test_applications(
    spark: SparkSession, raw_dir: str, use_template: bool = True, model_path: str | None = None
) -> DataFrame:
    """Score every test applicant with the baseline model and store the submission CSV.

    A ``model_path`` without a model is an error; without a path the baseline is used, trained if need be.
    """
    model = load_model(spark, model_path or baseline_model_path(spark, raw_dir))
    test = scoring_feature_table(spark, raw_dir)
    template = None
    if use_template and store.path_exists(spark, table_path(raw_dir, "sample_submission")):
        template = read_table(spark, raw_dir, "sample_submission")
    submission = fill_template(template, score_applications(model, test))
    path = store.write_csv(submission, dataset_dir(spark, raw_dir), "reports/submission")
    return spark.read.schema("SK_ID_CURR bigint, TARGET double").option("header", "true").csv(path)


def _records(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RQ.distinct_records(read_table(spark, raw_dir, "scoring_requests"))


def _features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model_schema(spark, baseline_model_path(spark, raw_dir))


def request_feature_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed value and ok/missing/invalid status of every model input a record names."""
    return RQ.feature_values(_records(spark, raw_dir), _features(spark, raw_dir))


def request_unknown_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payload keys matching no model input, with record counts and case matches."""
    return RQ.unknown_keys(_records(spark, raw_dir), _features(spark, raw_dir))


def score_records(model: PipelineModel, records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validity, class-1 probability and first invalid input of each parsed record.

    An invalid record gets a null probability and names its first invalid
    input; it never voids the other records.
    """
    features = input_columns(model)
    inputs = RQ.input_frame(records, features, keep)
    scored = L.positive_probability(model, inputs)
    valid = F.col("error").isNull()
    return scored.select(
        *RQ.RECORD_KEY,
        *keep,
        valid.alias("valid"),
        F.when(valid, F.col("probability_1")).alias("probability"),
        "error",
        F.lit(len(features)).cast("int").alias("expected_feature_count"),
    )


def score_request_batch(spark: SparkSession, raw_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every distinct scoring record with the model at ``model_path`` (an error if missing) or the baseline."""
    model = load_model(spark, model_path or baseline_model_path(spark, raw_dir))
    return score_records(model, _records(spark, raw_dir))


def responses(scored: DataFrame) -> DataFrame:
    """One response per request: records scored and probabilities in record order.

    A request holds the few records one client call sent, so collecting them
    per request is bounded by the request, not by the data.
    """
    return scored.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("records_scored"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("record_no", "probability"))), lambda s: s["probability"]
        ).alias("probabilities"),
        F.count_if(~F.col("valid")).cast("int").alias("invalid_records"),
        F.max("expected_feature_count").alias("expected_feature_count"),
    )


def score_request_responses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-request scoring responses assembled from the batch scores."""
    return responses(score_request_batch(spark, raw_dir))
