"""Jobs that watch what the deployed baseline model predicts, and say why."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.percentiles import exact_percentiles
from scoreflow.operators import learners as L
from scoreflow.plans.explain import attributions
from scoreflow.plans.features import scoring_feature_table
from scoreflow.plans.scoring import score_request_batch, score_test_applications
from scoreflow.plans.training import baseline_model_path, load_model
from scoreflow.session import dataset_dir
from scoreflow.sources import store
from scoreflow.streaming.score_stream import score_request_stream

PERCENTILES = [0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]


def score_distribution(spark: SparkSession, raw_dir: str, model_path: str | None = None) -> DataFrame:
    """Exact percentiles of the submission's probabilities and of the scored records'.

    A source without any probability keeps its rows, with 0 scores.
    """
    submission = score_test_applications(spark, raw_dir, model_path=model_path)
    records = score_request_batch(spark, raw_dir, model_path)
    scores = submission.select(F.lit("submission").alias("source"), F.col("TARGET").alias("probability")).unionByName(
        records.select(F.lit("requests").alias("source"), "probability")
    )
    # Several passes rank the scores: score the records once.
    path = store.write_parquet(scores, dataset_dir(spark, raw_dir), "reports/scores")
    found = exact_percentiles(spark.read.parquet(path), "source", "probability", PERCENTILES)
    wanted = spark.createDataFrame([(s, p) for s in ("submission", "requests") for p in PERCENTILES], "source string, percentile int")
    return wanted.join(found, ["source", "percentile"], "left").select(
        "source", "percentile", F.coalesce("n", F.lit(0)).cast("bigint").alias("scores"), "probability"
    )


def traffic_by_hour(results: DataFrame) -> DataFrame:
    """Per UTC hour: requests, records, invalid records and mean probability of the scored ``results``."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return (
        results.where(F.col("sent_at").isNotNull())
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(~F.col("valid")).alias("invalid_records"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def scoring_traffic_by_hour(spark: SparkSession, raw_dir: str, model_path: str | None = None) -> DataFrame:
    """Hourly traffic of the scoring stream once it has caught up.

    The stream keeps each record once however often it arrives, and resumes
    from its checkpoint, so late and repeated records change only their hour.
    """
    return traffic_by_hour(score_request_stream(spark, raw_dir, model_path))


def top_reasons(attributed: DataFrame, features: list[str], k: int = 5) -> DataFrame:
    """Replace ``contributions`` by the ``k`` largest above 0, named, and the sum of all others."""
    names = F.array(*[F.lit(f) for f in features])
    named = F.transform("contributions", lambda v, i: F.struct((-v).alias("v"), F.get(names, i).alias("feature")))
    rising = F.slice(F.array_sort(F.filter(named, lambda r: r["v"] < 0)), 1, k)
    total = F.aggregate("contributions", F.lit(0.0), lambda a, v: a + v)
    return attributed.withColumn(
        "reasons", F.transform(rising, lambda r: F.struct(r["feature"].alias("feature"), (-r["v"]).alias("attribution")))
    ).withColumn("rest", total - F.aggregate("reasons", F.lit(0.0), lambda a, r: a + r["attribution"]))


def test_score_reasons(spark: SparkSession, raw_dir: str, model_path: str | None = None, k: int = 5) -> DataFrame:
    """Every test applicant's probability and the features that raise it most, in log-odds.

    A ``model_path`` without a model is an error; without a path the baseline is used, trained if need be.
    """
    path = model_path or baseline_model_path(spark, raw_dir)
    model: PipelineModel = load_model(spark, path)
    attributed = attributions(spark, path, scoring_feature_table(spark, raw_dir))
    reasons = top_reasons(attributed, L.assembler_of(model).vector_columns(), k)
    return reasons.select("SK_ID_CURR", "probability", "base_value", "reasons", "rest")
