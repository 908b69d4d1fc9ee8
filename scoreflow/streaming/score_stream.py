"""Continuous scoring of arriving JSON records.

The stream reads new files of the scoring-request table, parses and scores
each micro-batch with a model loaded once per run, and appends the results
to a keyed result table. Records are independent, so no streaming state is
needed; repeats are removed inside each batch and against the rows already
written (an anti-join on request_id and record_no), which also makes a
batch that is re-run after a failure add nothing twice. Results are stored
by send day, and a repeat is an exact copy with the same send time, so the
anti-join reads only the days present in the batch. Progress lives in
the checkpoint, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.operators import requests as RQ
from scoreflow.plans.scoring import score_records
from scoreflow.plans.training import baseline_model_path, load_model
from scoreflow.session import dataset_dir
from scoreflow.sources import store
from scoreflow.sources.tables import SCHEMAS, table_path

RESULT_COLUMNS = ("request_id", "record_no", "sent_at", "valid", "probability", "error")
# Results are stored partitioned by the day the record was sent.
DATE_COLUMN = "sent_date"
# Declared, so that a folder whose first write died, or that never got a row, can be read.
RESULT_SCHEMA = (
    "request_id bigint, record_no int, sent_at timestamp, valid boolean, probability double, error string, sent_date date"
)


def _sent_day(sent_at: str = "sent_at"):
    """The UTC day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(sent_at)) / 86400).cast("int"))


def read_results(spark: SparkSession, sink: str) -> DataFrame:
    if not store.path_exists(spark, sink):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(sink)


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream of raw scoring requests from a Parquet folder or a single Parquet file."""
    reader = (
        spark.readStream.schema(SCHEMAS["scoring_requests"].struct())
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    fs_dir = source
    if not _is_dir(spark, source):
        fs_dir = os.path.dirname(source.rstrip("/"))
        reader = reader.option("pathGlobFilter", os.path.basename(source.rstrip("/")))
    return reader.parquet(fs_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _batch_writer(model: PipelineModel, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = RQ.distinct_records(batch)
        scored = score_records(model, records, keep=("sent_at",)).select(*RESULT_COLUMNS)
        scored = scored.withColumn(DATE_COLUMN, _sent_day())
        if store.path_exists(spark, sink):
            # Repeats are exact copies, so they share the send date: only the
            # result partitions of this batch's dates can hold them.
            dates = [r[0] for r in batch.select(_sent_day()).distinct().collect()]
            day = F.col(DATE_COLUMN).isin([d for d in dates if d is not None])
            if None in dates:
                day = day | F.col(DATE_COLUMN).isNull()
            done = read_results(spark, sink).where(day).select(*RQ.RECORD_KEY, DATE_COLUMN)
            same = [scored[k] == done[k] for k in RQ.RECORD_KEY]
            same.append(scored[DATE_COLUMN].eqNullSafe(done[DATE_COLUMN]))
            scored = scored.join(done, same, "left_anti")
        scored.write.mode("append").partitionBy(DATE_COLUMN).parquet(sink)

    return write


def run_scoring_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    sink: str,
    checkpoint: str,
    until_caught_up: bool = True,
):
    """Start the scoring stream; with ``until_caught_up`` process what exists and stop."""
    model = load_model(spark, model_path)
    stream = request_stream(spark, source)
    writer = stream.writeStream.foreachBatch(_batch_writer(model, sink)).option(
        "checkpointLocation", checkpoint
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def results_folder(spark: SparkSession, base: str, model_path: str) -> str:
    """Where the results of one fitted model go; another path or a retrained model has a folder of its own."""
    fitted = f"{model_path.rstrip('/')} {load_model(spark, model_path).uid}"
    return f"{base}/streams/scored_requests/{hashlib.sha256(fitted.encode()).hexdigest()[:20]}"


def score_request_stream(spark: SparkSession, raw_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the scoring-request table as a stream and return the keyed results.

    A ``model_path`` without a model is an error; without a path the baseline is used, trained if need be.
    """
    base = dataset_dir(spark, raw_dir)
    model_path = model_path or baseline_model_path(spark, raw_dir)
    run = results_folder(spark, base, model_path)
    sink, checkpoint = f"{run}/results", f"{run}/checkpoint"
    run_scoring_stream(
        spark,
        table_path(raw_dir, "scoring_requests"),
        model_path,
        sink,
        checkpoint,
    )
    return read_results(spark, sink).select(*RESULT_COLUMNS)
