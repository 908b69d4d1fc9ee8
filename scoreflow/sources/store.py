"""Stored tables that are replaced only by complete writes.

A stored table lives in a folder of runs: ``<base>/<name>/run-<stamp>``.
Each write goes to a new run folder, and Spark's job commit drops a
``_SUCCESS`` marker there only once every task has committed. Readers take
the newest run that carries the marker, so an interrupted write is never
read, the previous copy stays readable until a newer one is complete, and a
restarted job simply writes again. Old runs are left for the operator to
prune; nothing here deletes data.

File-system access goes through Hadoop's ``FileSystem`` so that the same
code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return path_exists(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)


def list_children(spark: SparkSession, path: str) -> list[tuple[str, int, bool]]:
    """(name, length, is_dir) of the entries directly below ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [
        (st.getPath().getName(), int(st.getLen()), bool(st.isDirectory()))
        for st in fs.listStatus(hpath)
    ]


def new_run_path(base: str, name: str) -> str:
    now = time.time_ns()
    stamp = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}.{now % 10**9:09d}"
    return f"{base.rstrip('/')}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, base: str, name: str, last_part: str | None = None) -> str | None:
    """Newest completely written run of ``name``, or None.

    A run made of several parts is complete when ``last_part`` (the part
    written last) carries the success marker.
    """
    root = f"{base.rstrip('/')}/{name}"
    runs = sorted(
        (n for n, _, is_dir in list_children(spark, root) if is_dir and n.startswith("run-")),
        reverse=True,
    )
    for run in runs:
        target = f"{root}/{run}" if last_part is None else f"{root}/{run}/{last_part}"
        if is_complete(spark, target):
            return f"{root}/{run}"
    return None


def write_parquet(df: DataFrame, base: str, name: str) -> str:
    """Write ``df`` as a new run of table ``name``; returns the run path."""
    path = new_run_path(base, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_parquet(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = latest_run(spark, base, name)
    return spark.read.parquet(path) if path else None


def write_report_json(df: DataFrame, base: str, name: str) -> str:
    """Write a small report as one JSON-lines file in a new run folder.

    Null fields are written out so that every record carries the full schema.
    """
    path = new_run_path(base, name)
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def write_csv(df: DataFrame, base: str, name: str) -> str:
    """Write a table of any size as header CSV files, one per task, in a new run folder."""
    path = new_run_path(base, name)
    df.write.mode("errorifexists").option("header", "true").option("escape", '"').csv(path)
    return path


def write_report_csv(df: DataFrame, base: str, name: str) -> str:
    """Write a small table as one header CSV file in a new run folder."""
    path = new_run_path(base, name)
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .csv(path)
    )
    return path
