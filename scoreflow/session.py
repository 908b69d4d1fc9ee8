"""Spark session and working-directory helpers.

Every job that stores something (typed raw copies, feature tables, models,
reports, stream checkpoints) writes below one working root. The root is the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
running session. Only a local-mode session without that setting gets a
fresh temporary folder, so that a laptop run works without configuration.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
# Version of the stored layout; stored runs of another layout are never reused.
STORE_LAYOUT = "layout-2"


def build_session(app_name: str = "scoreflow", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets one temporary folder per
    application, which also becomes the RDD checkpoint folder. A cluster
    session without the setting is an error: a machine-local folder would
    not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) visible to every executor"
            )
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="scoreflow-")
        root = _LOCAL_ROOTS[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def dataset_dir(spark: SparkSession, raw_dir: str) -> str:
    """Working folder for everything derived from the raw tables in ``raw_dir``."""
    raw = raw_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(raw)) or "data"
    tag = hashlib.sha1(raw.encode("utf-8")).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/scoreflow/{STORE_LAYOUT}/{name}-{tag}"
