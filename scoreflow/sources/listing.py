"""Listing the raw files below a folder, with their sizes.

Uses Spark's ``binaryFile`` source selecting only ``path`` and ``length``:
the file contents are never read, and the listing runs on the cluster's
file system like any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_source_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """(file_name, size_mb) of the files in ``folder`` matching ``pattern``; none is an error."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), (F.col("length") / (1024.0 * 1024.0)).alias("size_mb"))
    )
    if files.isEmpty():
        raise FileNotFoundError(f"no file matching {pattern} below {folder}")
    return files.orderBy("file_name")
