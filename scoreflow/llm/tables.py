"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scoreflow.session import checkpoint_root


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path nobody has used yet, below the folder that all executors share."""
    return f"{checkpoint_root(spark)}/llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Work that several later steps need is done once, and a lost executor
    costs a re-read instead of a re-computation.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` spread over all shuffle partitions by ``keys``.

    For few small rows that stand for much work: without a fixed number of
    partitions Spark would put them into one task because of their size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
