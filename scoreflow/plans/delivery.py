"""Taking in a delivery of raw tables as CSV files."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from scoreflow.operators.profiling import dtype_name
from scoreflow.session import dataset_dir
from scoreflow.sources import store
from scoreflow.sources.csv_source import read_csv_table, read_csv_text
from scoreflow.sources.csv_types import infer_types, with_types
from scoreflow.sources.listing import list_source_files
from scoreflow.sources.tables import SCHEMAS, table_path

DELIVERIES = "deliveries"
UNDECLARED = "undeclared_deliveries"
# Tables taken in side by side, so that the last tasks of one don't leave the cluster idle.
TABLES_AT_ONCE = 4
INFERRED = "file_name string, column_name string, position int, dtype string, non_missing bigint, non_numeric bigint"


def delivered_tables(spark: SparkSession, folder: str) -> tuple[dict[str, list[str]], DataFrame]:
    """The paths of each table's CSV files, and the file list.

    A table comes as one file (``bureau.csv``) or as several with a number
    each (``bureau-0001.csv``). A folder without CSV files is an error.
    """
    files = list_source_files(spark, folder, "*.csv")
    tables: dict[str, list[str]] = {}
    for r in files.collect():
        table = re.sub(r"(-[0-9]+)?[.]csv$", "", r.file_name)
        tables.setdefault(table, []).append(f"{folder.rstrip('/')}/{r.file_name}")
    return tables, files


def store_delivery(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Type and store every CSV file of ``folder``; the folder of stored tables and the file list.

    The stored folder has the layout of the raw tables: any job accepts it in
    their place. A folder without CSV files, or with a file named after no
    known table, is an error. Bytes that are no UTF-8 are replaced.
    """
    tables, files = delivered_tables(spark, folder)
    unknown = sorted(set(tables) - set(SCHEMAS))
    if unknown:
        raise ValueError(f"no raw table is named {unknown}")
    run = store.new_run_path(dataset_dir(spark, folder), DELIVERIES)

    def take_in(name: str) -> None:
        read_csv_table(spark, tables[name], SCHEMAS[name]).write.parquet(table_path(run, name))

    with ThreadPoolExecutor(max_workers=TABLES_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(take_in), tables))
    spark.range(1).write.parquet(f"{run}/complete")
    return run, files


def store_undeclared(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Store the CSV files of ``folder`` with inferred types; the folder of stored tables and their columns.

    Any table name and any columns will do. Per file and column: its place,
    type, fields that are not missing, and those that are no number.
    """
    tables, _ = delivered_tables(spark, folder)
    run = store.new_run_path(dataset_dir(spark, folder), UNDECLARED)

    def take_in(name: str) -> list[tuple]:
        text = read_csv_text(spark, tables[name])
        found = infer_types(text)
        with_types(text, {c: dtype for c, dtype, _, _ in found}).write.parquet(table_path(run, name))
        return [(f"{name}.csv", c, i, *rest) for i, (c, *rest) in enumerate(found, 1)]

    with ThreadPoolExecutor(max_workers=TABLES_AT_ONCE) as pool:
        columns = [c for found in pool.map(inheritable_thread_target(spark)(take_in), tables) for c in found]
    spark.range(1).write.parquet(f"{run}/complete")
    return run, spark.createDataFrame(columns, INFERRED)


def profile_columns(name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: type, rows, missing cells, and range and mean or number of categories."""
    fields = df.schema.fields
    numbers = [f for f in fields if not isinstance(f.dataType, T.StringType)]
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]

    def figures(f: T.StructField):
        value = F.col(f.name).cast("double") if f in numbers else F.lit(None).cast("double")
        return F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(dtype_name(f.dataType)).alias("dtype"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(f.name).isNull()).alias("missing_cells"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.avg(value).alias("mean"),
        )

    profile = df.agg(F.array(*[figures(f) for f in fields]).alias("columns")).select(F.inline("columns"))
    # Repeats go before the shuffle, column by column, however many rows a category has.
    held = df.select(*texts).unpivot([], texts, "column_name", "value") if texts else df.sparkSession.createDataFrame([], "column_name string, value string")
    kinds = held.where("value IS NOT NULL").distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("kinds"))
    return profile.join(kinds, "column_name", "left").select(
        F.lit(name).alias("file_name"),
        "column_name",
        "dtype",
        "rows",
        "missing_cells",
        "minimum",
        "maximum",
        "mean",
        F.when(F.col("dtype") == "string", F.coalesce("kinds", F.lit(0))).cast("bigint").alias("categories"),
    )


def import_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivery in ``folder`` as typed tables and profile every column of every file."""
    run, _ = store_delivery(spark, folder)
    tables, _ = delivered_tables(spark, folder)
    profiles = [profile_columns(f"{name}.csv", spark.read.parquet(table_path(run, name))) for name in tables]
    return reduce(DataFrame.unionByName, profiles)


def infer_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store a delivery whose types nobody declared, and return the types found per file and column."""
    return store_undeclared(spark, folder)[1]
