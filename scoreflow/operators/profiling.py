"""Table profiles: missing values, types, label balance, categories, duplicates.

Every profile is one or two aggregations over the table. Wide per-column
results are computed as one single-row aggregate and then unpivoted, so a
table is scanned once however many columns it has; per-category results
unpivot the text columns first and let partial aggregation collapse them
map-side, so a category holding a third of the rows costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreflow.functions.ranking import exact_auc

MISSING_CATEGORY = "__MISSING__"


def _q(name: str) -> str:
    return f"`{name}`"


def _missing_sql(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({_q(name)} IS NULL OR isnan({_q(name)}))"
    return f"({_q(name)} IS NULL)"


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and the number of missing (null or NaN) cells per column."""
    exprs = ["count(1) AS `_rows`"] + [
        f"count_if({_missing_sql(f.name, f.dataType)}) AS {_q(f.name)}" for f in df.schema.fields
    ]
    return df.agg(*[F.expr(e) for e in exprs])


def column_missingness(df: DataFrame) -> DataFrame:
    """(column, missing_percent): 100 x missing cells / rows, 0 for an empty table."""
    counts = missing_counts(df)
    cols = [c for c in counts.columns if c != "_rows"]
    long = counts.unpivot("_rows", cols, "column", "missing")
    return long.select(
        "column",
        F.when(F.col("_rows") > 0, 100.0 * F.col("missing") / F.col("_rows"))
        .otherwise(F.lit(0.0))
        .alias("missing_percent"),
    )


def top_missing(missingness: DataFrame, k: int) -> DataFrame:
    """The ``k`` emptiest columns, ranked 1..k; ties by column name.

    The input has one row per column, so the ordering window is small.
    """
    w = Window.orderBy(F.desc("missing_percent"), F.asc("column"))
    return (
        missingness.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "column", "missing_percent")
    )


def dtype_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def column_dtypes(df: DataFrame) -> DataFrame:
    """(column, dtype) from the schema, ordered by column name."""
    spark = df.sparkSession
    rows = sorted((f.name, dtype_name(f.dataType)) for f in df.schema.fields)
    return spark.createDataFrame(rows, "column string, dtype string")


def target_distribution(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Counts and shares of labels 0 and 1 over all rows (other labels stay in the total)."""
    if label not in df.columns:
        raise ValueError(f"the table has no {label} column")
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 0).alias("target_0_count"),
        F.count_if(F.col(label) == 1).alias("target_1_count"),
    )

    def ratio(c: str):
        return F.when(F.col("_n") > 0, F.col(c) / F.col("_n")).otherwise(F.lit(0.0))

    return agg.select(
        F.col("target_0_count").cast("bigint"),
        F.col("target_1_count").cast("bigint"),
        ratio("target_0_count").alias("target_0_ratio"),
        ratio("target_1_count").alias("target_1_ratio"),
    )


def categories_long(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, text column): ``column_name``, ``category`` (nulls as a category)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias("category"),
            )
            for c in columns
        ]
    )
    return df.select(*keep, F.inline(pairs))


def target_rate_by_category(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows, positives and default rate for every value of every text column."""
    long = categories_long(df, string_columns(df), keep=(label,))
    return (
        long.groupBy("column_name", "category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
        )
        .withColumn("target_rate", F.col("positives") / F.col("rows"))
    )


def category_index_map(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A 0-based code per category of each text column, in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    The window is partitioned by column and holds one row per category.
    """
    cols = string_columns(df) if columns is None else columns
    counts = categories_long(df, cols).groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("column_name").orderBy("category")
    return counts.select(
        "column_name",
        "category",
        (F.row_number().over(w) - 1).cast("int").alias("category_index"),
        "rows",
    )


def numeric_long(df: DataFrame, columns: list[str], keep: tuple[str, ...]) -> DataFrame:
    """One row per (row, numeric column) with a non-missing value, as double."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"),
            )
            for c in columns
        ]
    )
    return df.select(*keep, F.inline(pairs)).where(F.col("value").isNotNull())


def single_feature_auc(df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR") -> DataFrame:
    """Exact ROC AUC of each numeric column alone, missing values left out."""
    cols = numeric_columns(df, exclude=(key, label))
    long = numeric_long(df, cols, keep=(label,))
    return exact_auc(long, ["column"], "value", label)


def table_summary(name: str, df: DataFrame, first_values: int = 5) -> DataFrame:
    """Row count, column count and the smallest first-column values of one table.

    The preview is a top-k (``orderBy().limit()`` runs as a per-partition
    top-k and a merge); the two one-row results are combined by a union and
    a grouped pick rather than a join.
    """
    first = df.columns[0]
    counts = df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(None).cast("array<bigint>").alias("preview_first_values"),
    )
    preview = (
        df.where(F.col(first).isNotNull())
        .select(F.col(first).cast("bigint").alias("v"))
        .orderBy("v")
        .limit(first_values)
        .agg(F.sort_array(F.collect_list("v")).alias("preview_first_values"))
        .select(
            F.lit(name).alias("table_name"),
            F.lit(None).cast("bigint").alias("row_count"),
            "preview_first_values",
        )
    )
    return (
        counts.unionByName(preview)
        .groupBy("table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.first("preview_first_values", ignorenulls=True).alias("preview_first_values"),
        )
        .select(
            "table_name",
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            "preview_first_values",
        )
    )


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns and missing cells of one whole table."""
    n_cols = len(df.columns)
    if n_cols:
        missing = " + ".join(
            f"CAST({_missing_sql(f.name, f.dataType)} AS BIGINT)" for f in df.schema.fields
        )
    else:
        missing = "CAST(0 AS BIGINT)"
    agg = df.agg(
        F.count(F.lit(1)).alias("rows_profiled"),
        F.coalesce(F.expr(f"sum({missing})"), F.lit(0)).cast("bigint").alias("missing_cells"),
    )
    cells = F.col("rows_profiled") * F.lit(n_cols)
    return agg.select(
        F.lit(name).alias("file_name"),
        "rows_profiled",
        F.lit(n_cols).cast("int").alias("columns"),
        "missing_cells",
        F.when(cells > 0, F.col("missing_cells") / cells).otherwise(F.lit(0.0)).alias("missing_ratio"),
    )


def duplicate_summary(name: str, df: DataFrame, natural_key: tuple[str, ...] | None) -> DataFrame:
    """Rows, distinct rows, repeated rows and natural-key values with differing rows.

    Grouping on all columns treats null as equal to null and NaN as equal
    to NaN. The distinct rows are counted per natural key, and all figures
    come from those counts, so full rows are shuffled once.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = natural_key or ()
    per_key = distinct.groupBy(*keys).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    whole_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))
    out = per_key.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_variants").alias("distinct_rows"),
        F.count_if(whole_key & (F.col("_variants") > 1)).alias("conflicting_keys"),
    )
    return out.select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("repeated_rows"),
        (F.coalesce("conflicting_keys", F.lit(0)) if natural_key else F.lit(None)).cast("bigint").alias("conflicting_keys"),
    )


def orphan_summary(
    child_name: str,
    child: DataFrame,
    key: str,
    parent_name: str,
    parent_keys: DataFrame,
) -> DataFrame:
    """Child rows whose ``key`` is null or absent from ``parent_keys`` (one column ``key``).

    The child is first reduced to one row per key value, so a key holding a
    large share of the rows is counted map-side before the join.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    parents = parents.withColumn("_found", F.lit(True))
    joined = per_key.join(parents, key, "left")
    orphan = F.col(key).isNotNull() & F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    ).select(
        F.lit(child_name).alias("child_table"),
        F.lit(key).alias("key_column"),
        F.lit(parent_name).alias("parent_table"),
        "child_rows",
        "null_key_rows",
        "orphan_rows",
        "orphan_keys",
    )
