"""Data-quality and profiling jobs over the raw tables and the feature table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from scoreflow.operators import profiling as Q
from scoreflow.operators import rollup as R
from scoreflow.plans.features import training_feature_table
from scoreflow.session import dataset_dir
from scoreflow.sources import store
from scoreflow.sources.listing import list_source_files
from scoreflow.sources.tables import (
    RAW_TABLES,
    read_stored,
    read_table,
    table_path,
)

LABEL = "TARGET"
KEY = "SK_ID_CURR"
TYPED_RUNS = "typed"

# Natural key of each raw table (None: the table has no natural key).
NATURAL_KEYS: dict[str, tuple[str, ...] | None] = {
    "application_train": ("SK_ID_CURR",),
    "application_test": ("SK_ID_CURR",),
    "sample_submission": ("SK_ID_CURR",),
    "bureau": ("SK_ID_BUREAU",),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"),
    "previous_application": ("SK_ID_PREV",),
    "pos_cash_balance": None,
    "installments_payments": None,
    "credit_card_balance": None,
    "scoring_requests": ("request_id", "record_no"),
}

# Child-to-parent links: (child table, key column, parent name, parent tables).
LINKS: tuple[tuple[str, str, str, tuple[str, ...]], ...] = (
    ("bureau", "SK_ID_CURR", "applications", ("application_train", "application_test")),
    ("previous_application", "SK_ID_CURR", "applications", ("application_train", "application_test")),
    ("pos_cash_balance", "SK_ID_CURR", "applications", ("application_train", "application_test")),
    ("installments_payments", "SK_ID_CURR", "applications", ("application_train", "application_test")),
    ("credit_card_balance", "SK_ID_CURR", "applications", ("application_train", "application_test")),
    ("bureau_balance", "SK_ID_BUREAU", "bureau", ("bureau",)),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application", ("previous_application",)),
    ("installments_payments", "SK_ID_PREV", "previous_application", ("previous_application",)),
    ("credit_card_balance", "SK_ID_PREV", "previous_application", ("previous_application",)),
    ("sample_submission", "SK_ID_CURR", "application_test", ("application_test",)),
)

# History tables counted per applicant, with their output column names.
COVERAGE_TABLES = (
    ("bureau", "bureau_rows"),
    ("previous_application", "previous_rows"),
    ("pos_cash_balance", "pos_cash_rows"),
    ("installments_payments", "installments_rows"),
    ("credit_card_balance", "credit_card_rows"),
)


def _train(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "application_train")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def target_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts and shares of training labels 0 and 1."""
    return Q.target_distribution(_train(spark, raw_dir), LABEL)


def column_missingness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Percent of missing cells per training-application column, emptiest first."""
    return Q.column_missingness(_train(spark, raw_dir)).orderBy(
        F.desc("missing_percent"), F.asc("column")
    )


def column_dtypes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every training-application column with its type name, by column name."""
    return Q.column_dtypes(_train(spark, raw_dir))


def top_missing_columns(spark: SparkSession, raw_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` training-application columns with the most missing values, ranked."""
    return Q.top_missing(Q.column_missingness(_train(spark, raw_dir)), k)


def missingness_train_vs_test(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Percent missing per shared column in training and test applications."""
    train = Q.column_missingness(_train(spark, raw_dir)).withColumnRenamed(
        "missing_percent", "train_missing_percent"
    )
    test = Q.column_missingness(read_table(spark, raw_dir, "application_test")).withColumnRenamed(
        "missing_percent", "test_missing_percent"
    )
    return (
        train.join(test, "column", "inner")
        .where(F.col("column") != LABEL)
        .withColumn("difference", F.col("test_missing_percent") - F.col("train_missing_percent"))
    )


def target_rate_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default rate of training applicants for every value of every text column."""
    return Q.target_rate_by_category(_train(spark, raw_dir), LABEL)


def category_index_map(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stable integer code per category of every training-application text column."""
    return Q.category_index_map(_train(spark, raw_dir))


def single_feature_auc(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact ROC AUC of each numeric application column on its own."""
    return Q.single_feature_auc(_train(spark, raw_dir), LABEL, KEY)


def _present_tables(spark: SparkSession, raw_dir: str) -> list[str]:
    found = [t for t in RAW_TABLES if store.path_exists(spark, table_path(raw_dir, t))]
    if not found:
        raise FileNotFoundError(f"no raw table found below {raw_dir}")
    return found


def table_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row and column counts and the five smallest first-column values per table."""
    return _union(
        [Q.table_summary(t, read_stored(spark, raw_dir, t)) for t in _present_tables(spark, raw_dir)]
    )


def file_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table: rows, columns, missing cells and ratio, and stored size in MiB."""
    frames = []
    for t in _present_tables(spark, raw_dir):
        size_mb = list_source_files(spark, table_path(raw_dir, t)).agg(F.sum("size_mb")).first()[0]
        frames.append(
            Q.table_profile(t, read_stored(spark, raw_dir, t)).withColumn(
                "file_size_mb", F.lit(round(size_mb, 6))
            )
        )
    return _union(frames)


def data_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every raw table and store the quality report with its side tables.

    Stores a JSON report (table profiles, table count, label summary, note)
    and header CSVs of the training columns' missingness and types. Returns
    the table profiles.
    """
    train = _train(spark, raw_dir)
    if LABEL not in train.columns:
        raise ValueError(f"application_train has no {LABEL} column")
    profiles = file_profiles(spark, raw_dir)
    files = [r.asDict() for r in profiles.collect()]
    target = target_distribution(spark, raw_dir).first().asDict()
    report = spark.createDataFrame(
        [
            {
                "raw_data_dir": raw_dir,
                "num_files": len(files),
                "files": files,
                "application_train_target": target,
                "notes": "Profiles cover whole tables; a cell is missing when it is null or NaN.",
            }
        ],
        "raw_data_dir string, num_files int, "
        "files array<struct<file_name:string, rows_profiled:bigint, columns:int, missing_cells:bigint, "
        "missing_ratio:double, file_size_mb:double>>, "
        "application_train_target struct<target_0_count:bigint, target_1_count:bigint, "
        "target_0_ratio:double, target_1_ratio:double>, notes string",
    )
    base = dataset_dir(spark, raw_dir)
    store.write_report_json(report, base, "reports/data_quality")
    store.write_report_csv(column_missingness(spark, raw_dir), base, "reports/column_missingness")
    store.write_report_csv(column_dtypes(spark, raw_dir), base, "reports/column_dtypes")
    return spark.createDataFrame(files, profiles.schema)


def duplicate_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table: exact repeated rows and natural keys carrying differing rows."""
    return _union(
        [
            Q.duplicate_summary(t, read_stored(spark, raw_dir, t), NATURAL_KEYS[t])
            for t in _present_tables(spark, raw_dir)
        ]
    )


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per child-to-parent link: rows with a null key or a key the parent lacks."""
    frames = []
    for child, key, parent_name, parents in LINKS:
        parent_keys = _union([read_table(spark, raw_dir, p).select(key) for p in parents])
        frames.append(
            Q.orphan_summary(child, read_table(spark, raw_dir, child), key, parent_name, parent_keys)
        )
    return _union(frames)


def history_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per applicant: rows held for them by each history table, 0 when none."""
    apps = read_table(spark, raw_dir, "application_train").select(KEY, F.lit(True).alias("in_train"))
    apps = apps.unionByName(
        read_table(spark, raw_dir, "application_test").select(KEY, F.lit(False).alias("in_train"))
    )
    names = ["bureau_rows", "bureau_balance_rows", "previous_rows", "pos_cash_rows", "installments_rows", "credit_card_rows"]

    def aligned(df: DataFrame, own: str) -> DataFrame:
        return df.select(
            KEY, *[(F.col(own) if n == own else F.lit(0)).cast("bigint").alias(n) for n in names]
        )

    parts = []
    for table, out in COVERAGE_TABLES:
        t = read_table(spark, raw_dir, table).where(F.col(KEY).isNotNull())
        parts.append(aligned(t.groupBy(KEY).agg(F.count(F.lit(1)).alias(out)), out))
    loans = (
        read_table(spark, raw_dir, "bureau")
        .where(F.col(KEY).isNotNull() & F.col("SK_ID_BUREAU").isNotNull())
        .select(KEY, "SK_ID_BUREAU")
        .distinct()
    )
    months = read_table(spark, raw_dir, "bureau_balance").groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("_months")
    )
    bb = loans.join(months, "SK_ID_BUREAU", "inner").groupBy(KEY).agg(
        F.sum("_months").alias("bureau_balance_rows")
    )
    parts.append(aligned(bb, "bureau_balance_rows"))
    counts = _union(parts).groupBy(KEY).agg(*[F.sum(n).alias(n) for n in names])
    return apps.join(counts, KEY, "left").select(
        KEY, "in_train", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def ingest_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store a typed copy of every raw table (NaN as null) and report the counts.

    The copies form one folder laid out like the raw one, so every other job
    takes it in the raw folder's place (see ``typed_folder``). An earlier
    folder stays in use until the new one is complete. A table lacking its id
    column fails the job.
    """
    run = store.new_run_path(dataset_dir(spark, raw_dir), TYPED_RUNS)

    def ingest(t: str) -> tuple:
        raw = read_stored(spark, raw_dir, t)
        typed = read_table(spark, raw_dir, t)
        path = table_path(run, t)
        typed.write.parquet(path)
        copy = spark.read.parquet(path)
        doubles = [f.name for f in raw.schema.fields if f.dataType.typeName() in ("double", "float")]
        nan_expr = " + ".join(f"CAST(isnan(`{c}`) AS BIGINT)" for c in doubles) or "CAST(0 AS BIGINT)"
        b = raw.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.coalesce(F.expr(f"sum({nan_expr})"), F.lit(0)).cast("bigint").alias("nan_cells"),
        ).first()
        null_expr = " + ".join(f"CAST((`{f.name}` IS NULL) AS BIGINT)" for f in copy.schema.fields)
        a = copy.agg(
            F.count(F.lit(1)).alias("rows_written"),
            F.coalesce(F.expr(f"sum({null_expr})"), F.lit(0)).cast("bigint").alias("null_cells_after"),
        ).first()
        return (t, b.rows_read, a.rows_written, len(copy.columns), b.nan_cells, a.null_cells_after)

    # Tables are independent: their jobs share the cluster at once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        frames = list(pool.map(inheritable_thread_target(spark)(ingest), _present_tables(spark, raw_dir)))
    counts = spark.createDataFrame(
        frames,
        "table_name string, rows_read bigint, rows_written bigint, columns int, nan_cells bigint, null_cells_after bigint",
    )
    counts.coalesce(1).write.parquet(f"{run}/counts")
    return counts


def typed_folder(spark: SparkSession, raw_dir: str) -> str:
    """Folder of the latest complete typed copies of the tables in ``raw_dir``, stored first if there are none."""
    find = lambda: store.latest_run(spark, dataset_dir(spark, raw_dir), TYPED_RUNS, last_part="counts")
    found = find()
    if found is None:
        ingest_raw_tables(spark, raw_dir)
        found = find()
    return found


def _feature_block(column: str) -> str:
    return R.block_of(column) or "application"


def feature_table_missingness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Percent missing per column of the training feature table, with its block."""
    flat = training_feature_table(spark, raw_dir)
    blocks = spark.createDataFrame(
        [(c, _feature_block(c)) for c in flat.columns], "column string, block string"
    )
    # One row per feature-table column: a bounded table.
    return Q.column_missingness(flat).join(F.broadcast(blocks), "column", "inner").select(
        "column", "block", "missing_percent"
    )


def _role(name: str, dtype) -> str:
    if name == KEY:
        return "key"
    if name == LABEL:
        return "label"
    return "numeric" if Q.is_numeric(dtype) else "categorical"


def feature_type_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns of the training feature table in order, with type and role."""
    flat = training_feature_table(spark, raw_dir)
    rows = [
        (f.name, i + 1, Q.dtype_name(f.dataType), _role(f.name, f.dataType))
        for i, f in enumerate(flat.schema.fields)
    ]
    return spark.createDataFrame(rows, "column_name string, position int, spark_type string, role string")


def feature_block_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per history block: training applicants covered and default rates with and without it."""
    flat = training_feature_table(spark, raw_dir)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for b in R.BLOCKS:
        covered = F.col(b.count_name).isNotNull()
        aggs += [
            F.count_if(covered).alias(f"{b.prefix}__cov"),
            F.avg(F.when(covered, F.col(LABEL))).alias(f"{b.prefix}__in"),
            F.avg(F.when(~covered, F.col(LABEL))).alias(f"{b.prefix}__out"),
        ]
    one = flat.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(b.prefix).alias("block"),
                F.col(f"{b.prefix}__cov").cast("bigint").alias("covered_applicants"),
                F.col(f"{b.prefix}__in").cast("double").alias("covered_target_rate"),
                F.col(f"{b.prefix}__out").cast("double").alias("uncovered_target_rate"),
            )
            for b in R.BLOCKS
        ]
    )
    return one.select("_n", F.inline(rows)).select(
        "block",
        "covered_applicants",
        F.when(F.col("_n") > 0, F.col("covered_applicants") / F.col("_n")).alias("coverage_share"),
        "covered_target_rate",
        "uncovered_target_rate",
    )



def feature_drift_train_vs_test(
    spark: SparkSession, raw_dir: str, bins: int = 10, accuracy: int = 1000
) -> DataFrame:
    """Population stability index of every numeric feature, training against test.

    Bins are approximate ``bins``-quantiles of the training values (one row
    of bounds per feature), plus one bin for missing values. Shares are
    smoothed by 1e-6 so that an empty bin stays finite.
    """
    from scoreflow.plans.features import stored_feature_tables
    from scoreflow.plans.samples import model_features

    train, test = stored_feature_tables(spark, raw_dir)
    cols = model_features(train)

    def long(df: DataFrame, side: str) -> DataFrame:
        clean = df.selectExpr(*[f"nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)) AS `{c}`" for c in cols])
        return clean.unpivot([], cols, "column", "value").withColumn("side", F.lit(side))

    both = long(train, "train").unionByName(long(test, "test"))
    probs = [i / bins for i in range(1, bins)]
    # All columns' bounds in one pass over the table as it is: no row is exploded or sorted for them.
    found = train.agg(
        *[
            F.percentile_approx(F.expr(f"nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE))"), probs, accuracy).alias(str(i))
            for i, c in enumerate(cols)
        ]
    ).first()
    bounds = spark.createDataFrame([(c, found[i]) for i, c in enumerate(cols)], "column string, bounds array<double>")
    # One row of (bins - 1) bounds per feature.
    binned = both.join(F.broadcast(bounds), "column", "left").withColumn(
        "bin",
        F.when(F.col("value").isNull(), F.lit(-1)).otherwise(
            F.size(F.filter("bounds", lambda b: b < F.col("value")))
        ),
    )
    counts = binned.groupBy("column", "bin").agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
    )
    w = Window.partitionBy("column")  # a feature's bins: at most bins + 1 rows
    shares = counts.select(
        "column",
        (F.col("n_train") / F.sum("n_train").over(w) + 1e-6).alias("p"),
        (F.col("n_test") / F.sum("n_test").over(w) + 1e-6).alias("q"),
        F.sum("n_train").over(w).alias("train_rows"),
        F.sum("n_test").over(w).alias("test_rows"),
    )
    return shares.groupBy("column").agg(
        F.first("train_rows").cast("bigint").alias("train_rows"),
        F.first("test_rows").cast("bigint").alias("test_rows"),
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"),
    )
