"""Text columns as default-rate codes that never see a row's own label.

Training applicants stand in one random order, and each takes the default
rate of the earlier ones with its category (ordered target statistics).
Everything is a running sum: rows are split by the leading digits of their
ordering hash, so no window holds a whole column or category, however common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.functions.ranking import running_sum_below
from scoreflow.operators.profiling import MISSING_CATEGORY, string_columns
from scoreflow.operators.sampling import BUCKET_HEX_DIGITS, hash_order
from scoreflow.plans.samples import KEY, LABEL, SEED
from scoreflow.sources.tables import read_table

CATEGORY = ["column_name", "category"]


def _categories(df: DataFrame, keep: list[str], texts: list[str]) -> DataFrame:
    """One row per row and text column of ``df``, a missing value as its own category."""
    filled = [F.coalesce(c, F.lit(MISSING_CATEGORY)).alias(c) for c in texts]
    return df.select(*keep, *filled).unpivot(keep, texts, *CATEGORY)


def ordered_codes(train: DataFrame, others: DataFrame, seed: int = SEED, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Per row of both tables: its key, its position in the random order, and a code per text column of ``train``.

    A code is (defaults + 0.5) / (rows + 1) over the training rows at earlier
    positions with the same category; rows of ``others`` have no position and
    count all training rows. The order depends on ``seed`` and the keys alone.
    Rows that repeat a key stand next to each other, in the order of their texts.
    """
    texts = string_columns(train, exclude=(key, label))
    order = ["_hash", key, "_texts"]
    hashed = train.select(
        key,
        (F.col(label) == 1).cast("int").alias("_default"),
        hash_order(key, seed, "codes").alias("_hash"),
        F.xxhash64(*texts).alias("_texts"),
        F.lit(1).alias("_one"),
        *texts,
    )
    part = F.substring("_hash", 1, BUCKET_HEX_DIGITS)
    placed = running_sum_below(hashed, [], order, "_one", part, "position", inclusive=True).withColumn("_part", part)
    rows = _categories(placed, [key, "position", "_part", "_default"], texts)

    parts = rows.groupBy(*CATEGORY, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_default").alias("_defaults"))
    lower_parts = Window.partitionBy(*CATEGORY).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        *CATEGORY, "_part", *[F.coalesce(F.sum(c).over(lower_parts), F.lit(0)).alias(c) for c in ("_rows", "_defaults")]
    )
    earlier = Window.partitionBy(*CATEGORY, "_part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    known = rows.join(before, [*CATEGORY, "_part"]).select(
        key,
        "position",
        *CATEGORY,
        (F.col("_rows") + F.count(F.lit(1)).over(earlier)).alias("_rows"),
        (F.col("_defaults") + F.coalesce(F.sum("_default").over(earlier), F.lit(0))).alias("_defaults"),
    )

    totals = parts.groupBy(*CATEGORY).agg(F.sum("_rows").alias("_rows"), F.sum("_defaults").alias("_defaults"))
    # Rows of ``others`` have a number of their own in place of the position, so that repeated keys stay apart.
    numbered = others.withColumn("position", -1 - F.monotonically_increasing_id())
    unplaced = _categories(numbered, [key, "position"], texts).join(totals, CATEGORY, "left")

    code = (F.coalesce("_defaults", F.lit(0)) + 0.5) / (F.coalesce("_rows", F.lit(0)) + 1)
    entry = F.struct("column_name", code.alias("code"))
    return (
        known.unionByName(unplaced)
        .groupBy(key, "position")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("codes"))
        .select(key, F.when(F.col("position") > 0, F.col("position")).alias("position"), "codes")
    )


def ordered_category_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default-rate codes of the text columns of all training and test applications."""
    return ordered_codes(read_table(spark, raw_dir, "application_train"), read_table(spark, raw_dir, "application_test"))
