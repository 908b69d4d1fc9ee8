"""Exact percentiles of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.ranking import quantile_bucket, running_sum_below


def exact_percentiles(df: DataFrame, group: str, value: str, percentiles: list[int]) -> DataFrame:
    """(group, percentile, n, value): interpolated percentiles of the non-null values of every group.

    With the n values of a group sorted and numbered from 0, a percentile p is
    the value at p (n - 1) / 100, interpolated between both neighbours. Ranks
    come from per-bucket offsets, so no task sorts a whole group. Groups
    without a value have no rows.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = running_sum_below(
        quantile_bucket(counted, [group], value), [group], [value], "_copies", F.col("_qbucket"), "_below"
    )
    sizes = counted.groupBy(group).agg(F.sum("_copies").alias("n"))  # one row per group
    at = F.col("percentile") * (F.col("n") - 1)
    low, high = F.floor(at / 100), F.ceil(at / 100)

    def holds(place):
        return (F.col("_below") <= place) & (place < F.col("_below") + F.col("_copies"))

    ends = (
        ranked.join(F.broadcast(sizes), group)
        .withColumn("percentile", F.explode(F.array(*[F.lit(p) for p in percentiles])))
        .where(holds(low) | holds(high))
        .groupBy(group, "percentile", "n")
        .agg(F.max(F.when(holds(low), F.col(value))).alias("_low"), F.max(F.when(holds(high), F.col(value))).alias("_high"))
    )
    part = (at % 100) / 100
    return ends.select(group, "percentile", "n", (F.col("_low") + (F.col("_high") - F.col("_low")) * part).alias(value))
