"""Exact ranks and running sums without a window over a whole group.

A window partitioned only by a class label or a column name puts every row
of that group into one task. These helpers split each group into ordered
buckets first: per-bucket totals (a table of groups x buckets rows, a
bound fixed by the parameters, not by the data) give each bucket its
offset, and the exact running value inside a bucket comes from a window
partitioned by (group, bucket). Buckets are either a monotone function of
the ordering key given by the caller (a hash prefix) or approximate
quantile bounds of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _offsets(df: DataFrame, groups: list[str], bucket: str, value: str) -> DataFrame:
    """Sum of ``value`` over all lower buckets of the same group."""
    totals = df.groupBy(*groups, bucket).agg(F.sum(value).alias("_bucket_total"))
    w = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    # groups x buckets rows, bounded by the bucket count: safe to broadcast.
    return F.broadcast(
        totals.select(
            *[F.col(c).alias(f"_of_{c}") for c in [*groups, bucket]], F.coalesce(F.sum("_bucket_total").over(w), F.lit(0)).alias("_offset")
        )
    )


def running_sum_below(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    value: str,
    bucket: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: sum of ``value`` over rows ordered before this one in its group.

    ``bucket`` must be non-decreasing in ``order`` within a group. With
    ``inclusive`` the row's own value is included (a running total).
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    offsets = _offsets(with_bucket, groups, b, value)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*groups, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = F.coalesce(F.sum(value).over(w), F.lit(0))
    return (
        with_bucket.join(offsets, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*groups, b]], "left")
        .withColumn(out, local + F.col("_offset"))
        .drop(b, "_offset", *[f"_of_{c}" for c in [*groups, b]])
    )


def quantile_bucket(
    df: DataFrame, groups: list[str], key: str, buckets: int = 256, accuracy: int = 10000
) -> DataFrame:
    """Add ``_qbucket``: index of the approximate ``buckets``-quantile interval of ``key``.

    Ties always share a bucket, and the index never decreases with ``key``.
    """
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = df.groupBy(*groups).agg(F.percentile_approx(key, probs, accuracy).alias("_bounds"))
    # One row per group holding (buckets - 1) bounds: safe to broadcast.
    if not groups:
        raise ValueError("quantile_bucket needs at least one group column")
    joined = df.join(F.broadcast(bounds), groups, "left")
    return joined.withColumn(
        "_qbucket", F.size(F.filter("_bounds", lambda x: x < F.col(key)))
    ).drop("_bounds")


def exact_auc(
    scored: DataFrame,
    groups: list[str],
    score: str,
    label: str,
    buckets: int = 256,
) -> DataFrame:
    """Exact ROC AUC of ``score`` for ``label`` = 1 against ``label`` = 0, per group.

    AUC = sum over distinct scores of positives x (negatives below + half the
    negatives tied) / (P x N). Rows with a null score are ignored; the result
    is null when a group lacks either class. Returns the groups with
    ``rows_used``, ``positives`` and ``auc``.
    """
    if not groups:
        whole = scored.withColumn("_all", F.lit(0))
        return exact_auc(whole, ["_all"], score, label, buckets).drop("_all")
    per_score = (
        scored.where(F.col(score).isNotNull())
        .groupBy(*groups, score)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
            F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_neg"),
        )
    )
    bucketed = quantile_bucket(per_score, groups, score, buckets)
    below = running_sum_below(bucketed, groups, [score], "_neg", F.col("_qbucket"), "_neg_below")
    sums = below.groupBy(*groups).agg(
        F.sum("_rows").cast("bigint").alias("rows_used"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("_negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_wins"),
    )
    both = (F.col("positives") > 0) & (F.col("_negatives") > 0)
    return sums.select(
        *groups,
        "rows_used",
        "positives",
        F.when(both, F.col("_wins") / (F.col("positives") * F.col("_negatives"))).alias("auc"),
    )
