"""Exact, reproducible stratified samples, holdouts and folds.

Rows are ordered inside each class by ``md5(salt:seed:key)`` and then by
key, so the draw depends only on the seed and the keys, never on
partitioning or row order. Class quotas use the largest-remainder rule.
Ranks within a class come from ``running_sum_below`` over hash-prefix
buckets: the hash is uniform, so the buckets are balanced, and no window
ever holds a whole class.

Nested draws use different salts, so a cross-validation sample drawn from
a training sample is independent of how that sample was drawn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scoreflow.functions.ranking import running_sum_below

# Hex digits of the hash that form a rank bucket (16^3 = 4096 buckets per class).
BUCKET_HEX_DIGITS = 3


def hash_order(key: str, seed: int, salt: str) -> Column:
    """Seeded uniform ordering key: hex md5 of ``salt:seed:key``."""
    return F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), F.col(key).cast("string")))


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per label value (a handful of classes, collected to the driver)."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _label_order(v):
    return (v is None, v)


def quotas(counts: dict, n: int) -> dict:
    """Largest-remainder allocation of ``n`` rows across classes.

    Each class gets floor(n x count / total); the rows still short go one
    each to the largest fractional remainders, ties to the larger class,
    then the lower label. With at most ``n`` rows every class keeps all.
    """
    total = sum(counts.values())
    if total <= n:
        return dict(counts)
    base = {c: (n * k) // total for c, k in counts.items()}
    short = n - sum(base.values())
    order = sorted(counts, key=lambda c: (-((n * counts[c]) % total), -counts[c], _label_order(c)))
    for c in order[:short]:
        base[c] += 1
    return base


def _label_match(label: str, value) -> Column:
    return F.col(label).eqNullSafe(F.lit(value))


def rank_in_class(df: DataFrame, key: str, label: str, seed: int, salt: str) -> DataFrame:
    """Add ``_rank``: 1-based position of the row within its class in seeded order."""
    hashed = df.withColumn("_h", hash_order(key, seed, salt)).withColumn("_one", F.lit(1))
    ranked = running_sum_below(
        hashed,
        [label],
        ["_h", key],
        "_one",
        F.substring("_h", 1, BUCKET_HEX_DIGITS),
        "_rank",
        inclusive=True,
    )
    return ranked.drop("_h", "_one")


def _lookup(label: str, table: dict, default) -> Column:
    expr = F.lit(default)
    for value, out in table.items():
        expr = F.when(_label_match(label, value), F.lit(out)).otherwise(expr)
    return expr


def stratified_sample(
    df: DataFrame,
    n: int | None,
    seed: int = 42,
    key: str = "SK_ID_CURR",
    label: str = "TARGET",
    salt: str = "sample",
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` in class proportion.

    ``n=None`` keeps every row. The result keeps all columns of ``df``.
    """
    if n is None:
        return df
    counts = class_counts(df, label)
    if sum(counts.values()) <= n:
        return df
    hashed, kept, split = hash_order(key, seed, salt), F.lit(False), []
    for r in _last_hashes(df, quotas(counts, n), key, label, seed, salt):
        in_class = _label_match(label, r[label])
        if r["_fit"] == r["_copies"]:
            kept = kept | (in_class & (hashed <= r["_hash"]))
        else:  # the quota ends among rows that repeat one key
            kept = kept | (in_class & (hashed < r["_hash"]))
            split.append(df.where(in_class & (hashed == r["_hash"])).limit(r["_fit"]))
    return reduce(DataFrame.unionByName, split, df.where(kept))


def _last_hashes(df: DataFrame, quota: dict, key: str, label: str, seed: int, salt: str) -> list[Row]:
    """Per class the hash at which its quota ends, with the rows of that hash and how many of them still fit.

    Only keys and labels are ranked, so the other columns are never shuffled
    to draw a sample; one row per class reaches the driver.
    """
    copies = df.groupBy(label, hash_order(key, seed, salt).alias("_hash")).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = running_sum_below(
        copies, [label], ["_hash"], "_copies", F.substring("_hash", 1, BUCKET_HEX_DIGITS), "_before"
    )
    fit = _lookup(label, quota, 0) - F.col("_before")
    return ranked.withColumn("_fit", fit).where((F.col("_fit") > 0) & (F.col("_fit") <= F.col("_copies"))).collect()


def mark_holdout(
    df: DataFrame,
    m: int | None,
    seed: int = 42,
    key: str = "SK_ID_CURR",
    label: str = "TARGET",
    salt: str = "holdout",
    out: str = "explain",
) -> DataFrame:
    """Add boolean ``out``: true for ``min(m, rows)`` class-proportional rows, for all if ``m`` is None."""
    if m is None:
        return df.withColumn(out, F.lit(True))
    q = quotas(class_counts(df, label), m)
    ranked = rank_in_class(df, key, label, seed, salt)
    return ranked.withColumn(out, F.col("_rank") <= _lookup(label, q, 0)).drop("_rank")


def assign_folds(
    df: DataFrame,
    k: int = 3,
    seed: int = 42,
    key: str = "SK_ID_CURR",
    label: str = "TARGET",
    salt: str = "fold",
) -> DataFrame:
    """Add ``fold`` in 0..k-1, dealt round-robin through the classes in seeded order.

    Class c starts where the previous classes stopped, so fold sizes differ
    by at most one within every class and overall.
    """
    counts = class_counts(df, label)
    offsets, running = {}, 0
    for c in sorted(counts, key=_label_order):
        offsets[c] = running % k
        running += counts[c]
    ranked = rank_in_class(df, key, label, seed, salt)
    fold = (_lookup(label, offsets, 0) + F.col("_rank") - 1) % k
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank")
