"""Resample documents towards a target distribution by importance weights.

Word n-grams are hashed into buckets, counted over the corpus and over the
target texts. A document's weight sums the log-ratios of its features, read
from an array with one gain per bucket. Gumbel noise on the weights makes the
highest scores a draw without replacement in proportion to the weights.

The cutoff is found without sorting all scores: a quantile sketch proposes a
bracket, exact counts outside confirm it or widen it, and only the bracket is
put in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from scoreflow.llm.decontamination import normal_words
from scoreflow.llm.tables import read, stored

_MEMO = 1 << 18


def _feature_buckets(words: list[bytes], longest: int, buckets: int, known: dict[bytes, int]) -> list[int]:
    """Bucket of every run of 1 to ``longest`` consecutive words."""
    runs = words
    for n in range(2, longest + 1):
        runs = runs + [b" ".join(words[k : k + n]) for k in range(len(words) - n + 1)]
    if len(known) > _MEMO:
        known.clear()
    for run in set(runs).difference(known):
        known[run] = crc32(run) % buckets
    return [known[run] for run in runs]


def hashed_features(texts: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``texts`` with ``n_words`` and ``features``, the bucket of every feature; a null text has none.

    All columns but the text are kept.
    """
    kept = [f for f in texts.schema if f.name != text_col]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for b in batches:
            counts, features = [], []
            for text in b[text_col]:
                words = normal_words(text.as_py())
                counts.append(len(words))
                features.append(np.array(_feature_buckets(words, longest, buckets, known), dtype=np.int32))
            columns = {f.name: b[f.name] for f in kept}
            yield pa.RecordBatch.from_pydict({**columns, "n_words": pa.array(counts, pa.int64()), "features": pa.array(features, pa.list_(pa.int32()))})

    schema = texts.drop(text_col).schema.add("n_words", LongType()).add("features", ArrayType(IntegerType()))
    return texts.mapInArrow(of, schema)


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; the result has one number per bucket."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for b in batches:
            total += np.bincount(b["features"].flatten().to_numpy(), minlength=buckets)
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], names=["bucket", "n"])

    found = featured.select("features").mapInArrow(of, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the log-ratio of its smoothed shares in target and corpus, rounded down."""
    s, t, buckets = corpus.astype(np.float64), target.astype(np.float64), len(corpus)
    ratio = ((t + 1) * (s.sum() + buckets)) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(featured: DataFrame, gain: np.ndarray) -> DataFrame:
    """``featured`` with ``n_features`` and ``weight``, the sum of its features' gains, in place of ``features``."""
    kept = [c for c in featured.columns if c != "features"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            behind = b["features"].value_lengths().to_numpy().cumsum()
            total = np.concatenate(([0], np.cumsum(gain[b["features"].flatten().to_numpy()])))
            sizes, sums = np.diff(behind, prepend=0), np.diff(total[behind], prepend=0)
            columns = {c: b[c] for c in kept} | {"n_features": pa.array(sizes, pa.int64()), "weight": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return featured.mapInArrow(of, featured.drop("features").schema.add("n_features", LongType()).add("weight", LongType()))


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id; rows without an id share one value."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0))).cast("bigint")


def _in_order(df: DataFrame, key: Column, purpose: str) -> DataFrame:
    """``df`` stored in the order of ``key``, with ``rank`` from 1.

    Spark numbers rows by partition and place; the rows of all lower
    partitions, one number for each, complete the rank.
    """
    ordered = stored(df.orderBy(key).withColumn("_place", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("_place", 33)
    below, total = {}, 0
    for r in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        below[r["part"]], total = total, total + r["count"]
    if not below:
        return ordered.withColumn("rank", F.lit(None).cast("bigint")).drop("_place")
    offset = F.element_at(F.create_map(*[F.lit(x).cast("bigint") for pair in below.items() for x in pair]), part)
    return ordered.withColumn("rank", offset + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_place")


def cutoff(scored: DataFrame, score: str, key: Column, wanted: int, spread: float = 0.001) -> DataFrame:
    """One row with ``key`` of the row that stands at place ``wanted`` when ``scored`` is in the order of ``key``.

    ``key`` must put higher scores first and be unique. The bracket holds
    ``spread`` of the rows on both sides of the place that the sketch gives; as
    long as exact counts show the place outside, it becomes four times as wide.
    """
    total = scored.count()
    if not 1 <= wanted <= total:
        raise ValueError(f"place {wanted} of {total} rows")
    while True:
        at = 1 - wanted / total
        low, high = scored.approxQuantile(score, [max(0.0, at - spread), min(1.0, at + spread)], spread / 2)
        low, high = (low if at > spread else float("-inf")), (high if at + spread < 1 else float("inf"))
        inside = F.col(score).between(low, high)
        above, within = scored.agg(F.count_if(F.col(score) > high), F.count_if(inside)).first()
        if above < wanted <= above + within:
            return _in_order(scored.where(inside).select(key.alias("key")), F.col("key"), "bracket").where(F.col("rank") == wanted - above).select("key")
        spread *= 4


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    longest: int = 1,
    buckets: int = 10000,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``docs``.

    ``rank`` numbers the drawn rows from the highest score down and is null
    for the others; ``percent`` of the rows with ``least_words`` are drawn.
    Ties go to the smaller id, rows without an id last, and copies of a row in
    any order. Texts are whole, null ones empty. An empty target makes all
    features of equal frequency equal; no rows give no rows.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    featured = stored(hashed_features(rows, "text", longest, buckets), "features")
    wanted = hashed_features(target.select(F.col(target_col).alias("text")), "text", longest, buckets)
    gain = gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets))
    scored = weighted(featured, gain).withColumn("score", F.col("weight") + _noise("id", seed))
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    fit = scored.where(F.col("n_words") >= least_words)
    draws = percent * fit.count() // 100
    rest = lambda df: df.select("id", "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank"))
    if not draws:
        return rest(scored)
    key = F.struct((-F.col("score")).alias("down"), F.col("id").isNull().alias("without"), F.coalesce("id", F.lit(0)).alias("id"), "_row")
    last = cutoff(fit, "score", key, draws).first()["key"]
    reached = key <= F.struct(*[F.lit(last[f]).cast(t).alias(f) for f, t in (("down", "bigint"), ("without", "boolean"), ("id", "bigint"), ("_row", "bigint"))])
    drawn = (F.col("n_words") >= least_words) & reached
    ranked = _in_order(scored.where(drawn), key, "drawn").select("id", "n_features", "weight", "score", "rank")
    return ranked.unionByName(rest(scored.where(~drawn)))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of all ``documents``, those most like the ``benchmark`` texts more often."""
    found = resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
