"""Median imputation and vector assembly as one persistable pipeline stage.

``MedianAssembler`` learns the median of every numeric input column on the
rows it is fitted on, fills gaps with it, and assembles the filled columns
(plus any pass-through columns such as category codes) into a feature
vector. A column without any value has no median: it stays in the model's
input schema but is left out of the vector. Fitted medians, the ordered
input columns and the vector layout are saved with the pipeline.

Exact medians are found in two passes so that no task buffers a whole
column. The first counts the values and picks a few at even steps from each
sorted batch; quantiles of those bracket the middle rank. The second counts the
values below the bracket and keeps only the distinct values inside it (about
a hundredth of the rows, ties collapsed), which are ranked in a window per
column. If the bracket ever misses the middle rank, the pass is repeated over
the whole value range. Columns with few values skip the bracket and are
ranked directly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
# Step between the sorted values of a batch that help to find the bracket.
_STRIDE = 32
# Quantiles a bracket can end at: close to each other around the middle, where most columns need them.
_SHARES = sorted({k / 20 for k in range(1, 20)} | {k / 1000 for k in range(450, 551)})


def _clean(c: str):
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def non_missing_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Values per column that are neither null nor NaN."""
    if not cols:
        return {}
    row = df.agg(
        *[F.expr(f"count(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE))) AS c{i}") for i, c in enumerate(cols)]
    ).first()
    return {c: int(row[f"c{i}"]) for i, c in enumerate(cols)}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = DEFAULT_ACCURACY) -> dict[str, float | None]:
    """``percentile_approx`` median per column: an actual value, rank within N/accuracy."""
    if not cols:
        return {}
    row = df.agg(
        *[F.percentile_approx(_clean(c), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(cols)]
    ).first()
    return {c: (None if row[f"m{i}"] is None else float(row[f"m{i}"])) for i, c in enumerate(cols)}


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = DEFAULT_ACCURACY) -> dict[str, float | None]:
    """Exact median per column (mean of the two middle values for even counts)."""
    return {c: median for c, (_, median) in counted_medians(df, cols, accuracy).items()}


def counted_medians(df: DataFrame, cols: list[str], accuracy: int = DEFAULT_ACCURACY) -> dict[str, tuple[int, float | None]]:
    """Per column the number of values that are neither null nor NaN, and their exact median.

    ``accuracy`` is that of the quantiles a bracket ends at; the medians are exact with any.
    """
    counts, bounds = _brackets(df, cols, accuracy) if cols else ({}, {})
    found = _select_ranks(df, list(bounds), counts, bounds)
    missed = [c for c in bounds if c not in found]
    found |= _select_ranks(df, missed, counts, dict.fromkeys(missed, (None, None)))
    return {c: (counts.get(c, 0), found.get(c)) for c in cols}


def _brackets(df: DataFrame, cols: list[str], accuracy: int) -> tuple[dict[str, int], dict[str, tuple[float | None, float | None]]]:
    """Per column with values their number, and limits around the middle ones; None leaves a side open."""
    stride = _STRIDE

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, picked = np.zeros(b.num_columns, dtype=np.int64), []
            for k, column in enumerate(b.columns):
                values = column.to_numpy(zero_copy_only=False)
                values = np.sort(values[~np.isnan(values)])
                sizes[k] = len(values)
                picked.append(values[stride - 1 :: stride])
            features = np.arange(b.num_columns, dtype=np.int32)
            yield pa.record_batch([pa.array(features), pa.nulls(len(sizes), pa.float64()), pa.array(sizes)], names=["feature", "value", "n"])
            found = np.repeat(features, [len(p) for p in picked])
            yield pa.record_batch([pa.array(found), pa.array(np.concatenate(picked)), pa.nulls(len(found), pa.int64())], names=["feature", "value", "n"])

    picked = cleaned(df, cols).mapInArrow(pick, "feature int, value double, n bigint")
    counts, bounds = {}, {}
    for r in picked.groupBy("feature").agg(
        F.sum("n").alias("n"),
        F.count_if(F.col("n") > 0).alias("batches"),
        F.count("value").alias("picked"),
        F.percentile_approx("value", _SHARES, accuracy).alias("at"),
    ).collect():
        if r["n"]:
            # Of a batch's values up to some limit, fewer than a stride aren't counted by those picked.
            low = ((r["n"] - 1) // 2 / stride - r["batches"]) / max(1, r["picked"])
            high = (r["n"] // 2 + 1) / stride / max(1, r["picked"])
            below, above = bisect_right(_SHARES, low - 2 / accuracy) - 1, bisect_left(_SHARES, high + 2 / accuracy)
            at = r["at"] or []
            counts[cols[r["feature"]]] = r["n"]
            bounds[cols[r["feature"]]] = at[below] if at and below >= 0 else None, at[above] if above < len(at) else None
    return counts, bounds


def cleaned(df: DataFrame, cols: list[str]) -> DataFrame:
    """The columns as double with NaN turned into null."""
    return df.selectExpr(
        *[f"nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)) AS `{c}`" for c in cols]
    )


def _select_ranks(df, cols, counts, bounds) -> dict[str, float]:
    """Values at the middle ranks, searched inside each column's bracket.

    Values below a column's bracket become one row with a null value (ordered
    first), values above it are dropped, and a running count over the
    remaining distinct values gives each value's first rank.
    """
    if not cols:
        return {}
    spark = df.sparkSession
    # One row per column: safe to broadcast.
    limits = F.broadcast(
        spark.createDataFrame(
            [(k, c, (counts[c] - 1) // 2, counts[c] // 2) for k, c in enumerate(cols)],
            "feature int, name string, k1 bigint, k2 bigint",
        )
    )
    grouped = _inside(df, cols, bounds).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("feature").orderBy(F.asc_nulls_first("value")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = (
        grouped.withColumn("start", F.coalesce(F.sum("n").over(w), F.lit(0)))
        .where(F.col("value").isNotNull())
        .join(limits, "feature")
    )
    end = F.col("start") + F.col("n") - 1

    def holds(k):
        return (F.col(k) >= F.col("start")) & (F.col(k) <= end)

    hits = ranked.where(holds("k1") | holds("k2")).select(
        "name",
        F.when(holds("k1"), F.col("value")).alias("v1"),
        F.when(holds("k2"), F.col("value")).alias("v2"),
    )
    picked = hits.groupBy("name").agg(F.max("v1").alias("v1"), F.max("v2").alias("v2")).collect()
    return {
        r.name: (r.v1 + r.v2) / 2.0 for r in picked if r.v1 is not None and r.v2 is not None
    }


def _inside(df: DataFrame, cols: list[str], bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(feature, value, n): how often the values inside each column's bracket occur, and, with a null value, how many are below."""
    ends = [(-np.inf if lo is None else lo, np.inf if hi is None else hi) for lo, hi in (bounds[c] for c in cols)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, times = [], []
            for column, (lo, hi) in zip(b.columns, ends):
                values = column.to_numpy(zero_copy_only=False)
                kept, n = np.unique(values[(values >= lo) & (values <= hi)], return_counts=True)
                found.append(np.append(np.nan, kept))
                times.append(np.append(np.count_nonzero(values < lo), n))
            features = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])
            values = np.concatenate(found)
            yield pa.record_batch([pa.array(features), pa.array(values, mask=np.isnan(values)), pa.array(np.concatenate(times))], names=["feature", "value", "n"])

    return cleaned(df, cols).mapInArrow(count, "feature int, value double, n bigint")


class _MedianParams(HasInputCols, HasOutputCol):
    passthroughCols = Param(
        Params._dummy(), "passthroughCols", "columns appended to the vector unchanged"
    )
    exact = Param(Params._dummy(), "exact", "exact (True) or approximate (False) medians")
    accuracy = Param(Params._dummy(), "accuracy", "accuracy of the approximate quantiles")

    def __init__(self):
        super().__init__()
        self._setDefault(passthroughCols=[], exact=True, accuracy=DEFAULT_ACCURACY, outputCol="features")


class MedianAssembler(Estimator, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit medians of ``inputCols``; the model imputes them and builds ``outputCol``."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features", passthroughCols=None, exact=True, accuracy=DEFAULT_ACCURACY):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianAssemblerModel":
        cols = list(self.getInputCols())
        accuracy = self.getOrDefault("accuracy")
        if self.getOrDefault("exact"):
            medians = exact_medians(dataset, cols, accuracy)
        else:
            medians = approx_medians(dataset, cols, accuracy)
        model = MedianAssemblerModel(
            inputCols=cols,
            outputCol=self.getOutputCol(),
            passthroughCols=list(self.getOrDefault("passthroughCols")),
            medians=[medians[c] for c in cols],
        )
        return self._copyValues(model)


class MedianAssemblerModel(Model, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills each input column with its fitted median and assembles the vector."""

    medians = Param(Params._dummy(), "medians", "fitted median per input column (null: no values)")

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features", passthroughCols=None, medians=None, exact=True, accuracy=DEFAULT_ACCURACY):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def getMedians(self) -> list[float | None]:
        return list(self.getOrDefault("medians"))

    def vector_columns(self) -> list[str]:
        """Columns in vector order: numeric inputs that have a median, then pass-throughs."""
        numeric = [c for c, m in zip(self.getInputCols(), self.getMedians()) if m is not None]
        return numeric + list(self.getOrDefault("passthroughCols"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = {
            c: F.coalesce(_clean(c), F.lit(float(m)))
            for c, m in zip(self.getInputCols(), self.getMedians())
            if m is not None
        }
        filled = dataset.withColumns(fills)
        assembler = VectorAssembler(
            inputCols=self.vector_columns(), outputCol=self.getOutputCol(), handleInvalid="error"
        )
        return assembler.transform(filled)
