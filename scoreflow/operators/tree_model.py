"""A fitted tree ensemble as a pipeline stage: stored with its pipeline, applied to feature vectors."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.operators.histogram_trees import Fitted

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def node_table(fitted: Fitted) -> list[dict]:
    """One dict of lists per tree: feature (-1 for leaves), threshold, gap_left, left, right, value and rows of every node."""
    tables = []
    for (feature, cut, gap_left, left, right, value), rows in zip(fitted.trees, fitted.rows):
        # The last bin has no upper limit: only gaps can go the other way.
        top = [[*fitted.limits[f], sys.float_info.max][c] if f >= 0 else None for f, c in zip(feature.tolist(), cut.tolist())]
        tables.append({
            "feature": feature.tolist(), "threshold": top, "gap_left": gap_left.tolist(), "left": left.tolist(),
            "right": right.tolist(), "value": value.tolist(), "rows": rows.tolist(),
        })
    return tables


def log_odds(tables: list[dict], start: float, x: np.ndarray) -> np.ndarray:
    """Of every row of ``x`` (row, feature), gaps as NaN."""
    total = np.full(len(x), start)
    for t in tables:
        feature, gap_left, left, right = (np.array(t[c]) for c in ("feature", "gap_left", "left", "right"))
        threshold = np.array([np.nan if v is None else v for v in t["threshold"]])
        at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(rows := rows[feature[at[rows]] >= 0]):
            node = at[rows]
            value = x[rows, feature[node]]
            at[rows] = np.where(np.where(np.isnan(value), gap_left[node], value <= threshold[node]), left[node], right[node])
        total += np.array(t["value"])[at]
    return total


class TreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``log_odds`` and ``probability`` (of both classes) to rows with a feature vector; NaN marks gaps."""

    trees = Param(Params._dummy(), "trees", "node tables of all trees as JSON", typeConverter=TypeConverters.toString)
    start = Param(Params._dummy(), "start", "log-odds before the first tree", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, trees=None, start=None, featuresCol="features"):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def of(cls, fitted: Fitted, features_col: str = "features") -> "TreesModel":
        return cls(trees=json.dumps(node_table(fitted)), start=fitted.start, featuresCol=features_col)

    def tables(self) -> list[dict]:
        return json.loads(self.getOrDefault("trees"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text, start = self.getOrDefault("trees"), self.getOrDefault("start")

        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tables = json.loads(text)
            for x in batches:
                yield pd.Series(log_odds(tables, start, np.stack(x.to_numpy())) if len(x) else [], dtype=np.float64)

        # Annotations can't be read from a function that is pickled by value.
        of.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        scored = dataset.withColumn("log_odds", F.pandas_udf(of, "double")(vector_to_array(self.getFeaturesCol())))
        p = 1 / (1 + F.exp(-F.col("log_odds")))
        return scored.withColumn("probability", array_to_vector(F.array(1 - p, p)))
