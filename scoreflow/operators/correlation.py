"""Pairwise correlation of many columns with gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this share of its mean square, a variance is rounding error of a constant.
_CONSTANT = 1e-11


def correlated_pairs(df: DataFrame, cols: list[str], least_rows: int = 30, least_correlation: float = 0.95) -> DataFrame:
    """(feature_a, feature_b, rows_used, correlation) of strongly correlated pairs of ``cols``.

    Each pair is judged by the rows where both columns have a value (neither
    null nor NaN); a column that is constant there has no correlation. Every
    task multiplies its rows into sums for all pairs at once, so the table is
    read once and only matrices of columns x columns leave the tasks. Columns
    are centred and scaled first, which keeps the sums accurate. ``feature_a``
    comes first in ``cols``.
    """
    spark, schema = df.sparkSession, "feature_a string, feature_b string, rows_used bigint, correlation double"
    values = df.selectExpr(*[f"nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)) AS c{i}" for i, c in enumerate(cols)])
    if len(cols) < 2:
        return spark.createDataFrame([], schema)
    stats = values.agg(*[f(f"c{i}") for f in (F.avg, F.stddev_pop) for i in range(len(cols))]).first()
    centre = np.array([x or 0.0 for x in stats[: len(cols)]])
    scale = np.array([x or 1.0 for x in stats[len(cols) :]])

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4, len(centre), len(centre)))
        for batch in batches:
            x = (batch.to_numpy(dtype=np.float64, na_value=np.nan) - centre) / scale
            known = (~np.isnan(x)).astype(np.float64)
            x = np.nan_to_num(x)
            sums += np.stack([known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x])
        yield pd.DataFrame({"column": range(len(centre)), "sums": [s.ravel() for s in sums.transpose(1, 0, 2)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"column": parts["column"].iloc[:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    layout = "column int, sums array<double>"
    # One row per column, whatever the number of rows of ``df``.
    added = values.mapInPandas(multiply, layout).groupBy("column").applyInPandas(add, layout).orderBy("column").collect()
    n, total, squares, products = np.array([r.sums for r in added]).reshape(len(cols), 4, len(cols)).transpose(1, 0, 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean, square = total / n, squares / n
        variance = square - mean**2
        variance[variance <= _CONSTANT * square] = np.nan
        correlation = np.clip((products / n - mean * mean.T) / np.sqrt(variance * variance.T), -1.0, 1.0)
        strong = np.triu((n >= least_rows) & (np.abs(correlation) >= least_correlation), 1)
    pairs = [(cols[a], cols[b], int(n[a, b]), float(correlation[a, b])) for a, b in zip(*np.nonzero(strong))]
    return spark.createDataFrame(pairs, schema)
