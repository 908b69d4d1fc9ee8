"""Toxicity scores from a classifier that identity terms must not sway.

A sparse logistic model over the words of a text and their first letters is
fitted on labelled documents. For every labelled sentence that names a group
of people, the group is swapped for another one, and any change of the
sentence's score is penalised, so that a neutral mention of a group that
toxic texts happen to name doesn't count against a text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.tables import read, stored

# Terms of one row stand for groups of the same kind and are swapped for each other.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_STEMS = (4, 5, 6, 7, 8)
_SWAPS = [(term, [t for t in row if t != term]) for row in IDENTITY_TERMS for term in row]


def features(words: set[str]) -> set[str]:
    """The words themselves, and the first letters of longer ones marked with a star."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in _STEMS))


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped_sentences(text: str | None, swaps: list[tuple[str, list[str]]] = _SWAPS) -> list[tuple[set[str], set[str]]]:
    """Features that a sentence has only as written, and only with its group swapped, for every swap."""
    if not any(term in (text or "").lower() for term, _ in swaps):
        return []
    out = []
    for sentence in _SENTENCE.findall(text):
        words = _words(sentence)
        for term, others in swaps:
            if term in words:
                for other in others:
                    a, b = features(words), features(words - {term} | {other})
                    out.append((a - b, b - a))
    return out


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float

    @cached_property
    def _beginnings(self) -> set[str]:
        return {f.rstrip("*")[: _STEMS[0]] for f in self.weights}

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a text without words gets the bias alone."""
        words = {w for w in _words(text) if w[: _STEMS[0]] in self._beginnings}
        found = features(words) & self.weights.keys()
        z = self.bias + sum(self.weights[f] for f in sorted(found))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit_weights(
    x: np.ndarray, y: np.ndarray, times: np.ndarray, swaps: np.ndarray, penalty: float, sparsity: float, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Logistic loss + ``penalty`` x mean squared score change over ``swaps`` + L1, by accelerated proximal steps.

    Row i of ``x`` counts ``times[i]``. Every row of ``swaps`` is the change of a sentence's features. The bias is
    free; weights carry a small ridge so that separable data have a solution.
    """
    design = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    ridge = 1e-4
    share = (times / times.sum()).astype(np.float32)
    norm = lambda m, part: float(np.linalg.norm((m * part[:, None]).T @ m, 2)) if len(m) else 0.0
    rate = 1 / (norm(design, share) / 4 + 2 * penalty * norm(swaps, np.full(len(swaps), 1 / max(1, len(swaps)))) + ridge)
    w = ahead = np.zeros(design.shape[1], dtype=np.float32)
    momentum = 1.0
    for _ in range(steps):
        gap = 1 / (1 + np.exp(-np.clip(design @ ahead, -30, 30))) - y
        slope = design.T @ (gap * share) + ridge * np.append(ahead[:-1], 0)
        if len(swaps):
            slope[:-1] += 2 * penalty * swaps.T @ (swaps @ ahead[:-1]) / len(swaps)
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * sparsity, 0)
        after = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / after * (new - w)
        w, momentum = new, after
    return w[:-1], float(w[-1])


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 400,
    penalty: float = 10.0,
    sparsity: float = 1e-4,
) -> Model:
    """Fit on at most ``max_rows`` labelled rows, drawn by a hash of their id.

    Features are counted over these rows in Spark; the ``max_features`` whose
    share differs most surely between the classes enter the model, together
    with the identity terms that occur. Labels other than 0 and 1 and labels
    without a document are ignored; without any label, or with labels of one
    class alone, all texts get the same score.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("y"))
    drawn = known.orderBy(F.xxhash64("key"), "key", "y").limit(max_rows)  # bounded, so it is sent to all tasks
    rows = stored(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "key").select("text", "y"), "labelled")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(f, y) for t, y in zip(b["text"], b["y"]) for f in features(_words(t))]
            yield pd.DataFrame(found, columns=["feature", "y"]).groupby("feature")["y"].agg(toxic="sum", rows="count").reset_index()

    totals = rows.agg(F.count("*"), F.sum("y")).first()
    n, toxic = totals[0], totals[1] or 0
    if toxic in (0, n):
        return Model({}, math.log((toxic + 1) / (n - toxic + 1)))
    counts = rows.mapInPandas(count, "feature string, toxic bigint, rows bigint").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows"))
    share = toxic / n
    surprise = F.abs(F.col("toxic") - F.col("rows") * share) / F.sqrt(F.col("rows") * share * (1 - share) + 1)
    best = counts.where("rows > 1").orderBy(surprise.desc(), "feature").limit(max_features).collect()
    terms = {t for t, _ in _SWAPS}
    named = counts.where(F.col("feature").isin(sorted(features(terms)))).collect()
    names = sorted({r["feature"] for r in best} | {r["feature"] for r in named})
    at = {f: k for k, f in enumerate(names)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text, y in zip(b["text"], b["y"]):
                out.append((y, [at[f] for f in features(_words(text)) & at.keys()], []))
                for gone, come in swapped_sentences(text):
                    out.append((-1, [at[f] for f in come if f in at], [at[f] for f in gone if f in at]))
            frame = pd.DataFrame(out, columns=["y", "plus", "minus"])
            yield frame.assign(plus=frame["plus"].map(sorted), minus=frame["minus"].map(sorted))

    # Many rows have none of the features or the same ones: they come as one row with its count.
    coded = rows.mapInPandas(encode, "y int, plus array<int>, minus array<int>").groupBy("y", "plus", "minus").count()
    coded = coded.orderBy("y", "plus", "minus").collect()
    matrix = np.zeros((len(coded), len(names)), dtype=np.float32)
    for k, r in enumerate(coded):
        matrix[k, r["plus"]] += 1
        matrix[k, r["minus"]] -= 1
    y, times = np.array([r["y"] for r in coded]), np.array([r["count"] for r in coded])
    real = y >= 0
    even = times * np.where(y == 1, n / toxic, n / (n - toxic))  # both classes weigh the same
    weights, bias = fit_weights(matrix[real], y[real].astype(np.float32), even[real], matrix[~real], penalty, sparsity)
    return Model({f: float(w) for f, w in zip(names, weights) if w}, bias)


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) of every whole text; null texts score as empty ones."""
    schema = docs.withColumn(score_col, F.lit(0.0)).schema

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, F.pandas_udf(score, schema[score_col].dataType)(F.col(text_col)))


def is_held_out(id_: Column) -> Column:
    """A third of all ids, by checksum, whose labels are never learnt from."""
    return F.crc32(id_.cast("string")) % 3 == 1


def fit_on_folder(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    return fit_classifier(docs, read(spark, folder, "labels").where(~is_held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``; toxic from a score of 0.7 on. Labels of held-out rows aren't used."""
    docs = read(spark, folder, "documents")
    scored = score_texts(docs.select("doc_id", "text"), fit_on_folder(spark, docs, folder))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
