"""Boosted-tree presets, the scoring pipeline, and fold-wise cross-validation.

A model is a two-stage ``PipelineModel``: ``MedianAssembler`` (fitted
medians and the ordered input columns) followed by boosted trees for binary
log-loss. Fold fits grow side by side in the same Spark jobs.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from scoreflow.functions.ranking import exact_auc
from scoreflow.operators.histogram_trees import Fitted, Growth, boost
from scoreflow.operators.medians import MedianAssembler, MedianAssemblerModel
from scoreflow.operators.tree_model import TreesModel


@dataclass(frozen=True)
class Preset:
    """Hyper-parameters of one boosted-tree learner."""

    name: str
    max_iter: int
    max_depth: int
    max_bins: int = 64
    subsampling_rate: float = 1.0
    feature_share: float = 1.0
    step_size: float = 0.05
    seed: int = 42
    max_leaves: int | None = None  # instead of a depth: the leaf with the largest gain is split next

    def with_rounds(self, rounds: int) -> "Preset":
        return replace(self, max_iter=rounds)

    def growth(self) -> Growth:
        return Growth(
            rounds=self.max_iter,
            depth=None if self.max_leaves else self.max_depth,
            leaves=self.max_leaves,
            bins=self.max_bins,
            rate=self.step_size,
            row_share=self.subsampling_rate,
            feature_share=self.feature_share,
            seed=self.seed,
        )


# The baseline learner: 150 rounds, depth 5, 64 histogram bins.
BASELINE = Preset("gbt_hist", max_iter=150, max_depth=5, max_bins=64)
# The three compared learners.
COMPARED = (
    Preset("gbt_hist", max_iter=120, max_depth=5, max_bins=64),
    Preset("gbt_subsampled", max_iter=200, max_depth=5, subsampling_rate=0.8, feature_share=0.8),
    Preset("gbt_deep", max_iter=200, max_depth=6),
)
# Learners the explanation jobs may fit.
EXPLAINERS = {
    "gbt_deep": Preset("gbt_deep", max_iter=250, max_depth=6),
    "gbt_subsampled": Preset("gbt_subsampled", max_iter=250, max_depth=5, subsampling_rate=0.8, feature_share=0.8, max_leaves=31),
}


def _to_fit(df: DataFrame, label: str, held: Column) -> DataFrame:
    return df.select(vector_to_array("features").alias("x"), F.col(label).cast("int").alias("y"), held.alias("held"))


def fit_with_gaps(train: DataFrame, stages: list[Transformer], inputs: list[str], preset: Preset, label: str) -> PipelineModel:
    """Fit boosted trees on ``inputs`` with their gaps left in; ``stages`` add inputs that the rows don't have yet."""
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    prepared = PipelineModel(stages=[*stages, assembler])
    fitted = boost([(_to_fit(prepared.transform(train), label, F.lit(False)), preset.growth())], spread=True)
    return PipelineModel(stages=[*prepared.stages, TreesModel.of(fitted[0])])


def positive_probability(model: Transformer, df: DataFrame, out: str = "probability_1") -> DataFrame:
    """``df`` scored by ``model`` with the class-1 probability in ``out``."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1])


def assembler_of(model: PipelineModel) -> MedianAssemblerModel:
    for stage in model.stages:
        if isinstance(stage, MedianAssemblerModel):
            return stage
    raise ValueError("the pipeline has no median-assembly stage")


def round_losses(prepared: list[DataFrame], preset: Preset, label: str, patience: int | None) -> list[list[tuple[float, float]]]:
    """Per fold the mean log-loss of its fitted and held-out rows after every round; ``prepared`` is from ``prepare_folds``."""
    folds = [(_to_fit(rows, label, F.col("fold") == fold), preset.growth()) for fold, rows in enumerate(prepared)]
    return [f.losses for f in boost(folds, patience)]


def training_partitions(rows: int, rows_per_partition: int = 20_000) -> int:
    """Partitions for a training frame, by its rows alone, so that any cluster samples alike."""
    return max(1, math.ceil(rows / rows_per_partition))


@dataclass
class FoldResult:
    fold: int
    heldout_rows: int
    heldout_positives: int
    fit_rows: int
    auc: float | None


@dataclass
class CrossValidation:
    folds: list[FoldResult]
    predictions: DataFrame  # fold, key, label, probability_1 of every held-out row, cached


def prepare_folds(
    data: DataFrame, numeric: list[str], label: str, key: str, k: int, parallelism: int = 3
) -> list[DataFrame]:
    """Per held-out fold: all rows' input vectors, gaps filled with the medians of the other folds.

    ``data`` carries a ``fold`` column in 0..k-1. The frames are cached, so
    that all learners compared on the same folds share them.
    """
    if not numeric:
        raise ValueError("no numeric feature to train on")

    def run(fold: int) -> DataFrame:
        medians = MedianAssembler(inputCols=numeric, outputCol="features").fit(data.where(F.col("fold") != fold))
        return medians.transform(data).select("fold", key, label, "features").persist()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(inheritable_thread_target(data.sparkSession)(run), range(k)))


def cross_validate(prepared: list[DataFrame], presets: list[Preset], label: str, key: str) -> list[CrossValidation]:
    """Per preset: fit on all folds but one, score the one held out, exact AUC per fold; ``prepared`` is from ``prepare_folds``."""
    fitted = boost(_fold_fits(prepared, presets, label))
    return _validated(prepared, fitted, label, key)


def fit_and_validate(
    train: DataFrame, numeric: list[str], prepared: list[DataFrame], preset: Preset, label: str, key: str
) -> tuple[PipelineModel, CrossValidation]:
    """Fit median imputation and boosted trees on ``train``, and cross-validate the preset next to it."""
    if not numeric:
        raise ValueError("no numeric feature to train on")
    medians = MedianAssembler(inputCols=numeric, outputCol="features").fit(train)
    final = _to_fit(medians.transform(train), label, F.lit(False)), replace(preset.growth(), part=0)
    trees, *fitted = boost([final, *_fold_fits(prepared, [preset], label)])
    return PipelineModel(stages=[medians, TreesModel.of(trees)]), _validated(prepared, fitted, label, key)[0]


def _fold_fits(prepared: list[DataFrame], presets: list[Preset], label: str) -> list[tuple[DataFrame, Growth]]:
    """The fits of every preset's folds; presets share the rows and draw alike for a fold."""
    rows = [_to_fit(r, label, F.col("fold") == fold) for fold, r in enumerate(prepared)]
    return [(r, replace(preset.growth(), part=fold)) for preset in presets for fold, r in enumerate(rows)]


def _validated(prepared: list[DataFrame], fitted: list[Fitted], label: str, key: str) -> list[CrossValidation]:
    """Per preset the scores of its folds' held-out rows; ``fitted`` has the presets' folds one after another."""
    k = len(prepared)
    sizes = {
        r.fold: (int(r.n), int(r.pos))
        for r in prepared[0].groupBy("fold").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")
        ).collect()
    }
    total = sum(n for n, _ in sizes.values())
    found = []
    for at in range(0, len(fitted), k):
        scored = [
            positive_probability(TreesModel.of(trees), rows.where(F.col("fold") == fold)).select(F.lit(fold).alias("fold"), key, label, "probability_1")
            for fold, (trees, rows) in enumerate(zip(fitted[at : at + k], prepared))
        ]
        union = scored[0]
        for s in scored[1:]:
            union = union.unionByName(s)
        union = union.persist()  # scored once for the AUC and for whoever stores the predictions
        aucs = {r.fold: r.auc for r in exact_auc(union, ["fold"], "probability_1", label).collect()}
        folds = [
            FoldResult(
                fold=f,
                heldout_rows=sizes.get(f, (0, 0))[0],
                heldout_positives=sizes.get(f, (0, 0))[1],
                fit_rows=total - sizes.get(f, (0, 0))[0],
                auc=aucs.get(f),
            )
            for f in range(k)
        ]
        found.append(CrossValidation(folds, union))
    return found


def mean_std(values: list[float]) -> tuple[float | None, float | None]:
    """Mean and population standard deviation, ignoring missing scores."""
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    return mean, math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
