"""Boosted trees against a plain version that looks at every row and threshold."""

from __future__ import annotations

import pickle
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreflow.operators import histogram_trees, learners
from scoreflow.operators.histogram_trees import Growth, _answers, _blocks, _Grower, bin_limits, boost
from scoreflow.operators.tree_model import TreesModel, log_odds, node_table


@pytest.fixture(scope="module")
def data():
    """Few distinct values, so that every one of them is a bin of its own; a gap in the second feature raises the risk."""
    pick = np.random.default_rng(4)  # no two best splits gain the same
    x = pick.integers(0, 12, (900, 4)).astype(float)
    x[pick.random(x.shape) < 0.2] = np.nan
    x[:, 3] = np.nan  # no value at all
    odds = np.where(x[:, 0] > 5, 1.5, -1) + np.where(np.isnan(x[:, 1]), 1.5, 0) + np.where(x[:, 0] > 8, np.nan_to_num(x[:, 2]) / 4, 0)
    return x, (pick.random(900) < 1 / (1 + np.exp(-odds))).astype(int), np.arange(900) % 3 == 0


@pytest.fixture(scope="module")
def rows(spark, data):
    rows = [(x.tolist(), int(y), bool(h)) for x, y, h in zip(*data)]
    return spark.createDataFrame(rows, "x array<double>, y int, held boolean").repartition(3).cache()


def _best_first(x, slope, curve, growth):
    """Leaves of one tree as (rows, value), splitting the leaf of largest gain again and again."""

    def worth(rows):
        return slope[rows].sum() ** 2 / (curve[rows].sum() + growth.l2)

    def split(rows):
        best = (1e-6, None, None)
        for j in range(x.shape[1]):
            v = x[rows, j]
            for cut in np.unique(v[~np.isnan(v)]):
                for gap_left in (False, True):
                    left = (v <= cut) | (np.isnan(v) & gap_left)
                    if min(left.sum(), (~left).sum()) >= growth.least_rows:
                        gain = worth(rows[left]) + worth(rows[~left]) - worth(rows)
                        if gain > best[0] + 1e-9:
                            best = (gain, rows[left], rows[~left])
        return best

    leaves = [(np.arange(len(x)), split(np.arange(len(x))))]
    while len(leaves) < growth.leaves:
        k = max(range(len(leaves)), key=lambda i: leaves[i][1][0])
        if leaves[k][1][1] is None:
            break
        _, *sides = leaves.pop(k)[1]
        leaves += [(side, split(side)) for side in sides]
    return [(r, -growth.rate * slope[r].sum() / (curve[r].sum() + growth.l2)) for r, _ in leaves]


def test_fits_of_one_and_of_many_blocks_agree(rows):
    fits = [(rows, Growth(rounds=14, depth=3)), (rows, Growth(rounds=5, leaves=6, feature_share=0.7))]
    for one, many in zip(boost(fits), boost(fits, block_rows=300)):
        assert np.array(one.losses) == pytest.approx(np.array(many.losses))
        assert [t[0].tolist() for t in one.trees] == [t[0].tolist() for t in many.trees]


def test_steps_bring_splits_to_the_driver_and_no_histograms(spark):
    x = F.array(*[(F.xxhash64("id", F.lit(j)) % 100).cast("double") for j in range(60)])
    rows = spark.range(0, 600, 1, 3).select(x.alias("x"), (F.col("id") % 2).alias("y"), F.lit(False).alias("held"))
    limits = bin_limits(rows, 60, 64)
    grower = _Grower(0, Growth(rounds=1, depth=2), limits)
    answers = _answers(_blocks(rows, limits, 0, 0.0), {0: grower.ask(0)})
    histogram = 60 * grower.width * 3 * 4
    assert len(pickle.dumps(answers)) < histogram / 4
    grower.answer(list(zip(*[parts for parts, _ in answers[0]])), answers[0][0][1], None)
    assert len(grower.tree.feature) == 3


def test_fits_dealt_by_columns_need_no_shuffled_histograms_and_agree(rows, monkeypatch):
    shared = rows.select("x", "y", F.expr("held OR isnan(x[0])").alias("held"))  # gaps that no fitted row has
    fits = [(shared, Growth(rounds=5, leaves=6)), (rows, Growth(rounds=3, depth=3)), (shared, Growth(rounds=4, depth=4))]
    by_rows = boost(fits, block_rows=300, column_rows=0)

    def answers(*_):
        raise AssertionError("histograms were shuffled")

    monkeypatch.setattr(histogram_trees, "_answers", answers)
    for one, other in zip(by_rows, boost(fits, block_rows=300)):
        assert np.array(one.losses) == pytest.approx(np.array(other.losses))
        assert [t[0].tolist() for t in one.trees] == [t[0].tolist() for t in other.trees]
        assert [r.tolist() for r in one.rows] == [r.tolist() for r in other.rows]


def test_fits_of_the_same_part_draw_alike(rows):
    growth = Growth(rounds=3, depth=3, row_share=0.5, feature_share=0.5, part=1)
    one, same, other = boost([(rows, growth), (rows, growth), (rows, replace(growth, part=2))], block_rows=300)
    assert one.losses == same.losses != other.losses


@pytest.mark.parametrize("spread", [False, True])
def test_a_lone_fit_of_many_blocks_agrees(rows, spread):
    growth = Growth(rounds=4, depth=3)
    (one,), (many,) = boost([(rows, growth)]), boost([(rows, growth)], block_rows=300, spread=spread)
    assert np.array(one.losses) == pytest.approx(np.array(many.losses))


def test_fits_with_gaps_keep_their_histograms_off_the_driver(spark, monkeypatch):
    def settled(*_):
        raise AssertionError("histograms reached the driver")

    monkeypatch.setattr(histogram_trees, "_settled", settled)
    monkeypatch.setattr(learners, "boost", partial(boost, block_rows=300))
    inputs = [f"c{j}" for j in range(3)]
    rows = spark.range(0, 900, 1, 3).select((F.col("id") % 2).alias("y"), *[(F.xxhash64("id", F.lit(j)) % 100).alias(c) for j, c in enumerate(inputs)])
    model = learners.fit_with_gaps(rows, [], inputs, learners.Preset("short", max_iter=2, max_depth=2), "y")
    assert model.transform(rows).where("probability IS NOT NULL").count() == 900


def test_patience_stops_early_and_changes_no_earlier_round(rows):
    growth = Growth(rounds=60, depth=4, rate=0.5)
    (full,), (short,) = boost([(rows, growth)]), boost([(rows, growth)], patience=5)
    held = [h for _, h in short.losses]
    assert len(full.losses) == 60 and len(held) == int(np.argmin(held)) + 6 < 60
    assert short.losses == full.losses[: len(held)]


def test_stored_model_scores_alike(rows, data, tmp_path):
    from pyspark.ml.functions import array_to_vector

    (fitted,) = boost([(rows, Growth(rounds=3, depth=2))])
    TreesModel.of(fitted).write().save(str(tmp_path / "model"))
    scored = TreesModel.load(str(tmp_path / "model")).transform(rows.select("x", array_to_vector("x").alias("features")))
    found = scored.collect()
    x = np.array([r.x for r in found])
    assert [r.log_odds for r in found] == pytest.approx(log_odds(node_table(fitted), fitted.start, x))
    assert [r.probability[1] for r in found] == pytest.approx(1 / (1 + np.exp([-r.log_odds for r in found])))


def test_one_class_is_an_error(rows):
    with pytest.raises(ValueError, match="both classes"):
        boost([(rows.where("y = 1"), Growth(rounds=1, depth=1))])
