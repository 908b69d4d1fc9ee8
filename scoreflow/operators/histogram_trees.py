"""Boosted trees for a binary label, grown from histograms of binned values.

Every value becomes one byte: its bin, or the code for a gap. The rows stay
in cached blocks. For each step of growth the blocks send their sums of
gradients per node, feature and bin, and these add up to histograms that tell the
best splits; the driver never sees a row. Several fits (folds, learners) grow in the
same Spark jobs, as a step costs a job however small it is. Their histograms are
searched by tasks, each for some features, and the driver compares the splits
found. Those of a lone fit add up on the driver unless told otherwise: it saves a shuffle.
A fit whose rows fill a single block has nothing to add up: its steps follow
each other in the block's own task.

Fits of up to half a million rows are dealt anew, by columns: a task has some features of
all rows, so it finds their best splits without a shuffle. The driver gets
these splits and a bit per row for the side it goes to, and keeps every row's log-odds.

A split tries its gaps on both sides and keeps the better one. Trees grow by
gain: the leaf whose split gains most goes next, whatever its depth. A leaf's
gain doesn't depend on other leaves, so all leaves that would be split by what is
known so far are split in one step, and those that turn out too weak are dropped.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAP = 255
# Rounds after which the blocks store their log-odds, so that a step only applies the trees since.
_STORED_EVERY = 12
_BLOCK_ROWS = 20_000
_COLUMN_ROWS = 500_000
_MOST_BLOCKS = 32


@dataclass(frozen=True)
class Growth:
    """How trees are grown; shares are those drawn for each tree.

    Fits with the same seed draw alike if they have the same ``part``; by default it is the fit's number.
    """

    rounds: int
    depth: int | None = None
    leaves: int | None = None
    bins: int = 64
    rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    least_rows: int = 20
    l2: float = 1.0
    seed: int = 42
    part: int | None = None

    def __post_init__(self):
        if not 2 <= self.bins <= GAP or (self.depth is None and self.leaves is None):
            raise ValueError(f"trees need 2 to {GAP} bins and a limit on depth or leaves")


@dataclass
class Tree:
    """Nodes by number, the root first; ``feature`` is -1 for leaves. ``cut`` is a bin, ``rows`` counts rows that reached the node."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    gap_left: list[bool] = field(default_factory=lambda: [False])
    left: list[int] = field(default_factory=lambda: [0])
    right: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])

    def packed(self) -> tuple[np.ndarray, ...]:
        kinds = (np.int32, np.int32, bool, np.int32, np.int32, np.float64)
        return tuple(np.array(x, dtype=k) for x, k in zip((self.feature, self.cut, self.gap_left, self.left, self.right, self.value), kinds))


def reached(tree: tuple[np.ndarray, ...], bins: np.ndarray) -> np.ndarray:
    """The leaf that each row ends in; ``bins`` has a line per feature."""
    feature, cut, gap_left, left, right, _ = tree
    at = np.empty(bins.shape[1], dtype=np.int32)
    waiting = [(0, np.arange(len(at)))]
    while waiting:
        node, rows = waiting.pop()
        if feature[node] < 0:
            at[rows] = node
            continue
        found = bins[feature[node]][rows]
        goes_left = found <= cut[node]
        if gap_left[node]:
            goes_left |= found == GAP
        waiting += [(left[node], rows[goes_left]), (right[node], rows[~goes_left])]
    return at


def bin_limits(rows: DataFrame, features: int, bins: int) -> list[np.ndarray]:
    """Per feature the rising upper limits of all bins but the last, from approximate quantiles of its values."""
    shares = ", ".join(f"{k / bins}D" for k in range(1, bins))
    quantiles = F.expr(f"percentile_approx(value, array({shares}), {10 * bins})")
    values = rows.select(F.posexplode("x").alias("feature", "value")).where(~F.isnan("value"))
    limits = [np.empty(0)] * features
    for r in values.groupBy("feature").agg(quantiles.alias("found"), F.max("value").alias("top")).collect():
        limits[r["feature"]] = np.unique([v for v in r["found"] if v < r["top"]])
    return limits


def binned(values: np.ndarray, limits: list[np.ndarray]) -> np.ndarray:
    """(feature, row): bin of each value of ``values`` (row, feature); a value up to a limit is in the limit's bin."""
    out = np.empty(values.shape[::-1], dtype=np.uint8)
    for j, found in enumerate(limits):
        out[j] = np.where(np.isnan(values[:, j]), GAP, np.searchsorted(found, values[:, j]))
    return out


def _blocks(rows: DataFrame, limits: list[np.ndarray], number: int, start: float) -> RDD:
    """(number, bins, label, held out, log-odds, place among its fit's blocks) per partition of ``rows`` (x, y, held)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.empty((len(limits), 0), dtype=np.uint8), np.empty(0, dtype=bool), np.empty(0, dtype=bool))]
        for b in batches:
            values = b["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1)
            parts.append((binned(values, limits), *(b[c].to_numpy(zero_copy_only=False).astype(bool) for c in ("y", "held"))))
        bins, y, held = (np.concatenate(p, axis=-1) for p in zip(*parts))
        yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (bins, y, held)], names=["bins", "y", "held"])

    packed = rows.select("x", F.col("y").cast("boolean").alias("y"), "held").mapInArrow(pack, "bins binary, y binary, held binary")
    features = len(limits)

    def unpack(place: int, records: Iterator) -> Iterator:
        for r in records:
            y, held = (np.frombuffer(bytes(r[c]), dtype=bool) for c in ("y", "held"))
            yield number, np.frombuffer(bytes(r["bins"]), dtype=np.uint8).reshape(features, len(y)), y, held, np.full(len(y), start), place

    return packed.rdd.mapPartitionsWithIndex(unpack)


def _renumbered(blocks: RDD, number: int) -> RDD:
    return blocks.map(lambda b: (number, *b[1:]))


def _log_loss(odds: np.ndarray, y: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(y, -odds, odds)).sum())


@dataclass
class _Ask:
    """What a fit needs to know: the best splits for ``nodes`` of the growing ``tree``, behind ``trees``.

    ``rest`` names larger children with their parent and sibling, whose histograms settle theirs.
    """

    trees: list[tuple[np.ndarray, ...]]
    tree: tuple[np.ndarray, ...]
    nodes: list[int]
    rest: dict[int, tuple[int, int]]
    features: np.ndarray
    width: int
    draw: tuple[int, ...]
    growth: Growth

    def counted(self) -> list[int]:
        """The nodes whose rows have to be counted if their parents' histograms are known."""
        return [n for n in self.nodes if n not in self.rest]


def _drawn(ask: _Ask, rows: int, place: int) -> np.ndarray:
    """The rows of the block at ``place`` that the growing tree sees."""
    if ask.growth.row_share >= 1:
        return np.ones(rows, dtype=bool)
    return np.random.default_rng([*ask.draw, place]).random(rows) < ask.growth.row_share


def _histograms(lines: Iterable[np.ndarray], odds: np.ndarray, y: np.ndarray, slot: np.ndarray, shape: tuple[int, int, int]) -> np.ndarray:
    """(node, feature, bin, 3): sums of gradient, curvature and rows; ``lines`` has the rows' bins per feature, ``slot`` their nodes."""
    p = 1 / (1 + np.exp(-odds.astype(np.float64)))
    slope, curve, slot = p - y, p * (1 - p), slot * shape[2]
    out = np.zeros((*shape, 3), dtype=np.float32)
    for k, line in enumerate(lines):
        at = line + slot
        for s, weights in enumerate((slope, curve, None)):
            out[:, k, :, s] = np.bincount(at, weights, minlength=shape[0] * shape[2]).reshape(-1, shape[2])
    return out


def _sums(block: tuple, ask: _Ask, nodes: list[int]) -> tuple[np.ndarray, list[float]]:
    """(node, feature, bin, 3): sums of gradient, curvature and rows; and the log-losses of fitted and held-out rows."""
    _, bins, y, held, odds, place = block
    tree, features, width = ask.tree, ask.features, ask.width
    for t in ask.trees:
        odds = odds + t[-1][reached(t, bins)]
    losses = [_log_loss(odds[~held], y[~held]), _log_loss(odds[held], y[held])]
    slot = np.full(len(tree[0]), -1)
    slot[nodes] = np.arange(len(nodes))
    slot = slot[reached(tree, bins)]
    rows = np.flatnonzero((slot >= 0) & _drawn(ask, len(y), place) & ~held)
    code = np.arange(GAP + 1)
    code[GAP] = width - 1
    lines = (code[bins[j][rows]] for j in features)
    return _histograms(lines, odds[rows], y[rows], slot[rows], (len(nodes), len(features), width)), losses


def _search(found: np.ndarray, features: np.ndarray, growth: Growth) -> tuple:
    """What the histograms (feature, bin, 3) of some ``features`` say about a node.

    The node's sums, whether there are gaps, whether over half of the rows are in
    the first feature's first bin, and the best split or None: gain, gaps left,
    feature, bin, sums of the left side, sums of the right side, and None in place of the rows' sides.
    """
    total, gaps = found[0].sum(axis=0), found[:, -1]
    worth = lambda s: s[..., 0] ** 2 / (s[..., 1] + growth.l2)
    has_gaps, best = bool(gaps[:, 2].any()), None
    for gap_left in (False, True) if has_gaps else (False,):
        left = np.cumsum(found[:, :-1], axis=1)
        if gap_left:
            left = left + gaps[:, None]
        right = total - left
        enough = (left[..., 2] >= growth.least_rows) & (right[..., 2] >= growth.least_rows)
        gain = np.where(enough, worth(left) + worth(right) - worth(total), 0)
        k = int(gain.argmax())
        j, b = divmod(k, gain.shape[1])
        if gain[j, b] > 1e-6 and (best is None or gain[j, b] > best[0]):
            best = float(gain[j, b]), gap_left, int(features[j]), b, left[j, b], right[j, b], None
    return total, has_gaps, bool(found[0, 0, 2] > total[2] / 2), best


def _best(parts: list[tuple]) -> tuple | None:
    """The best of the splits that were found for one node among different features, in the features' order."""
    splits = [split for *_, split in parts if split]
    if not splits:
        return None
    gain, gap_left, *rest = min(splits, key=lambda s: (-s[0], *s[1:4]))
    # Without a gap in the node, later gaps follow the crowd.
    return gain, gap_left if any(has_gaps for _, has_gaps, *_ in parts) else parts[0][2], *rest


class _Grower:
    """The driver's side of one fit: finished trees, and the one that grows."""

    def __init__(self, number: int, growth: Growth, limits: list[np.ndarray]):
        self.number, self.growth, self.limits = number, growth, limits
        self.part = number if growth.part is None else growth.part
        self.width = max((len(x) for x in limits), default=0) + 2
        self.trees: list[tuple[np.ndarray, ...]] = []
        self.losses: list[list[float]] = []
        self.open = growth.rounds > 0
        self._begin()

    def _begin(self) -> None:
        m = len(self.limits)
        some = max(1, round(self.growth.feature_share * m))
        draw = np.random.default_rng([self.growth.seed, self.part, len(self.trees)])
        self.features = np.sort(draw.permutation(m)[:some]) if some < m else np.arange(m)
        self.tree, self.depth, self.best, self.moves = Tree(), {0: 0}, {}, []
        self.asked, self.rest = [0], {}

    def ask(self, since: int) -> _Ask:
        draw = (self.growth.seed, self.part, len(self.trees))
        return _Ask(self.trees[since:], self.tree.packed(), self.asked, self.rest, self.features, self.width, draw, self.growth)

    def answer(self, found: list[list[tuple]], losses: list[list[float]], patience: int | None) -> None:
        """Take what was found for every asked node, in parts for different features, and the losses of all blocks."""
        if self.asked == [0] and len(self.losses) < len(self.trees):
            self.losses.append([float(x) for x in np.sum(losses, axis=0)])
            held = [x[1] for x in self.losses]
            late = patience is not None and len(held) - 1 - int(np.argmin(held)) >= patience
            self.open = len(held) < self.growth.rounds and not late
        if self.open:
            self._grow(found)

    def _grow(self, found: list[list[tuple]]) -> None:
        """Split the asked nodes and go on until others are needed or the tree is done."""
        for node, parts in zip(self.asked, found):
            self.best[node] = _best(parts)
            if node == 0:
                self.tree.value[0] = self._value(parts[0][0])
        self.asked, self.rest = [], {}
        while True:
            chosen = self._chosen()
            new = [n for n in chosen if self.tree.feature[n] < 0]
            if not new:
                break
            for node in new:
                self._expand(node)
            if self.asked:
                return
        self._finish(set(chosen))

    def _value(self, sums: np.ndarray) -> float:
        return float(-self.growth.rate * sums[0] / (sums[1] + self.growth.l2))

    def _chosen(self) -> list[int]:
        """Nodes to split, best gain first, as far as gains are known and the limits allow."""
        most, chosen = (self.growth.leaves or sys.maxsize) - 1, []
        queue = [(-self.best[0][0], 0)] if self.best[0] else []
        while queue and len(chosen) < most:
            node = heapq.heappop(queue)[1]
            chosen.append(node)
            for child in (self.tree.left[node], self.tree.right[node]) if self.tree.feature[node] >= 0 else ():
                if self.best.get(child):
                    heapq.heappush(queue, (-self.best[child][0], child))
        return chosen

    def _expand(self, node: int) -> None:
        t, (_, gap_left, feature, cut, *sides, went_left) = self.tree, self.best[node]
        t.feature[node], t.cut[node], t.gap_left[node] = feature, cut, gap_left
        t.left[node], t.right[node] = children = len(t.feature), len(t.feature) + 1
        if went_left:
            self.moves.append((node, *children, went_left[gap_left]))
        for child, sums in zip(children, sides):
            for column, value in ((t.feature, -1), (t.cut, 0), (t.gap_left, False), (t.left, 0), (t.right, 0), (t.value, self._value(sums))):
                column.append(value)
            self.depth[child] = self.depth[node] + 1
        if self.growth.depth and self.depth[children[0]] >= self.growth.depth:
            return
        if max(s[2] for s in sides) < 2 * self.growth.least_rows:
            return
        small, large = children if sides[0][2] <= sides[1][2] else children[::-1]
        self.asked += [small, large]
        self.rest[large] = node, small

    def _finish(self, split: set[int]) -> None:
        """Keep the chosen splits and number the nodes anew, level by level."""
        old, kept, order = self.tree, Tree([], [], [], [], [], []), [0]
        for node in order:
            inner = node in split
            kept.feature.append(old.feature[node] if inner else -1)
            kept.cut.append(old.cut[node])
            kept.gap_left.append(inner and old.gap_left[node])
            kept.left.append(len(order) if inner else 0)
            kept.right.append(len(order) + 1 if inner else 0)
            kept.value.append(0.0 if inner else old.value[node])
            order += [old.left[node], old.right[node]] if inner else []
        self.trees.append(kept.packed())
        self.last = [m for m in self.moves if m[0] in split], np.array(old.value)
        self._begin()


@dataclass
class Fitted:
    """Trees over binned values, their bin limits, the log-odds before the first tree, and the rows that reach each node.

    ``losses`` holds the mean log-loss of fitted and held-out rows after every round.
    """

    trees: list[tuple[np.ndarray, ...]]
    limits: list[np.ndarray]
    start: float
    rows: list[np.ndarray]
    losses: list[tuple[float, float]]


def _settled(known: dict[int, np.ndarray], ask: _Ask, sums: np.ndarray) -> list[list[tuple]]:
    """What is found for every asked node, from the histograms of the counted ones and of their parents in ``known``."""
    known |= zip(ask.counted(), sums)
    known |= {large: known[parent] - known[small] for large, (parent, small) in ask.rest.items()}
    return [[_search(known[n], ask.features, ask.growth)] for n in ask.nodes]


def _grown(block: tuple, grower: _Grower, patience: int | None) -> tuple[int, list, list]:
    """The trees and losses of a fit that has only this block."""
    known: dict[int, np.ndarray] = {}
    while grower.open:
        since = len(grower.trees)
        ask = grower.ask(since)
        sums, losses = _sums(block, ask, ask.counted())
        grower.answer(_settled(known, ask, sums.astype(np.float64)), [losses], patience)
        for t in grower.trees[since:]:
            block = *block[:4], block[4] + t[-1][reached(t, block[1])], block[5]
    return grower.number, grower.trees, grower.losses


def boost(fits: list[tuple[DataFrame, Growth]], patience: int | None = None, block_rows: int = _BLOCK_ROWS, spread: bool = False, column_rows: int = _COLUMN_ROWS) -> list[Fitted]:
    """Grow the trees of all ``fits`` side by side.

    Each frame has ``x`` (array of doubles, gaps as NaN), ``y`` (0 or 1) and
    ``held``; held-out rows only take part in the losses. With ``patience`` a
    fit stops after so many rounds in a row without a new lowest held-out loss.
    Fits of several blocks and up to ``column_rows`` rows are dealt by columns.
    ``spread`` keeps a larger lone fit's histograms off the driver too.
    """
    spark = fits[0][0].sparkSession
    keys = [(id(rows), growth.bins) for rows, growth in fits]
    first = [keys.index(key) for key in keys]  # fits that share their rows also share the blocks

    def pack(number: int) -> tuple[RDD, list[np.ndarray], tuple[int, int], float]:
        (rows, growth), held = fits[number], F.col("held")
        n, out, ones, features = rows.agg(F.count_if(~held), F.count_if(held), F.count_if(~held & (F.col("y") == 1)), F.max(F.size("x"))).first()
        if not 0 < ones < n:
            raise ValueError("both classes are needed to fit trees")
        limits, start = bin_limits(rows.where(~held), features, growth.bins), float(np.log(ones / (n - ones)))
        number_of = min(_MOST_BLOCKS, -(-(n + out) // block_rows))
        dealt = rows.coalesce(number_of) if rows.rdd.getNumPartitions() >= number_of else rows.repartition(number_of, "x")
        return _blocks(dealt, limits, number, start).persist(StorageLevel.MEMORY_AND_DISK), limits, (n, out), start

    with ThreadPoolExecutor(max_workers=4) as pool:
        packed = dict(zip(sorted(set(first)), pool.map(inheritable_thread_target(spark)(pack), sorted(set(first)))))
    blocks, limits, sizes, starts = zip(*[packed[k] for k in first])
    blocks = [b if k == number else _renumbered(b, number) for number, (k, b) in enumerate(zip(first, blocks))]
    growers = [_Grower(number, growth, found) for number, ((_, growth), found) in enumerate(zip(fits, limits))]
    sc = spark.sparkContext
    alone = {g.number: g for g, b in zip(growers, blocks) if b.getNumPartitions() == 1}
    if alone:
        for number, trees, losses in sc.union([blocks[k] for k in alone]).map(lambda b: _grown(b, alone[b[0]], patience)).collect():
            growers[number].trees, growers[number].losses, growers[number].open = trees, losses, False
    few = [g for g in growers if g.open and sum(sizes[g.number]) <= column_rows]
    if few:
        shared = sc.union([blocks[k] for k in sorted({first[g.number] for g in few})])
        _grow_by_columns(shared, few, first, {g.number: np.full(sum(sizes[g.number]), starts[g.number]) for g in few}, patience)
    _grow_together(sc.union(blocks), [g for g in growers if g.open], patience, spread)
    reach = _reaching(sc.union(blocks), {g.number: g.trees for g in growers})
    for b in blocks:
        b.unpersist()
    mean = lambda total, rows: total / rows if rows else float("nan")
    return [
        Fitted(g.trees, g.limits, start, reach[g.number], [(mean(a, n), mean(b, out)) for a, b in g.losses])
        for g, start, (n, out) in zip(growers, starts, sizes)
    ]


def _columns(blocks: RDD, widths: dict[int, int], shares: int) -> RDD:
    """(fit, its features here, their bins, labels, held out) of all rows, a partition per share of the features.

    Rows are ordered by what they hold, so that the shares agree on them even if one is made again.
    """

    def cut(block: tuple) -> Iterator:
        number, bins, y, held, _, place = block
        lines = np.ascontiguousarray(np.vstack([bins, y, held]).T)
        order = lines.view(f"V{lines.shape[1]}").ravel().argsort()
        bins = bins[:, order]
        bins[bins == GAP] = widths[number] - 1
        for k, features in enumerate(np.array_split(np.arange(len(bins)), shares)):
            if len(features):
                yield k, (number, place, features, bins[features], y[order], held[order])

    def join(records: Iterator) -> Iterator:
        parts: dict[int, list] = {}
        for _, part in records:
            parts.setdefault(part[0], []).append(part)
        for number, found in parts.items():
            found.sort(key=lambda part: part[1])
            yield number, found[0][2], *(np.concatenate([part[c] for part in found], axis=-1) for c in (3, 4, 5))

    return blocks.flatMap(cut).partitionBy(shares).mapPartitions(join)


def _landed(rows: int, moves: list[tuple]) -> np.ndarray:
    """The node that each row comes to; a move has a node, its children and a bit for each of its rows that goes left."""
    at = np.zeros(rows, dtype=np.int32)
    for node, left, right, went_left in moves:
        here = np.flatnonzero(at == node)
        at[here] = np.where(np.unpackbits(went_left, count=len(here)), left, right)
    return at


def _found_in(columns: tuple, ask: _Ask, moves: list[tuple], odds: np.ndarray) -> tuple[list[tuple], list[float]] | None:
    """What some features say about every asked node, as ``_search`` does but with the rows' sides; and the log-losses."""
    _, here, bins, y, held = columns
    features = np.intersect1d(here, ask.features)
    if not len(features):
        return None
    at = _landed(len(y), moves)
    slot = np.full(at.max() + 1, -1)
    slot[[n for n in ask.nodes if n < len(slot)]] = [k for k, n in enumerate(ask.nodes) if n < len(slot)]
    slot = slot[at]
    rows = np.flatnonzero((slot >= 0) & _drawn(ask, len(y), 0) & ~held)
    lines = (bins[j - here[0]][rows] for j in features)
    sums = _histograms(lines, odds[rows], y[rows], slot[rows], (len(ask.nodes), len(features), ask.width))
    found = []
    for k, node in enumerate(ask.nodes):
        total, has_gaps, crowd, best = _search(sums[k].astype(np.float64), features, ask.growth)
        if best:
            _, gap_left, feature, cut, *_ = best
            values = bins[feature - here[0]][at == node]
            left, gaps = values <= cut, values == ask.width - 1
            sides = np.packbits(left | gaps if gap_left else left)
            # Held-out rows can have gaps where the fitted ones have none: the side of those isn't known yet.
            best = *best[:-1], (sides, sides if has_gaps or not gaps.any() else np.packbits(left | gaps))
        found.append((total, has_gaps, crowd, best))
    # Losses are only read before a tree's first split, and one share of the features is enough for them.
    losses = [_log_loss(odds[~held], y[~held]), _log_loss(odds[held], y[held])] if not moves and features[0] == ask.features[0] else []
    return found, losses


def _grow_by_columns(blocks: RDD, growers: list[_Grower], first: list[int], odds: dict[int, np.ndarray], patience: int | None) -> None:
    """Grow fits whose rows are few enough for a task to hold some features of them all.

    ``first`` has the number of each fit's blocks, ``odds`` the log-odds of its rows before the first tree.
    """
    sc = blocks.context
    state = _columns(blocks, {first[g.number]: g.width for g in growers}, sc.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    sent: dict = {}
    while active := [g for g in growers if g.open]:
        if begun := [g.number for g in active if g.asked == [0]]:
            old = set(sent.values())
            sent |= dict.fromkeys(begun, sc.broadcast({n: odds[n].astype(np.float32) for n in begun}))
            for unused in old - set(sent.values()):
                unused.destroy()
        asks = {g.number: (g.ask(len(g.trees)), g.moves, sent[g.number]) for g in active}

        def search(columns: tuple) -> Iterator:
            for number, (ask, moves, now) in asks.items():
                if first[number] == columns[0] and (found := _found_in(columns, ask, moves, now.value[number])):
                    yield number, int(columns[1][0]), *found

        answers: dict[int, list] = {}
        for number, _, *answer in sorted(state.flatMap(search).collect(), key=lambda a: a[:2]):
            answers.setdefault(number, []).append(answer)
        for g in active:
            parts, losses = zip(*answers[g.number])
            trees = len(g.trees)
            g.answer(list(zip(*parts)), losses[:1], patience)
            if len(g.trees) > trees:
                moves, values = g.last
                odds[g.number] += values[_landed(len(odds[g.number]), moves)]
    for unused in set(sent.values()):
        unused.destroy()
    state.unpersist()


def _grow_together(state: RDD, growers: list[_Grower], patience: int | None, spread: bool) -> None:
    """Grow fits of several blocks, all of them a step further with every job."""
    numbers, stored = {g.number for g in growers}, 0
    state = state.filter(lambda b: b[0] in numbers)
    known: dict[int, np.ndarray] = {}
    while active := [g for g in growers if g.open]:
        asks = {g.number: g.ask(stored) for g in active}
        if len(growers) == 1 and not spread:
            (ask,) = asks.values()
            sums, losses = zip(*state.map(lambda b: _sums(b, ask, ask.counted())).collect())
            active[0].answer(_settled(known, ask, np.sum(sums, axis=0, dtype=np.float64)), losses, patience)
        else:
            answers = _answers(state, asks)
            for g in active:
                parts, losses = zip(*answers[g.number])
                g.answer(list(zip(*parts)), losses[0], patience)
        done = min((len(g.trees) for g in growers if g.open), default=0)
        if done >= stored + _STORED_EVERY:
            state = _advanced(state, {g.number: g.trees[stored:done] for g in growers if g.open})
            stored = done
    state.unpersist()


def _answers(state: RDD, asks: dict[int, _Ask]) -> dict[int, list[tuple[list, list]]]:
    """Per fit and share of its features: what was found for every asked node, and the losses of all blocks."""
    shares = max(1, state.context.defaultParallelism // len(asks))
    places = {key: i for i, key in enumerate((n, k) for n, ask in asks.items() for k in range(min(shares, len(ask.features))))}

    def count(block: tuple) -> Iterator:
        number, ask = block[0], asks[block[0]]
        sums, losses = _sums(block, ask, ask.nodes)
        for k, part in enumerate(np.array_split(sums, min(shares, len(ask.features)), axis=1)):
            yield (number, k), (block[5], part, losses)

    def search(records: Iterator) -> Iterator:
        parts: dict[tuple[int, int], list] = {}
        for key, part in records:
            parts.setdefault(key, []).append(part)
        for (number, k), found in parts.items():
            found.sort(key=lambda part: part[0])  # so that sums don't depend on which block came first
            sums, ask = np.zeros(found[0][1].shape), asks[number]
            for _, part, _ in found:
                sums += part
            features = np.array_split(ask.features, min(shares, len(ask.features)))[k]
            yield number, k, [_search(s, features, ask.growth) for s in sums], [losses for *_, losses in found]

    found = state.filter(lambda b: b[0] in asks).flatMap(count).partitionBy(len(places), places.get).mapPartitions(search)
    answers: dict[int, list] = {n: [] for n in asks}
    for number, _, splits, losses in sorted(found.collect(), key=lambda a: a[:2]):
        answers[number].append((splits, losses))
    # Every step shuffles anew: its files would pile up until the driver collects its garbage.
    found._jrdd.rdd().cleanShuffleDependencies(False)
    return answers


def _advanced(state: RDD, trees: dict[int, list]) -> RDD:
    """The blocks with the log-odds after ``trees``, stored in place of the old ones."""

    def add(block):
        odds = block[4]
        for t in trees.get(block[0], ()):
            odds = odds + t[-1][reached(t, block[1])]
        return *block[:4], odds, block[5]

    new = state.map(add).persist(StorageLevel.MEMORY_AND_DISK)
    new.count()
    state.unpersist()
    return new


def _reaching(blocks: RDD, trees: dict[int, list]) -> dict[int, list[np.ndarray]]:
    """Per fit and tree, how many fitted rows reach each node."""

    def count(block):
        number, bins, _, held, *_ = block
        return number, [np.bincount(reached(t, bins[:, ~held]), minlength=len(t[0])) for t in trees[number]]

    totals: dict[int, list[np.ndarray]] = {}
    for number, counts in blocks.map(count).collect():
        totals[number] = [a + b for a, b in zip(totals[number], counts)] if number in totals else counts
    for number, counts in totals.items():
        for t, rows in zip(trees[number], counts):
            for node in range(len(rows) - 1, -1, -1):  # children come after their parents
                if t[0][node] >= 0:
                    rows[node] = rows[t[3][node]] + rows[t[4][node]]
    return totals
