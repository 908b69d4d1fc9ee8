"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Every vector gets one long string of hash bits per tree, and each tree is its
strings in order. A query descends each tree to the strings that share its
longest prefix, then all trees ascend together, one bit at a time, and every
step brings the strings that share one bit less. The ascent ends once a
neighbour as near as the worst one held would hardly have been missed so far.
So hard data cost more comparisons, not recall, and no number of candidates
has to be chosen.

Vectors are dealt into shards that each hold a whole forest, and every query
visits all shards. A task keeps one shard and reads queries as a stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.llm.tables import read

_PAIRS = 1 << 18
_SEED = 7


class PrefixForest:
    """The hash strings of ``vectors`` in order, tree after tree in one array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, depth: int):
        self.ids, self.vectors, self.trees, self.depth = ids, vectors, trees, depth
        # One more coordinate gives all vectors the same length: the largest inner product is then the smallest angle.
        self.planes = np.random.default_rng(_SEED).standard_normal((vectors.shape[1] + 1, trees * depth)).astype(np.float32)
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self.longest = math.sqrt(squares.max())
        strings = self._strings(vectors, np.sqrt(np.maximum(squares.max() - squares, 0)))
        rows = np.tile(np.arange(len(ids)), trees)
        order = np.argsort(strings.T.ravel(), kind="stable")
        self.strings, self.rows = strings.T.ravel()[order], rows[order]

    def _strings(self, vectors: np.ndarray, added: np.ndarray) -> np.ndarray:
        """(vector, tree): the tree's number, then ``depth`` bits that say on which sides of its planes the vector lies."""
        out = np.empty((len(vectors), self.trees), dtype=np.int64)
        weights = 1 << np.arange(self.depth)[::-1]
        for at in range(0, len(vectors), 2048):
            part = slice(at, at + 2048)
            full = np.column_stack((vectors[part], added[part])).astype(np.float32)
            full /= np.maximum(np.abs(full).max(axis=1, keepdims=True), np.float32(1e-30))
            sides = (full @ self.planes > 0).reshape(-1, self.trees, self.depth)
            out[part] = sides @ weights
        return out + (np.arange(self.trees) << self.depth)

    def _descend(self, strings: np.ndarray) -> np.ndarray:
        """Length of the longest prefix that each query shares with any string, over all trees."""
        at = np.searchsorted(self.strings, strings)
        shared = np.zeros(len(strings), dtype=np.int64)
        for beside in (at - 1, at):
            differ = strings ^ self.strings[np.clip(beside, 0, len(self.strings) - 1)]
            shared = np.maximum(shared, (self.depth - np.frexp(differ.astype(np.float64))[1]).max(axis=1))
        return shared

    def _sharing(self, strings: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per query (its number), the rows that share a prefix of ``length`` with it in any tree; rows may repeat."""
        rest = self.depth - length
        low = np.searchsorted(self.strings, strings >> rest << rest)
        high = np.searchsorted(self.strings, strings | (1 << rest) - 1, side="right")
        # Stretches that hold every row several times over leave nothing out worth finding the rest one by one.
        whole = (high - low).sum(axis=1) >= 4 * len(self.ids)
        for q in range(len(strings)):
            if whole[q] or not length:
                yield q, slice(None)
            else:
                yield q, np.concatenate([self.rows[s:e] for s, e in zip(low[q].tolist(), high[q].tolist()) if s < e] or [self.rows[:0]])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores), each with a row per query: the ``k`` best found, best first, ties to smaller ids.

        Rows with the id ``own`` of the query are left out; missing ones have the score -inf.
        """
        n = len(queries)
        ids, scores = np.full((n, k), np.iinfo(np.int64).max), np.full((n, k), -np.inf)
        strings = self._strings(queries, np.zeros(n))
        lengths, seen = self._descend(strings), np.zeros((n, len(self.ids)), dtype=bool)
        sizes = np.sqrt(np.einsum("ij,ij->i", queries, queries, dtype=np.float64))
        seen[own[:, None] == self.ids] = True
        open_ = np.ones(n, dtype=bool)
        for length in range(int(lengths.max()), -1, -1):
            active = np.flatnonzero(open_ & (lengths >= length))
            if not len(active):
                continue
            found = np.zeros((len(active), len(self.ids)), dtype=bool)
            for q, rows in self._sharing(strings[active], length):
                found[q, rows] = True
            found &= ~seen[active]
            seen[active] |= found
            # Queries of a block share the reading of rows; what can't enter is gone before the exact sums.
            rows = np.flatnonzero(found.any(axis=0))
            near = queries[active].astype(np.float64) @ self.vectors[rows].astype(np.float64).T
            slack = 1e-9 * self.longest * sizes[active]
            at, row = np.nonzero(found[:, rows] & (near >= (scores[active, -1] - slack)[:, None]))
            if k < len(rows) and np.isinf(scores[active, -1]).any():
                least = np.partition(np.where(found[:, rows], near, -np.inf), -k, axis=1)[:, -k] - slack
                keep = near[at, row] >= least[at]
                at, row = at[keep], row[keep]
            self._keep(active[at], rows[row], queries, ids, scores)
            cosine = np.clip(scores[active, -1] / (self.longest * sizes[active]), -1, 1)
            missed = (1 - (1 - np.arccos(cosine) / np.pi) ** length) ** self.trees
            open_[active] = (missed > 1 - recall) & ~seen[active].all(axis=1)
        return ids, scores

    def _keep(self, at: np.ndarray, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Score the pairs (query, row) and let the best of them replace worse ones in ``ids`` and ``scores``."""
        k = ids.shape[1]
        for s in range(0, len(at), _PAIRS):
            q, r = at[s : s + _PAIRS], rows[s : s + _PAIRS]
            # Summed row by row, so that equal vectors get equal scores wherever they stand.
            new = (queries[q].astype(np.float64) * self.vectors[r]).sum(axis=1)
            good = new >= scores[q, -1]
            q, r, new = q[good], r[good], new[good]
            hit, q = np.unique(q, return_inverse=True)
            all_q = np.concatenate((np.repeat(np.arange(len(hit)), k), q))
            all_ids, all_new = np.concatenate((ids[hit].ravel(), self.ids[r])), np.concatenate((scores[hit].ravel(), new))
            order = np.lexsort((all_ids, -all_new, all_q))
            best = order[np.searchsorted(all_q[order], np.arange(len(hit)))[:, None] + np.arange(k)]
            ids[hit], scores[hit] = all_ids[best], all_new[best]


def _searcher(k: int, recall: float, trees: int, depth: int):
    """Reads a shard's vectors, then its queries; several shards may follow each other."""
    schema = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, forest = None, [], None
        for b in batches:
            shard, size, asked = (b[c].to_numpy(zero_copy_only=False) for c in ("shard", "size", "asked"))
            rows, ids = b["row"].to_numpy(), b["id"].to_numpy()
            turns = np.flatnonzero((np.diff(shard) != 0) | (np.diff(size) != 0) | (np.diff(asked) != 0)) + 1
            for s, e in zip([0, *turns.tolist()], [*turns.tolist(), len(ids)]):
                if s == e:
                    continue
                if at != (shard[s], size[s]):
                    at, held, forest = (shard[s], size[s]), [], None
                vectors = b["vector"].slice(s, e - s).flatten().to_numpy(zero_copy_only=False).reshape(e - s, -1)
                if not asked[s]:
                    held.append((ids[s:e], vectors))
                    continue
                if not held:
                    continue  # a shard of queries alone
                forest = forest or PrefixForest(*(np.concatenate(x) for x in zip(*held)), trees, depth)
                block = max(1, min(256, (1 << 24) // len(forest.ids)))
                for p in range(s, e, block):
                    q = slice(p, min(e, p + block))
                    found, scores = forest.search(ids[q], vectors[p - s : q.stop - s], k, recall)
                    real = scores > -np.inf
                    number = np.nonzero(real)[0]
                    yield pa.record_batch([rows[q][number], ids[q][number], found[real], scores[real]], schema=schema)

    return of


def nearest_vectors(
    vectors: DataFrame,
    asked: str,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.9,
    trees: int = 64,
    depth: int = 20,
    shard_rows: int = 1 << 15,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query.

    Queries are the rows that meet the SQL condition ``asked``; every other row
    is a candidate. ``score`` is exact; ``recall`` is the least expected share
    of true neighbours among those found. Ties go to the smaller id. Rows take
    no part if their id or vector is null, or if the vector is empty, zero or
    holds a null or a value that isn't finite. Vectors are only compared with those of
    their length. Rows that share the query's id count as its own; apart from
    that a repeated row counts each time. No rows give no rows.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & finite & F.exists(x, lambda v: v != 0))
    shards = max(24, math.ceil(usable.count() / shard_rows))
    place = lambda shard, asks: F.struct(shard.cast("int").alias("shard"), F.lit(asks).alias("asked"))
    own = F.array(place(F.pmod(F.xxhash64("row"), F.lit(shards)), False))
    every = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: place(s, True))
    rows = usable.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("bigint").alias("id"),
        x.alias("vector"),
        F.size(x).alias("size"),
        F.coalesce(F.expr(asked), F.lit(False)).alias("asks"),
    )
    dealt = rows.select("row", "id", "vector", "size", F.explode(F.when(F.col("asks"), F.concat(own, every)).otherwise(own)).alias("to"))
    dealt = dealt.select("row", "id", "vector", "size", "to.*").repartition(shards, "shard", "size")
    found = dealt.sortWithinPartitions("shard", "size", "asked").mapInArrow(
        _searcher(k, recall, trees, depth), "query bigint, query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest_vectors(read(spark, folder, "embeddings"), "vec_id % 20 = 0")
