"""Weights, scores and the draw against a plain walk through all words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scoreflow.llm.importance_resampling import cutoff, resample

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _buckets(text: str | None, longest: int, buckets: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_UPPER))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % buckets for r in runs]


@pytest.mark.parametrize("longest", [1, 2])
def test_scores_and_ranks_equal_a_plain_version(spark, docs, texts, longest):
    target = ["Lorem ipsum dolor12 sit", None, "été, ÉTÉ! Magna5"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.id: (r.n_features, r.weight, r.score, r["rank"]) for r in resample(docs, table, longest=longest, buckets=97, percent=40).collect()}
    found = {i: _buckets(t, longest, 97) for i, t in texts}
    s, t = Counter(b for x in found.values() for b in x), Counter(b for x in target for b in _buckets(x, longest, 97))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 97) / ((s[b] + 1) * (total_t + 97)))) for b in range(97)]
    want = {}
    for i, x in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in x)
        want[i] = (len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((i for i, text in texts if len(_buckets(text, 1, 97)) >= 20), key=lambda i: (-want[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(fit[: 40 * len(fit) // 100])}
    assert rank and got == {i: (*w, rank.get(i)) for i, w in want.items()}


def test_tables_without_rows_or_ids(spark, docs, no_docs):
    target = docs.select("text")
    assert resample(no_docs, target).count() == 0
    assert resample(docs, target.where("false")).count() == docs.count()
    nameless = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    ranks = [r["rank"] for r in resample(nameless.unionByName(docs), target, percent=50).collect() if r["rank"]]
    assert sorted(ranks) == list(range(1, len(ranks) + 1)) and ranks


@pytest.mark.parametrize("wanted", [1, 2, 500, 1999, 2000])
def test_cutoff_widens_a_bracket_that_misses(spark, wanted):
    # Most scores are tied, so a narrow bracket around the quantile can miss the place.
    rows = spark.range(2000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(700).alias("score"))
    key = F.struct((-F.col("score")).alias("down"), "id")
    want = sorted((-(i if i % 10 == 0 else 700), i) for i in range(2000))[wanted - 1]
    assert tuple(cutoff(rows, "score", key, wanted, spread=1e-6).first()["key"]) == want
