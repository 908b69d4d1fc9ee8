"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints of 64 bits link when few bits differ. Candidates come from an
inverted index over positional bytes: two fingerprints that differ in d bits
share at least 8 - d of their 8 bytes. One posting per single byte would
join every 256th fingerprint with every other, so a posting carries several
positions at once, chosen so that any 8 - d shared bytes include all bytes
of at least one posting. The pairs of a posting are tallied on their shared
bytes, and those with enough of them are verified on their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.components import connected_components
from scoreflow.llm.tables import read, stored

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEED = 42
# Rows whose bits are unpacked at a time, so that a very long text needs no more memory.
_UNPACK = 1 << 16


def shingle_hashes(text: str | None, words_each: int) -> np.ndarray:
    """XXH64 of every run of ``words_each`` words, repeats included.

    Words are separated by ASCII white space, A-Z is lower-cased. A text of
    fewer words is one shingle; a text without words has none.
    """
    joined = b" ".join((text or "").encode("utf-8").translate(_LOWER).split())
    if not joined:
        return np.empty(0, dtype=np.uint64)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][words_each - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[s:e], _SEED) for s, e in zip(starts, ends)], dtype=np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Bit i is 1 if it is set in over half the hashes; no hashes give 0."""
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _UNPACK):
        part = hashes[at : at + _UNPACK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp): the fingerprint of every row as a signed 64-bit integer."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = [fingerprint(shingle_hashes(t, shingle_words)) for t in b["text"]]
            yield pd.DataFrame({"id": b["id"], "fp": np.array(fp, dtype=np.uint64).view(np.int64)})

    # Ids as text: pandas would turn a batch of numbers with a null into floats.
    rows = docs.select(F.col(id_col).cast("bigint").cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(of, "id string, fp bigint").withColumn("id", F.col("id").cast("bigint"))


def posting_masks(max_bits: int) -> list[int]:
    """Byte masks of which one at least is free of any ``max_bits`` differing bytes.

    Each leaves out one byte more than may differ; masks are added greedily
    until every choice of differing bytes is left out by one of them.
    """
    left_out = min(max_bits + 1, 7) if max_bits else 0
    todo = set(combinations(range(8), max_bits))
    masks = []
    while todo:
        best = max(combinations(range(8), left_out), key=lambda c: len(todo.intersection(combinations(c, max_bits))))
        todo -= set(combinations(best, max_bits))
        mask = sum(0xFF << 8 * i for i in range(8) if i not in best)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _links(found: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Edges that connect what is linked among ``found``, at most one for each member."""
    differ = found[:, None] ^ found[None, :]
    shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2)
    linked = (shared >= 8 - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
    new = np.ones(len(found), dtype=bool)
    for first in range(len(found)):
        if not new[first]:
            continue
        new[first], front = False, [first]
        while front:
            at = front.pop()
            for to in np.flatnonzero(linked[at] & new).tolist():
                new[to] = False
                front.append(to)
                yield int(found[at]), int(found[to])


def fingerprint_links(distinct: DataFrame, max_bits: int, block: int = 512) -> DataFrame:
    """(u, v): edges that connect all fingerprints ``fp`` within ``max_bits`` of each other.

    A posting longer than ``block`` is dealt into blocks that meet in pairs,
    each pair a row of its own, so no task holds a whole posting.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be 0 to 6: beyond that no positional byte is sure to be shared")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            edges = [e for found in b["found"] for e in _links(np.sort(np.asarray(found, dtype=np.int64)), max_bits)]
            yield pd.DataFrame(edges, columns=["u", "v"], dtype=np.int64)

    masks = F.array(*[F.lit(m).cast("bigint") for m in posting_masks(max_bits)])
    postings = distinct.select("fp", F.posexplode(masks).alias("posting", "mask")).select(
        "fp", "posting", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes")
    )
    sizes = postings.groupBy("posting", "bytes").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    return (
        postings.join(sizes, ["posting", "bytes"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("posting", "bytes", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fp").alias("found"))
        .where(F.size("found") > 1)
        .select("found")
        .mapInPandas(link, "u bigint, v bigint")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id that can be reached over links of at most ``max_bits`` differing bits.
    Null and empty texts have fingerprint zero and link like any other. Equal
    texts share one fingerprint, so a group of copies counts once in the
    search however large it is. A repeated row is returned as often as it
    occurs; an empty table gives an empty result; other columns are ignored.
    """
    fps = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(fps.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select(F.struct("fp").alias("key"), "component_id")
    return fps.withColumn("key", F.struct("fp")).join(labels, "key").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, at most three bits apart."""
    return near_duplicates(read(spark, folder, "documents"))
