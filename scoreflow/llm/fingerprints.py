"""SimHash fingerprints of documents, their likeness, and a search by Hamming radius.

The terms of a text (pairs of neighbouring words) are hashed, and every hash
votes for or against each of 64 bits with the term's weight. The share of
equal bits estimates the angle between the weighted term vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.tables import read, stored

_VOTES = 1 << 16


def term_fingerprint(text: str) -> int:
    """64 signed votes of the text's terms, each weighted 1 + ln(occurrences).

    A text of one word has that word as its only term, a text without words
    the empty term, so every text has a fingerprint and equal texts share it.
    """
    joined = b" ".join(text.lower().encode("utf-8").split())
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)][1:] or [len(joined)]
    digest = xxhash.xxh3_64_intdigest
    hashes, times = np.unique(
        np.array([digest(joined[s:e]) for s, e in zip(starts, ends)], dtype="<u8"), return_counts=True
    )
    weight, votes = (1 + np.log(times)).astype(np.float32), np.zeros(64)
    for at in range(0, len(hashes), _VOTES):
        bits = np.unpackbits(hashes[at : at + _VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += weight[at : at + _VOTES] @ bits.astype(np.float32)
    return int(np.packbits(2 * votes > weight.sum(dtype=np.float64), bitorder="little").view("<u8")[0])


def likeness(a: int, b: int) -> float:
    """Cosine of the angle that the differing bits stand for; 0 from a right angle on."""
    return max(0.0, float(np.cos(np.pi * (a ^ b).bit_count() / 64)))


def followed(docs: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """All rows in (bucket, id) order, and behind each bucket the row that follows its last one.

    Buckets are ranges of ids. ``guest`` marks the extra rows; behind the last
    bucket comes the very first row. Ids may repeat; rows without an id come first.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(rows.approxQuantile("id", shares, 0.2 / buckets))) if shares else []
    bucket = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>"), lambda x: x < F.col("id")))
    bucket = F.greatest(bucket, F.lit(0)) if bounds else F.lit(0)
    key = F.coalesce("id", F.lit(-(1 << 63)))
    firsts = rows.groupBy(bucket.alias("bucket")).agg(F.min(key).alias("id")).orderBy("bucket").collect()
    at = F.array_position(F.array(*[F.lit(r["id"]) for r in firsts]).cast("array<bigint>"), key).cast("int")
    hosts = F.array(*[F.lit(firsts[k - 1]["bucket"]) for k in range(len(firsts))]).cast("array<int>")
    hosts = F.when(at > 0, F.array(F.element_at(hosts, at))).otherwise(F.array().cast("array<int>"))
    own = F.array(F.struct(bucket.alias("bucket"), F.lit(False).alias("guest")))
    guests = F.transform(hosts, lambda b: F.struct(b.alias("bucket"), F.lit(True).alias("guest")))
    spread = rows.select("id", "text", F.explode(F.concat(own, guests)).alias("to")).select("id", "text", "to.*")
    return spread.repartition(buckets, "bucket").sortWithinPartitions("bucket", "guest", "id", "text")


_EDITED = "doc_id string, n_chars bigint, edited_sha256 string, fp bigint, edited_fp bigint, near_edited double, near_next double"


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row against its edited text and the row behind it."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    last = None
    for b in batches:
        out = []
        for doc, text, bucket, guest in zip(b["id"], b["text"], b["bucket"], b["guest"]):
            if last is not None and last[2] == bucket and last[3] and guest:
                continue  # one row is enough behind the last
            fp = term_fingerprint(text)
            if last is not None and last[2] == bucket and not last[3]:
                moved = len(last[1]) // 4
                edited = last[1][: len(last[1]) - moved] + text[:moved]
                efp = term_fingerprint(edited)
                sha = hashlib.sha256(edited.encode("utf-8")).hexdigest()
                near = likeness(last[4], efp), likeness(last[4], fp)
                out.append((last[0], len(last[1]), sha, signed(last[4]), signed(efp), *near))
            last = (doc, text, bucket, guest, fp)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _EDITED.split(", ")])


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None) -> DataFrame:
    """Every text's fingerprint beside that of its edited form and of the next document.

    The edited text has the last quarter replaced by the beginning of the next
    document (ascending id; the first one follows the last). Null texts count
    as empty; repeated ids are ordered by text; a single document follows
    itself; an empty table gives an empty result; other columns are ignored.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Once in order, ids travel as text: pandas would turn a batch of numbers with a null into floats.
    rows = followed(docs, id_col, text_col, buckets).withColumn("id", F.col("id").cast("string"))
    return rows.mapInPandas(_compare, _EDITED).withColumn("doc_id", F.col("doc_id").cast("bigint"))


def within_radius(fps: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(fp, found): for each fingerprint ``fp`` of ``queries``, those of ``fps`` at most ``radius`` bits away.

    The 64 bits are cut into ``blocks``. At most ``radius`` blocks can differ,
    so two fingerprints in reach agree on all others: there is one table for
    every choice of agreeing blocks, permuted so that they lead, and a query
    looks up its leading bits in each. Both inputs are taken as distinct.
    """
    if not 0 <= radius < blocks:
        raise ValueError("more blocks than differing bits are needed")
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in kept)
        masks.append(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint"))
    lead = lambda df, name: df.select(F.col("fp").alias(name), F.posexplode(F.array(*masks)).alias("table", "mask")).select(
        name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("lead")
    )
    met = lead(queries.select("fp").distinct(), "fp").join(lead(fps.select("fp").distinct(), "found"), ["table", "lead"])
    return met.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("found"))) <= radius).select("fp", "found").distinct()


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and their edited texts, and how alike they are.

    For documents whose id is divisible by 100, ``n_within_radius`` counts the
    documents whose fingerprint is at most three bits away, themselves included.
    """
    seen = stored(compare_with_edits(read(spark, folder, "documents")), "fingerprints")
    counts = seen.groupBy("fp").agg(F.count("*").alias("copies"))
    asked = seen.where("doc_id % 100 = 0").select("fp").distinct()
    reach = within_radius(seen.select("fp"), asked).join(counts.withColumnRenamed("fp", "found"), "found")
    reach = reach.groupBy("fp").agg(F.sum("copies").alias("n_within_radius"))
    digits = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return seen.withColumn("asked", F.when(F.col("doc_id") % 100 == 0, F.struct("fp"))).join(
        reach.select(F.struct("fp").alias("asked"), "n_within_radius"), "asked", "left"
    ).select(
        "doc_id", "n_chars", "edited_sha256", digits("fp").alias("fingerprint"),
        digits("edited_fp").alias("edited_fingerprint"), "near_edited", "near_next", "n_within_radius",
    )
