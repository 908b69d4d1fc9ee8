"""Align the tokens of two tokenizers over the same texts, and count which tokens meet.

Both tokenizers cut a text into stretches of bytes. Two tokens are linked
where their stretches overlap, and places where both have a cut divide a text
into groups that each side spells in its own way. The corpus-wide count of
each linked pair of ids then tells which token of the one vocabulary stands
for a token of the other.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.llm.tables import read, stored

# A cut here never separates what either tokenizer would join: no token holds a space behind anything else.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# How byte-level vocabularies split a text before they merge bytes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CHUNK = 1 << 20
_MEMO = 1 << 19
_PAIRS = 1 << 21


def _byte_level() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


class Encoder:
    """Ids of words that follow a space, and the bytes that each id stands for.

    Encoded words are kept one behind the other in ``ids``, so that a text is
    put together from the numbers of its words.
    """

    def __init__(self, pieces: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.pieces, self.encode = pieces, encode
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        # Whether no token holds a space behind anything but white space, so that words are encoded on their own.
        self.cuts = not any(re.search(r"\S ", p.decode("utf-8", "replace")) for p in pieces)
        # An id as text: within a group, at the end of its first side, and of its second.
        self.inner, self.last, self.closing = (np.array([f"{k}{mark}" for k in range(len(pieces))], dtype=object) for mark in ",|;")
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts, self.whole = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64), np.empty(0, dtype=bool)

    def learn(self, words: list[str]) -> None:
        """Add words; a word whose tokens don't give its bytes back isn't whole."""
        ids, piece = self.encode(words), self.pieces.__getitem__
        flat = np.array(list(chain.from_iterable(ids)), dtype=np.int64)
        starts = np.concatenate(([0], np.cumsum([len(i) for i in ids], dtype=np.int64)))
        texts = [f" {w}".encode("utf-8") for w in words]
        behind = np.concatenate(([0], np.cumsum(self.sizes[flat])))[starts]
        whole = np.diff(behind) == np.array([len(t) for t in texts], dtype=np.int64)
        if not whole.all() or b"".join(map(piece, flat.tolist())) != b"".join(texts):
            whole = np.array([b"".join(map(piece, i)) == t for i, t in zip(ids, texts)], dtype=bool)
        self.whole, self.ids = np.concatenate((self.whole, whole)), np.concatenate((self.ids, flat))
        self.starts = np.concatenate((self.starts, self.starts[-1] + starts[1:]))

    def tokens(self, words: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """(doc, id, start, end) of the tokens of numbered words; positions count bytes through all documents."""
        counts = self.starts[words + 1] - self.starts[words]
        behind = np.cumsum(counts)
        ids = self.ids[np.arange(behind[-1] if len(behind) else 0) + np.repeat(self.starts[words] - behind + counts, counts)]
        sizes = self.sizes[ids]
        end = np.cumsum(sizes)
        return pd.DataFrame({"doc": np.repeat(docs, counts), "id": ids, "start": end - sizes, "end": end})


class Aligner:
    """Two encoders and the words that both know."""

    def __init__(self, one: Encoder, other: Encoder):
        self.one, self.other, self.known = one, other, {}
        self.split = _CUT.split if one.cuts and other.cuts else lambda text: [text]

    def tokens(self, texts: list[str | None]) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Tokens of both sides; texts that either side doesn't give back whole have none."""
        split = [self.split(t) if t else [] for t in texts]
        if len(self.known) > _MEMO:
            self.known.clear()
            self.one.forget()
            self.other.forget()
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        for encoder in (self.one, self.other):
            encoder.learn(new)
        docs = np.repeat(np.arange(len(texts)), [len(w) for w in split])
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=len(docs))
        broken = np.bincount(docs[~(self.one.whole & self.other.whole)[words]], minlength=len(texts))[docs] > 0
        return tuple(e.tokens(words[~broken], docs[~broken]) for e in (self.one, self.other))


def byte_encoder(path: str) -> Encoder:
    """Of a byte-level BPE vocabulary in a ``tokenizers`` JSON file, whose ids are in the order of its merges.

    ``tiktoken`` reads the same vocabulary as ranks: the ids are the same, several times faster.
    """
    from tiktoken import Encoding

    of = _byte_level()
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["id"] for t in model["added_tokens"]}
    vocabulary = {k: piece for piece, k in model["model"]["vocab"].items()}
    pieces = [b"" if k in special else bytes(of[c] for c in vocabulary[k]) for k in range(len(vocabulary))]
    ranks = {piece: k for k, piece in enumerate(pieces) if piece}
    encode = Encoding(os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return Encoder(pieces, lambda texts: [encode(f" {t}") for t in texts])


def piece_encoder(path: str) -> Encoder:
    """Of a ``sentencepiece`` model, which puts the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [
        b"" if model.is_control(k) or model.is_unknown(k)
        else bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k)
        else model.id_to_piece(k).replace("▁", " ").encode("utf-8")
        for k in range(model.get_piece_size())
    ]
    return Encoder(pieces, lambda texts: model.encode(texts, num_threads=1))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """(a, b): row numbers of all tokens of ``a`` and ``b`` (doc, start) that share a byte.

    Tokens fill their documents, so of two that overlap the later start lies
    in the other token: each start looks up the other side's covering token.
    """
    a, b = a[["doc", "start"]].assign(a=np.arange(len(a))), b[["doc", "start"]].assign(b=np.arange(len(b)))
    forth, back = pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")
    again = a["start"].to_numpy()[back["a"].to_numpy()] == back["start"].to_numpy()  # found from both sides
    return pd.concat((forth[["a", "b"]], back.loc[~again, ["a", "b"]]), ignore_index=True)


def _spelled(sides: list[tuple[pd.DataFrame, Encoder]], ends: np.ndarray, docs: int) -> list[str]:
    """Per document its groups as ``a1,a2|b1;a3|b2,b3``."""
    order, doc, names = [], [], []
    for side, (tokens, encoder) in enumerate(sides):
        group = np.searchsorted(ends, tokens["end"])
        closes, ids = ends[group] == tokens["end"], tokens["id"].to_numpy()
        order.append(2 * group + side)
        doc.append(tokens["doc"])
        names.append(np.where(closes, encoder.last[ids] if side == 0 else encoder.closing[ids], encoder.inner[ids]))
    order = np.argsort(np.concatenate(order), kind="stable")
    names, at = np.concatenate(names)[order].tolist(), np.searchsorted(np.concatenate(doc)[order], np.arange(docs + 1)).tolist()
    return ["".join(names[s:e])[:-1] for s, e in zip(at, at[1:])]


def align(texts: list[str | None], aligner: Aligner) -> dict[str, Sequence]:
    """Alignment of each text: counts, groups, and how often each pair of ids is linked.

    A pair is one number: the first id times the size of the second vocabulary, plus the second id.
    """
    n, (a, b) = len(texts), aligner.tokens(texts)
    ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
    links = overlaps(a, b)
    doc, size = a["doc"].to_numpy()[links["a"]], len(aligner.other.pieces)
    every = len(aligner.one.pieces) * size
    keys, times = np.unique(doc * every + a["id"].to_numpy()[links["a"]] * size + b["id"].to_numpy()[links["b"]], return_counts=True)
    at, pairs, times = np.searchsorted(keys, np.arange(n + 1) * every), keys % every, times.astype(np.int32)
    closing = a["doc"].to_numpy()[np.searchsorted(a["end"], ends)]
    counts = {c: np.bincount(x, minlength=n) for c, x in (("n_a", a["doc"]), ("n_b", b["doc"]), ("n_groups", closing), ("n_links", doc))}
    return {
        **counts, "groups": _spelled([(a, aligner.one), (b, aligner.other)], ends, n),
        "pairs": [pairs[s:e] for s, e in zip(at, at[1:])], "times": [times[s:e] for s, e in zip(at, at[1:])],
    }


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of about ``_CHUNK`` characters; a longer text is a slice of its own."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text or "") > _CHUNK:
            yield slice(start, k)
            start, size = k, 0
        size += len(text or "")
    yield slice(start, len(texts))


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, pairs, times) for every row of ``docs``.

    Side a is the byte-level vocabulary in ``byte_path``, side b the piece
    model in ``piece_path``; both encode the text behind one space. ``groups``
    lists the ids between common cuts (``a1,a2|b1;a3|b2``), ``pairs`` the
    linked ids (a times the size of b's vocabulary, plus b) and ``times`` how
    often each is linked. Null and empty texts, and those that a tokenizer
    doesn't give back byte for byte, have no tokens. Rows may repeat and ids
    may be null; no rows give no rows. Both files must exist on every executor.
    """
    schema = pa.schema(
        [("id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
    )

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_encoder(byte_path), piece_encoder(piece_path))
        for b in batches:
            texts = b["text"].to_pylist()
            for part in _chunks(texts):
                found = align(texts[part], aligner)
                ids = b["id"].slice(part.start, part.stop - part.start)
                yield pa.record_batch([ids, *(pa.array(found[f.name], type=f.type) for f in list(schema)[1:])], schema=schema)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    return rows.mapInArrow(of, f"id bigint, {counts}, groups string, pairs array<bigint>, times array<int>")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """(pair, n, best): links of each pair in all rows of ``aligned``, and whether none of its b id's pairs has more."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = each.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    # An id has at most as many partners as the other vocabulary has ids.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % b_size)))


def link_support(aligned: DataFrame, counts: DataFrame, block_pairs: int = _PAIRS) -> DataFrame:
    """(row, n_best, count_sum): per ``row`` of ``aligned`` its links of best pairs, and the counts of all its links' pairs.

    Two vocabularies have a fixed number of pairs, however large the corpus.
    They are sent to the tasks in blocks of at most about ``block_pairs``, one after the other.
    """
    spark, blocks = aligned.sparkSession, max(1, math.ceil(counts.count() / block_pairs))
    sums = []
    for k in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k).toPandas().sort_values("pair")
        sent = spark.sparkContext.broadcast(tuple(block[c].to_numpy() for c in ("pair", "n", "best")))

        def of(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            pair, n, best = sent.value
            for b in batches:
                asked, times = (b[c].flatten().to_numpy() for c in ("pairs", "times"))
                at = np.minimum(np.searchsorted(pair, asked), max(0, len(pair) - 1))
                times = np.where(pair[at] == asked, times, 0).astype(np.int64) if len(pair) else np.zeros(len(asked), dtype=np.int64)
                behind = np.concatenate(([0], np.cumsum([len(x) for x in b["pairs"]], dtype=np.int64)))
                total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[behind])
                found = (total(times * best[at]), total(times * n[at])) if len(pair) else (np.zeros(len(b), dtype=np.int64),) * 2
                yield pa.record_batch([b["row"], *map(pa.array, found)], names=["row", "n_best", "count_sum"])

        found = aligned.select("row", "pairs", "times").mapInArrow(of, "row bigint, n_best bigint, count_sum bigint")
        sums.append(stored(found, "support"))
        sent.destroy()
    every = sums[0]
    for more in sums[1:]:
        every = every.unionByName(more)
    return every.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How all ``documents`` are cut by two public vocabularies in the folder ``tokenizers`` (default: ``TOKENIZER_DIR``)."""
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = aligned_tokens(read(spark, folder, "documents"), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups"), "aligned")
    counts = stored(pair_counts(aligned, len(piece_encoder(paths[1]).pieces)), "pairs")
    return aligned.join(link_support(aligned, counts), "row").select(
        F.col("id").alias("doc_id"), *_COUNTS, "n_best", "count_sum", "groups_sha256"
    )
