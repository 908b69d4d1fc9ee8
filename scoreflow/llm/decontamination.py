"""Find passages of test sets in training documents.

Every run of 13 words of a test item is a pattern. One Aho-Corasick automaton
over all patterns reads each document once, in the normalised form, and the
words it hits are mapped back to positions in the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.tables import read

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOUND = "id string, n_words bigint, runs array<struct<first:int,last:int>>, item_ids array<string>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_NORMAL).split()


def _key(words: list[bytes]) -> str:
    # One character a byte: patterns and texts only have to agree with each other.
    return f" {b' '.join(words).decode('latin-1')} "


def automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton | None:
    """Of all windows of ``items`` (item id, text); a window's value is (words, ids of its items)."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at : at + window]
            ids = owners.setdefault(_key(part), (len(part), set()))[1]
            if item_id is not None:
                ids.add(item_id)
    if not owners:
        return None
    machine = ahocorasick.Automaton()
    for key, value in owners.items():
        machine.add_word(key, value)
    machine.make_automaton()
    return machine


def scan(machine: ahocorasick.Automaton | None, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
    """Which words lie inside an occurrence of a window, and the items hit."""
    edges, ids = np.zeros(len(words) + 1, dtype=np.int64), set()
    if machine is None or not words:
        return edges[:-1] > 0, ids
    key, spaces = _key(words), None
    for end, (size, owners) in machine.iter(key):
        if spaces is None:
            spaces = np.flatnonzero(np.frombuffer(key.encode("latin-1"), dtype=np.uint8) == 32)
        after = int(np.searchsorted(spaces, end))
        edges[after - size] += 1
        edges[after] -= 1
        ids |= owners
    return np.cumsum(edges)[:-1] > 0, ids


def _scanner(block, window: int, last: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = automaton(block.value, window)
        for b in batches:
            out = []
            for doc, text, runs, ids in zip(b["id"], b["text"], b["runs"], b["item_ids"]):
                words = normal_words(text)
                hit, found = scan(machine, words)
                for r in runs:
                    hit[r["first"] : r["last"] + 1] = True
                turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).tolist()
                now = [{"first": s, "last": e - 1} for s, e in zip(turns[::2], turns[1::2])]
                if last and now:
                    at = [m.span() for m in _WORD.finditer(text)]
                    now = [r | {"start": at[r["first"]][0], "end": at[r["last"]][1]} for r in now]
                out.append((doc, len(words), now, sorted(found.union(ids)), text))
            frame = pd.DataFrame(out, columns=["id", "n_words", "runs", "item_ids", "text"])
            yield frame.drop(columns="text") if last else frame

    return of


def find_test_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """(id, n_words, runs, item_ids) for every row of ``docs``.

    A run holds the first and last word (from 0) of a stretch of hit words and
    its ``start`` and ``end`` in the original text (code points, end exclusive).
    ``item_ids`` are the items with an occurring window, sorted as text. An
    item of fewer words than ``window`` is one window; an item without words
    never occurs; an item without an id marks words but is not listed. Null
    texts have no words; a repeated row is judged each time. Test items are sent to the tasks in blocks of about
    ``block_bytes``, one automaton each, and every block reads all documents.
    """
    spark = docs.sparkSession
    tests = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    rows = docs.select(
        F.col(id_col).cast("bigint").cast("string").alias("id"),  # as text, a null doesn't turn its batch into floats
        F.col(text_col).alias("text"),
        F.expr("CAST(array() AS array<struct<first:int,last:int>>)").alias("runs"),
        F.expr("CAST(array() AS array<string>)").alias("item_ids"),
    )
    for k in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        last = k == blocks - 1
        schema = _FOUND.replace("last:int>", "last:int,start:int,end:int>") if last else f"{_FOUND}, text string"
        block = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in part])
        rows = rows.mapInPandas(_scanner(block, window, last), schema)
    return rows.withColumn("id", F.col("id").cast("bigint"))


def contamination(found: DataFrame) -> DataFrame:
    """Per document the counts of hit words and items; contaminated from a twentieth of its words on."""
    n_hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all ``documents`` hold passages of the ``benchmark`` items, and how much of them."""
    return contamination(find_test_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark")))
