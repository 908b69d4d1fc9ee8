"""Mix text sources to target weights, as fixed-length blocks of words dealt to output shards.

Each source's documents are laid end to end in a seeded order and cut into
blocks. The mix is a numbered row of slots; a pseudorandom permutation deals
every source's slots to the output shards, so the source counts of a shard
are a multinomial draw (without replacement: over all shards each source
gets exactly its share). A slot finds its block by the source's own
permutation of block numbers, a new one for each pass over the source.
Each document is then cut at the bounds of its blocks, and every piece goes
to the slots of its block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.llm.tables import dealt_out, read, stored

_ROUNDS = 12
_SLOTS_A_ROW = 1 << 13
_WORD, _SPACE = r"[^\x20\x09-\x0D]++", r"[\x20\x09-\x0D]*+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def cut(text: Column, first: Column, words: int) -> Column:
    """``text`` in pieces of ``words`` words, the first one of ``first``; put together they are the text again."""
    head = F.concat(F.lit(f"^{_SPACE}(?:{_WORD}{_SPACE}){{1,"), first.cast("string"), F.lit("}+"))
    return F.regexp_extract_all(text, F.concat(head, F.lit(f"|(?:{_WORD}{_SPACE}){{1,{words}}}+")), F.lit(0))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """``index`` (0 to n - 1) under a pseudorandom permutation chosen by ``key``.

    Each round pairs every index with one other and swaps the pair or not, by
    a hash that both see alike; that permutes any number of indexes.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(turn, *key) % n - x, n)
        return F.when(F.xxhash64(F.greatest(x, other), turn, *key) % 2 == 0, other).otherwise(x)

    # Never null, and saying so spares Spark a check that would run all rounds again.
    return F.coalesce(F.aggregate(F.array(*[F.lit(r) for r in range(_ROUNDS)]), index.cast("bigint"), swap), F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``place`` and ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` of all words. Nobody gets more than ``limit`` times its size; the
    excess goes to the others by weight. That is one common level, target =
    level x weight, below all limits: sources are passed in the order in which
    a rising level would meet their limit, and the first that stays below it
    tells the level.
    """
    everything = Window.partitionBy()  # one row per source, not per document
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    placed = sizes.withColumn("place", F.row_number().over(ordered) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("place", F.lit(len(weights))) + 1)
    )
    most = limit * F.col("source_size")
    rising = everything.orderBy(most / F.col("weight"), "place")
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    met = placed.withColumn("level", left / F.sum("weight").over(after)).withColumn("meets", most / F.col("weight"))
    level = F.min_by(F.when(F.col("level") <= F.col("meets"), F.col("level")), F.when(F.col("level") <= F.col("meets"), F.struct("meets", "place")))
    return met.withColumn("common", level.over(everything)).select(
        "source", "source_size", "place", F.coalesce(F.least(F.col("common") * F.col("weight"), most), most).alias("target")
    )


def laid_out(rows: DataFrame) -> DataFrame:
    """(row, id, source, size, start): where each document begins in its source's row of words.

    Sources are dealt into buckets by a hash of the id (without one, of the
    text), about as many as a bucket has rows, so that a source of any size is
    summed up in parts.
    """
    buckets = max(1, math.isqrt(rows.count()))
    sized = rows.select("row", "id", "source", "size", "print").withColumn(
        "bucket", F.pmod(F.xxhash64(F.coalesce("id", "print")), F.lit(buckets))
    )
    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.struct("source", "bucket").alias("part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "bucket").orderBy("id", "size", "print", "row")
    local = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sized.withColumn("local", local)
        .withColumn("part", F.struct("source", "bucket"))
        .join(offsets, "part")
        .select("row", "id", "source", "size", (F.col("local") + F.col("offset")).alias("start"))
    )


def mixed_blocks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    limit: float = 2.0,
    block_words: int = 64,
    shard_blocks: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """The text of each block of the mix, document by document.

    One row for every piece of a document in a block that the mix takes:
    ``shard`` and ``slot`` of the block in the mix, ``place`` and ``block`` of
    the block in its source, ``at`` (from 0) for the piece's first word in the
    block, ``id``, ``first_word`` (from 0) and ``words`` for its words in the
    document, and ``text``, which keeps the white space around them; and one
    row with a null ``shard`` for every piece left out, so that each document
    occurs. ``size``, ``source_size`` and ``target`` repeat the figures of the
    document and its source; ``row`` tells rows of ``docs`` apart, whatever
    their ids. A block is taken at most ``limit`` times, rounded up. Null and
    empty texts have no words and are never taken; a null source is one of its
    own; the same rows and seed give the same mix; no rows give no mix.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("bigint").alias("id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(text).alias("size"),
            F.xxhash64(text).alias("print"),
            text.alias("text"),
        ),
        "rows",
    )
    laid = stored(laid_out(keyed), "laid-out")
    sizes = laid.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, share, limit)
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0)
    plan = plan.withColumn("blocks", blocks.cast("bigint")).withColumn("slots", slots.cast("bigint"))
    until = Window.partitionBy().orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(
        plan.withColumn("slots_before", F.coalesce(F.sum("slots").over(until), F.lit(0))).withColumn("all_slots", F.sum("slots").over(Window.partitionBy())),
        "plan",
    )
    rows = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / _SLOTS_A_ROW)))
    parts = dealt_out(plan.where("slots > 0").withColumn("part", rows), "place", "part")
    turns = F.sequence(F.col("part") * _SLOTS_A_ROW, F.least("slots", (F.col("part") + 1) * _SLOTS_A_ROW) - 1)
    dealt = parts.withColumn("turn", F.explode(turns))
    slot = permuted(F.col("slots_before") + F.col("turn"), F.col("all_slots"), F.lit(seed))
    block = permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("place"), F.floor(F.col("turn") / F.col("blocks")))
    dealt = dealt.select("place", block.alias("block"), slot.alias("slot")).groupBy("place", "block").agg(F.collect_list("slot").alias("slots"))
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    spread = F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))
    figures = plan.select(F.col("source").alias("of"), "place", "source_size", "target")
    pieces = laid.join(figures, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", F.explode(spread))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    piece = F.struct("block", (begin - F.col("block") * block_words).alias("at"), (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"), "slots")
    # Collected per document, so that the texts themselves are shuffled only once.
    placed = (
        pieces.join(dealt.hint("merge"), ["place", "block"], "left")  # made from a few rows, it looks small enough to broadcast
        .groupBy("row", "place", "size", "source_size", "target")
        .agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    )
    texts = cut(F.col("text"), block_words - F.col("pieces")[0]["at"], block_words)
    return (
        keyed.select("row", "id", "text")
        .join(placed, "row")
        .select("row", "id", "place", "size", "source_size", "target", F.inline(F.arrays_zip("pieces", texts)).alias("piece", "text"))
        .select("*", F.explode_outer(F.when(F.col("size") > 0, F.col("piece.slots"))).alias("slot"))
        .select(
            F.floor(F.col("slot") / shard_blocks).alias("shard"), "slot", "place", "piece.block", "piece.at", "id", "piece.first_word",
            "piece.words", F.coalesce("text", F.lit("")).alias("text"), "size", "source_size", "target", "row",
        )
    )


def mixed_texts(blocks: DataFrame) -> DataFrame:
    """(shard, slot, at, doc_id, text): the mix itself; a slot's texts in the order of ``at`` fill its block."""
    return blocks.where("slot IS NOT NULL").select("shard", "slot", "at", F.col("id").alias("doc_id"), "text")


def taken_words(blocks: DataFrame) -> DataFrame:
    """Per document of ``mixed_blocks``: its words and its source's, the target, and the words that the mix has of it."""
    return blocks.groupBy("row", F.col("id").alias("doc_id"), "size", "source_size", "target").agg(
        F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), word_count(F.col("text")))), F.lit(0)).alias("taken")
    ).select("doc_id", "size", "source_size", "target", "taken")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of all ``documents`` a mix of the sources by weight takes."""
    return taken_words(mixed_blocks(read(spark, folder, "documents")))
