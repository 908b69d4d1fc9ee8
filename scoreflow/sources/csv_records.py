"""CSV records read by byte ranges, line breaks inside quotes included.

Spark's own reader gives a file whose quoted fields hold line breaks to one
task. Here tasks read lines of byte ranges instead. A line break ends a
record only if an even number of quotes comes before it, so a first pass
counts the quotes of every range, and running sums over these counts tell
which ranges start inside a quoted field. The second pass joins lines to
records; what crosses the end of a range is put together afterwards.

Fields that hold quotes must be quoted themselves, with inner quotes doubled,
as CSV writers do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE = ["file", "start"]
PIECE = ["file", "start", "is_first", "opens", "closes", "text"]
PIECE_SCHEMA = "file bigint, start bigint, is_first boolean, opens boolean, closes boolean, text string"


def _steady_session(spark: SparkSession) -> SparkSession:
    """A session with the given one's settings that cuts files alike however many executors there are."""
    steady = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            steady.conf.set(name, value)
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        steady.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return steady


def _lines(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """Every line with its file, the start of its byte range, and whether it holds an odd number of quotes."""
    value = F.make_valid_utf8("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    return (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).alias("odd"),
            value.alias("text"),
        )
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in file order, joined to records; a record cut by the end of a range comes out in pieces.

    ``opens`` and ``closes`` tell whether a piece holds the record's start and
    end, ``is_first`` whether the record is its file's first.
    """
    at, inside, held, is_first, opens = None, False, [], False, True
    for batch in batches:
        files, starts, odd, begun = (batch.column(c).to_numpy(zero_copy_only=False) for c in (*RANGE, "odd", "inside"))
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(files)]):
            if low == high:
                continue
            here, joined = (int(files[low]), int(starts[low])), []
            heads_file = here != at and here[1] == 0
            if here != at:
                if held:
                    joined.append((*at, is_first, opens, False, "\n".join(held)))
                at, inside, held, is_first, opens = here, bool(begun[low]), [], False, not begun[low]
            after = (np.cumsum(odd[low:high]) + inside) % 2 == 1
            before = np.concatenate([[inside], after[:-1]])
            inside = bool(after[-1])
            texts = batch.column("text").slice(low, high - low)
            for i in np.flatnonzero(before | after).tolist():
                if not before[i]:
                    is_first, opens = heads_file and i == 0, True
                held.append(texts[i].as_py())
                if not after[i]:
                    joined.append((*at, is_first, opens, True, "\n".join(held)))
                    held = []
            if joined:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*joined)], names=PIECE)
            alone = texts.filter(pa.array(~(before | after)))
            if len(alone):
                same, true = np.zeros(len(alone), np.int64), np.ones(len(alone), bool)
                first = ~true
                first[0] = heads_file and not after[0]
                columns = [pa.array(c) for c in (same + at[0], same + at[1], first, true, true)]
                yield pa.RecordBatch.from_arrays([*columns, alone], names=PIECE)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*at, is_first, opens, False, "\n".join(held))], names=PIECE)


def read_records(spark: SparkSession, paths: list[str], encoding: str = "UTF-8") -> DataFrame:
    """The text of every record of the files, without their first ones, the headers.

    ``encoding`` must write line breaks and quotes as ASCII does. One row per
    byte range that cuts a record passes through the driver.
    """
    lines = _lines(_steady_session(spark), paths, encoding)
    so_far = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = lines.groupBy(*RANGE).agg(F.count_if("odd").alias("odd")).withColumn("all", F.sum("odd").over(so_far))
    inside = (F.col("all") - F.col("odd")) % 2 == 1
    cut = ranges.select(*RANGE, inside.alias("inside")).where(inside | (F.col("all") % 2 == 1)).collect()
    if not cut:
        whole = lines.withColumn("inside", F.lit(False)).mapInArrow(_pieces, PIECE_SCHEMA)
        return whole.where("NOT is_first").select("text")

    known = F.broadcast(lines.sparkSession.createDataFrame(cut, "file bigint, start bigint, inside boolean"))
    marked = lines.join(known, RANGE, "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    whole = marked.mapInArrow(_pieces, PIECE_SCHEMA).where("opens AND closes")
    pieces = lines.join(known, RANGE).mapInArrow(_pieces, PIECE_SCHEMA).where("NOT (opens AND closes)")
    # At most two pieces a range: the end of an earlier record, then the start of one.
    in_file = Window.partitionBy("file").orderBy("start", "opens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mended = (
        pieces.withColumn("record", F.count_if("opens").over(in_file))
        .groupBy("file", "record")
        .agg(F.bool_or("is_first").alias("is_first"), F.sort_array(F.collect_list(F.struct("start", "opens", "text"))).alias("parts"))
        .select("is_first", F.array_join("parts.text", "\n").alias("text"))
    )
    return whole.select("is_first", "text").unionByName(mended).where("NOT is_first").select("text")
