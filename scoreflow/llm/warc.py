"""Write pages as WARC archives and read archives back in parallel.

An archive is a row of gzip members, one record each. Reading is split by byte
ranges: a task looks for the gzip magic in its range, accepts a candidate only
if it decompresses to the start of a WARC record, and owns the records that
begin inside the range, however far the last one reaches beyond it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.tables import dealt_out, new_folder, read, stored

_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 16
_RECORD = "<urn:record:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that only names the record it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_RECORD.format(record_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_RECORD.format(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    text_col: str = "html",
    least_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row below ``folder``; returns the files (path, length).

    Of equal payloads of at least ``least_revisit_bytes``, the row with the
    largest id is stored as a response and the others, those without an id
    included, as revisits of it; rows that repeat that id are responses too,
    and so are all rows of a payload that no row with an id has. Null texts are empty payloads, a
    null url leaves the record without one, no rows give no files. A task
    that runs twice writes two files; only the one listed counts.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    kept = rows.groupBy("digest").agg(F.max("id").alias("kept")).select(F.struct("digest").alias("key"), "kept")
    repeats = ~F.col("kept").eqNullSafe(F.col("id")) & (F.octet_length("payload") >= least_revisit_bytes)
    planned = rows.withColumn("key", F.struct("digest")).join(kept, "key").select(
        F.col("id").cast("string"), "url", "payload", F.when(repeats, F.col("kept")).cast("string").alias("refers_to")
    )  # ids as text: pandas would turn a batch of numbers with a null into floats

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        out, length = None, 0
        for b in batches:
            for id_, url, payload, refers_to in zip(b["id"], b["url"], b["payload"], b["refers_to"]):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                member = record(id_, url, bytes(payload), refers_to, date)
                out.write(member)
                length += len(member)
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [length]})

    return stored(planned.mapInPandas(write, "path string, length bigint"), "warc-files")


def _member(file, at: int, size: int) -> tuple[bytes, int] | None:
    """The decompressed gzip member at ``at`` and its end; None if it is damaged or cut off."""
    unzip, out = zlib.decompressobj(31), []
    while not unzip.eof:
        part = file.read_at(min(_STEP, size - at), at) if at < size else b""
        if not part:
            return None
        try:
            out.append(unzip.decompress(part))
        except zlib.error:
            return None
        at += len(part)
    return b"".join(out), at - len(unzip.unused_data)


def _starts_record(file, at: int, size: int) -> bool:
    try:
        return zlib.decompressobj(31).decompress(file.read_at(min(512, size - at), at), 5) == b"WARC/"
    except zlib.error:
        return False


def records_in(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """Records that begin in ``[start, end)`` of an open archive of ``size`` bytes."""
    at, block, base = start, b"", start
    while at < end:
        found = block.find(_MAGIC, at - base)
        if found < 0:
            at = max(at, base + len(block) - len(_MAGIC) + 1)
            block, base = file.read_at(min(_STEP * 16, size - at), at), at
            if len(block) < len(_MAGIC):
                return
            found = block.find(_MAGIC)
            if found < 0:
                at = base + len(block) - len(_MAGIC) + 1
                if base + len(block) >= size:
                    return
                continue
        at = base + found
        if at >= end:
            return
        member = _member(file, at, size) if _starts_record(file, at, size) else None
        if member:
            yield member[0]
            at = member[1]
            if at > base + len(block):
                block, base = b"", at
        else:
            at += 1


def parse_record(data: bytes) -> dict:
    """Type, ids, url, digest, full payload length and payload (null for a revisit) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
    content = rest[: int(fields.get("Content-Length", 0))]
    http, _, payload = content.partition(b"\r\n\r\n")
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    number = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>$", fields.get(name, ""))) else None
    revisit = fields.get("WARC-Type") == "revisit"
    return {
        "id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields.get("WARC-Type"),
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(told[1]) if revisit and told else len(payload),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


_PARSED = "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def read_archives(files: DataFrame, payloads: bool = True, range_bytes: int = 8 << 20) -> DataFrame:
    """All records of ``files`` (path, length), read by ranges of ``range_bytes``.

    The digest of a response is taken from the payload as read, that of a
    revisit from its header. Damaged members and a record cut off at the end
    of a file are left out. Without ``payloads`` the payload column is left out.
    """
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint"))).alias("start"))
    schema = _PARSED + (", payload binary" if payloads else "")
    columns = [c.split()[0] for c in schema.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, length, start in zip(b["path"], b["length"], b["start"]):
                files_, name = fs.FileSystem.from_uri(path)
                with files_.open_input_file(name) as file:
                    found, held = [], 0
                    for data in records_in(file, start, min(start + range_bytes, length), length):
                        found.append(parse_record(data))
                        held += len(data)
                        if held > range_bytes:
                            yield _frame(found, columns)
                            found, held = [], 0
                    yield _frame(found, columns)

    return dealt_out(ranges, "path", "start").mapInPandas(scan, schema)


def _frame(found: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=columns, dtype=object).astype({"id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and list the records that the archives hold."""
    files = write_archives(read(spark, folder, "pages"), new_folder(spark, "warc"))
    return read_archives(files, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
