"""Write pages as WARC archives and read archives back in parallel byte ranges.

Every record is a gzip member of its own.  A reading task takes a byte range
of a file and looks for the first bytes of a gzip member.  Those bytes also
turn up inside compressed data by chance, so a candidate counts only if it
inflates to a WARC header.  A task owns the records that start in its range
and reads the last one past the end of it.

Archives are files in a folder that all executors share.  Tasks reach it
through pyarrow's file systems, since Spark itself writes no binary files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GZIP_START = b"\x1f\x8b\x08"
_BLOCK = 1 << 16
_ID = "<urn:page:{}>"
FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or path, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def plan_records(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` with payload_digest and refers_to, the page a repeated payload revisits.

    Of the pages with one payload of at least ``min_bytes`` bytes, that with
    the largest page_id keeps it.  A null html is an empty payload.  A page_id
    that comes twice with one payload is written twice as a response.
    """
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("payload_digest"))
    small = marked.where(F.octet_length("html") >= min_bytes).select("page_id", "payload_digest")
    best = small.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (small.join(best.where("n > 1"), "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to").distinct())
    return marked.join(revisits, F.col("page_id").eqNullSafe(F.col("_id"))
                       & (F.col("payload_digest") == F.col("_digest")), "left").drop("_id", "_digest")


def encode_record(page_id, url, html: str, digest: str, refers_to, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit has the HTTP header but no body."""
    body = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + body
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_ID.format('' if page_id is None else page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_ID.format(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records below ``folder``, one file per partition: path and size of each.

    Every attempt of a task writes a file of its own, and only those of
    attempts that succeeded are listed, so a lost executor leaves no half file
    in the result.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        path, size, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "payload_digest", "refers_to")]
            for row in zip(*columns, strict=True):
                if out is None:
                    system.create_dir(base, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                size += out.write(encode_record(*row, date))
        if out is not None:
            out.close()
            yield pa.record_batch({"path": pa.array([path.rsplit("/", 1)[1]]), "size": pa.array([size], pa.int64())})

    return records.mapInArrow(run, "path string, size long").checkpoint()


def _inflate(file, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``at``, and where the member ends."""
    unpacker, parts, first = zlib.decompressobj(31), [], True
    while not unpacker.eof:
        data = file.read_at(_BLOCK, at)
        if not data:
            return None
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        at += len(data) - len(unpacker.unused_data)
        if first and not parts[0].startswith(b"WARC/"):
            return None
        first = False
    return b"".join(parts), at


def read_range(file, start: int, stop: int) -> Iterator[bytes]:
    """The records that start in a byte range of an archive."""
    at = start
    while at < stop:
        data = file.read_at(min(_BLOCK, stop - at) + len(GZIP_START) - 1, at)
        found = data.find(GZIP_START)
        if found < 0:
            at += max(1, len(data) - len(GZIP_START) + 1)
            continue
        at += found
        record = _inflate(file, at)
        if record:
            yield record[0]
            at = record[1]
        else:
            at += 1


def _id(value: str | None) -> int | None:
    found = re.search(r"-?\d+", value or "")
    return int(found[0]) if found else None


def parse_record(record: bytes) -> tuple[dict, bytes]:
    """The fields of a record and its payload, which is empty for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    kind = named["WARC-Type"]
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(named["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": _id(named["WARC-Record-ID"]), "url": named.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": _id(named.get("WARC-Refers-To"))}, payload


def read_archives(files: DataFrame, folder: str, split_bytes: int = 1 << 22, payload: bool = True) -> DataFrame:
    """One row per record of the archives that ``files`` lists by path and size.

    ``payload`` adds the page's bytes.  A file is read by one task for every
    ``split_bytes`` bytes.
    """
    ranges = files.where("size > 0").select("path", "size", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    schema = FIELDS + ", payload binary" * payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, held = [], 0
                with system.open_input_file(f"{base}/{path}") as file:
                    for record in read_range(file, start, min(size, start + split_bytes)):
                        fields, body = parse_record(record)
                        rows.append(fields | {"payload": body} if payload else fields)
                        held += len(body) if payload else 100
                        if held > 1 << 22:
                            yield _batch(rows, payload)
                            rows, held = [], 0
                yield _batch(rows, payload)

    tasks = max(1, ranges.count())
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, schema)


def _batch(rows: list[dict], payload: bool) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payload else {})
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
