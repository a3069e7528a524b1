"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A shard is a file of records, each framed as

    length of the data (8 bytes), masked CRC-32C of the length (4),
    data, masked CRC-32C of the data (4)

in little-endian order, which common training loaders read.  The data of a record is
the document's id (8 bytes), a flag for a null id (4) and its token ids, 2 bytes each
if the vocabulary allows, else 4.  Beside each shard lies its index: for every record
its place in the file, its size and the number of tokens before it in the shard, 8
bytes each.  The table ``shards`` lists the files of one run in order.

Shards are files in a folder that all executors share.  Tasks reach it through
pyarrow's file systems, since Spark itself writes no binary files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.checksums import crc32c, masked
from tillroll.llm.textbytes import slices, utf8
from tillroll.llm.warc import open_folder
from tillroll.llm.word_ids import encoder

END_OF_TEXT = 0
_SLICE, _READ = 6 << 20, 1 << 22
_HEAD, _DATA = "<QI", "<qI"
_ENTRY = np.dtype([("at", "<i8"), ("size", "<i8"), ("before", "<i8")])
SHARDS = "number long, file string, width int, records long, tokens long"
ENTRIES = "file string, width int, at long, size long, start long"


def frame(records: list[bytes]) -> list[bytes]:
    """Records with their lengths and checksums."""
    lengths = [struct.pack("<Q", len(r)) for r in records]
    heads, tails = masked(crc32c(lengths)).tolist(), masked(crc32c(records)).tolist()
    return [b"".join((n, struct.pack("<I", h), r, struct.pack("<I", t)))
            for n, h, r, t in zip(lengths, heads, records, tails, strict=True)]


def unframe(framed: list[bytes]) -> list[bytes]:
    """The data of framed records; a wrong length or checksum is an error."""
    records = [f[struct.calcsize(_HEAD):-4] for f in framed]
    if frame(records) != framed:
        raise ValueError("a token record is damaged")
    return records


def write_shards(docs: DataFrame, tokenizer_file: str, folder: str, shards: int | None = None) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text) below ``folder``; returns the list of shards.

    Documents are in ascending order of doc_id, null first, within and across
    shards.  Each one's ids end with id 0; a null or empty text is that id alone.
    Every row is written, repeated ones too, rows with one doc_id in the order of
    a hash of their text.  Long texts are encoded whole.  Columns besides these two are
    ignored, and an empty table gives an empty list.

    ``shards`` is their number, by default that of the partitions of ``docs``.
    Every attempt of a task writes files of its own, and only those of attempts that
    succeeded are listed, so a lost executor leaves no half file in the result.
    """
    count = shards or docs.select(F.spark_partition_id().alias("p")).distinct().count() or 1
    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        width = 2 if len(words.edge) <= 1 << 16 else 4
        system, base = open_folder(folder)
        name, out, at, tokens, entries = f"{uuid.uuid4().hex}.tokens", None, 0, 0, []
        for batch in batches:
            _, ends = utf8(batch.column("text"))
            for first, last in slices(ends, _SLICE):
                if out is None:
                    system.create_dir(base, recursive=True)
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                part = batch.slice(first, last - first)
                encoded = [np.append(ids, END_OF_TEXT).astype(f"<u{width}") for ids in words.encode(part.column("text"))]
                records = frame([struct.pack(_DATA, i or 0, i is None) + ids.tobytes() for i, ids in
                                 zip(part.column("doc_id").to_pylist(), encoded, strict=True)])
                for record, ids in zip(records, encoded, strict=True):
                    entries.append((at, len(record), tokens))
                    at += len(record)
                    tokens += len(ids)
                out.write(b"".join(records))
        if out is not None:
            out.close()
            with system.open_output_stream(f"{base}/{name}.index", compression=None) as index:
                index.write(np.array(entries, _ENTRY).tobytes())
            row = (TaskContext.get().partitionId(), name, width, len(entries), tokens)
            yield pa.record_batch([pa.array([v]) for v in row[:2]] + [pa.array([width], pa.int32())]
                                  + [pa.array([v]) for v in row[3:]], ["number", "file", "width", "records", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange(count, *keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(run, SHARDS).write.parquet(f"{folder}/shards")
    return list_shards(docs.sparkSession, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder, one row each, with ``start``, the number of tokens before it."""
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return spark.read.schema(SHARDS).parquet(f"{folder}/shards").withColumn(
        "start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its file, place, size, and ``start``, the number of tokens before it.

    Filter or reorder the rows and give them to ``read_records``: ordered by
    ``F.rand(seed)`` they are a shuffled epoch, without moving any text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                with system.open_input_stream(f"{base}/{shard['file']}.index", compression=None) as file:
                    while data := file.read(_ENTRY.itemsize << 16):
                        index = np.frombuffer(data, _ENTRY)
                        yield pa.record_batch([pa.array([shard["file"]] * len(index)),
                                               pa.array(np.full(len(index), shard["width"], np.int32)),
                                               *(pa.array(index[c]) for c in ("at", "size")),
                                               pa.array(index["before"] + shard["start"])],
                                              ["file", "width", "at", "size", "start"])

    shards = list_shards(spark, folder)
    return shards.repartition(max(1, shards.count())).mapInArrow(run, ENTRIES)


def _runs(entries: list[dict]) -> Iterator[list[dict]]:
    """Entries that follow each other in one file, up to a few megabytes together."""
    run: list[dict] = []
    for entry in entries:
        last = run[-1] if run else None
        if last and (entry["file"] != last["file"] or entry["at"] != last["at"] + last["size"]
                     or entry["at"] + entry["size"] - run[0]["at"] > _READ):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def read_records(entries: DataFrame, folder: str, ids: bool = True) -> DataFrame:
    """The records that rows of ``read_index`` point at, in their order.

    Columns are doc_id, start, n_tokens, ids_crc32 (of the ids as unsigned 32-bit
    integers) and, if ``ids`` is set, the ids themselves.  Checksums are verified.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids

    def rows(run: list[dict], data: bytes) -> pa.RecordBatch:
        first, found = run[0]["at"], []
        for entry, record in zip(run, unframe([data[e["at"] - first:e["at"] - first + e["size"]] for e in run]), strict=True):
            doc_id, missing = struct.unpack_from(_DATA, record)
            own = np.frombuffer(record, f"<u{entry['width']}", offset=struct.calcsize(_DATA)).astype("<u4")
            found.append((None if missing else doc_id, entry["start"], len(own), zlib.crc32(own.tobytes()), own))
        columns = list(zip(*found, strict=True))
        arrays = [pa.array(c, pa.int64()) for c in columns[:4]]
        if ids:
            arrays.append(pa.ListArray.from_arrays(np.cumsum([0, *columns[2]]).astype(np.int32),
                                                   np.concatenate(columns[4]).astype(np.int32)))
        return pa.record_batch(arrays, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(arrays)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        name, file = None, None
        for batch in batches:
            for part in _runs(batch.to_pylist()):
                if part[0]["file"] != name:
                    name = part[0]["file"]
                    file = system.open_input_file(f"{base}/{name}")
                yield rows(part, file.read_at(part[-1]["at"] + part[-1]["size"] - part[0]["at"], part[0]["at"]))

    return entries.select("file", "width", "at", "size", "start").mapInArrow(run, schema)
