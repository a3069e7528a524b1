"""Remove bytes that an earlier document also holds, in runs of 50 bytes and more.

Two equal runs of 50 bytes pick the same anchor in them: the 24 bytes with the
smallest hash.  Anchors whose hash occurs once in the corpus have no partner.
The others are noted with their place and a hash of the bytes around them.
Where this is the same for all occurrences of an anchor, the first document
that has it is all there is to know.  Only for the other anchors are the
surrounding bytes themselves read again from the texts.  They go into shards by
anchor, whose Burrows-Wheeler transforms are merged by refining their
interleave; the groups of suffixes with a whole run in common tell which
document has each run first.  A short code stands for the anchor there, as it
is the same in all runs that can be equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bwt import first_owners
from tillroll.llm.size_classes import class_of, count_classes
from tillroll.llm.tables import stored
from tillroll.llm.textbytes import mix, slices, utf8

RUN, ANCHOR = 50, 24
_AHEAD = RUN - ANCHOR  # bytes of a run that may precede its anchor
_CODE = 8  # letters that stand for an anchor
_BASE, _OTHER_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_MOST_TOGETHER = 20_000  # surroundings of one anchor that a task merges
_MOST_COPIED = 50_000  # texts whose exact copies are told without a search
_FILTER_BITS = 25


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours from a place on."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _hash_sums(text: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Running sums whose differences hash any stretch, and factors that make equal stretches equal."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    values = (text.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(len(text), base))
    return np.append(np.zeros(1, np.uint64), np.cumsum(values)), np.cumprod(np.full(len(text) + 1, inverse))


def find_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all runs in texts that lie end to end."""
    low, high = int(ends[0]), int(ends[-1])
    size = high - low
    if size < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums, factors = _hash_sums(data[low:high], _BASE)
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * factors[:size - ANCHOR + 1]) | np.uint64(1)
    least = _slide(grams, _AHEAD + 1, np.minimum)
    # Runs that would span two texts don't count.
    cuts = (ends[1:-1] - low)
    crossing = np.zeros(size + 1, np.int32)
    np.add.at(crossing, np.maximum(cuts - RUN + 1, 0), 1)
    np.add.at(crossing, cuts, -1)
    least[np.cumsum(crossing)[:len(least)] > 0] = 0
    edge = np.zeros(_AHEAD, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), _AHEAD + 1, np.maximum) == grams)
    return chosen + low, mix(grams[chosen])  # the smallest hashes, spread evenly again


def _tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, ends = utf8(batch.column("text"))
    for first, last in slices(ends):
        yield find_anchors(data, ends[first:last + 1])[1]


def _places(batch: pa.RecordBatch, wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Wanted anchors of each slice of a batch: row, anchor, its place, start and stop of its surrounding, and id.

    A surrounding reaches from 26 bytes before the anchor to 26 after it, as far as the text goes; it
    holds all runs that may pick the anchor.  ``id`` is a hash of it and of the anchor's place in it.
    """
    data, ends = utf8(batch.column("text"))
    for first, last in slices(ends):
        at, anchors = find_anchors(data, ends[first:last + 1])
        chosen = wanted(anchors)
        at, anchors = at[chosen], anchors[chosen]
        row = np.searchsorted(ends, at, "right") - 1
        start, stop = np.maximum(at - _AHEAD, ends[row]), np.minimum(at + RUN, ends[row + 1])
        low = ends[first]
        sums, factors = _hash_sums(data[low:ends[last]], _OTHER_BASE)
        ids = mix((sums[stop - low] - sums[start - low]) * factors[start - low] + (at - start).astype(np.uint64) * _BASE)
        yield row, anchors, at, start, stop, ids


def _seeds(docs: DataFrame) -> DataFrame:
    """Anchors that may repeat: doc, mark, at (start of the surrounding), runs (in it), anchor, id."""
    shared = docs.sparkSession.sparkContext.broadcast(count_classes(docs.select("text"), _tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = utf8(batch.column("text"))[1]
            for row, anchors, _, start, stop, ids in _places(batch, lambda a: class_of(a, shared.value) > 0):
                yield pa.record_batch({
                    "doc": batch.column("doc").take(pa.array(row)), "mark": batch.column("mark").take(pa.array(row)),
                    "at": pa.array((start - starts[row]).astype(np.int32)),
                    "runs": pa.array((stop - start - RUN + 1).astype(np.int32)),
                    "anchor": pa.array(anchors.view(np.int64)), "id": pa.array(ids.view(np.int64))})

    return stored(docs.mapInArrow(run, "doc long, mark long, at int, runs int, anchor long, id long"), "anchors")


def _groups_of(rows: DataFrame, column: str) -> np.ndarray:
    """One bit for each of 2**25 groups of hashes: whether the column has any of the group."""
    group = F.shiftrightunsigned(column, 64 - _FILTER_BITS) + 1  # buckets count from 1
    buckets = rows.select(group.alias("group")).groupBy(F.bitmap_bucket_number("group").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("group")).alias("bits")).collect()  # 2**25 bits in all
    table = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    for row in buckets:
        own = np.frombuffer(row["bits"], np.uint8)
        table[(row["bucket"] - 1) * len(own):row["bucket"] * len(own)] = own
    return table


def _in_groups(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    group = hashes.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
    return (table[group >> np.uint64(3)] >> (group & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _surroundings(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Distinct surroundings of at least these anchors, and the first and last document of each.

    ``around`` holds the bytes before the anchor, ``ahead`` of them, and those after it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_groups_of(anchors, "anchor"))
    place = np.arange(2 * _AHEAD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = utf8(batch.column("text"))[0]
            for row, found, at, start, stop, ids in _places(batch, lambda a: _in_groups(a, shared.value)):
                ahead, length = at - start, stop - start - ANCHOR
                source = start[:, None] + place + ANCHOR * (place >= ahead[:, None])
                around = data[source[place < length[:, None]]]
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.record_batch({
                    "doc": batch.column("doc").take(pa.array(row)), "anchor": pa.array(found.view(np.int64)),
                    "id": pa.array(ids.view(np.int64)), "ahead": pa.array(ahead, pa.int32()),
                    "around": pa.Array.from_buffers(pa.binary(), len(at), [
                        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(around.tobytes())])})

    return docs.mapInArrow(run, "doc long, anchor long, id long, ahead int, around binary").groupBy(
        "anchor", "id", "ahead", "around").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"))


def coded_texts(anchors: np.ndarray, ahead: np.ndarray, around: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Surroundings as rows of a byte matrix, with a code in the anchor's place, and their lengths."""
    lengths = pc.binary_length(around).to_numpy().astype(np.int64)
    place = np.arange(2 * _AHEAD + _CODE)
    after = place - ahead[:, None]
    code = (after >= 0) & (after < _CODE)
    texts = np.zeros(after.shape, np.uint8)
    texts[code] = np.ascontiguousarray(anchors).view(np.uint8)
    texts[~code & (place < lengths[:, None] + _CODE)] = np.frombuffer(b"".join(around.to_pylist()), np.uint8)
    return texts, lengths + _CODE


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First owners of all runs in surroundings that come ordered by anchor.

    Surroundings without a run that an earlier document than their last one has are left out.
    """
    def owners(rows: pa.Table) -> pa.RecordBatch:
        texts, lengths = coded_texts(
            rows["anchor"].to_numpy(), rows["ahead"].to_numpy(), rows["around"].combine_chunks())
        found = first_owners(texts, lengths, rows["lo"].to_numpy(), _AHEAD + _CODE)
        useful = found.min(axis=1) < rows["hi"].to_numpy()
        rows = rows.filter(pa.array(useful))
        return pa.record_batch({"anchor": rows["anchor"].combine_chunks(), "id": rows["id"].combine_chunks(),
                                "firsts": pa.array(list(found[useful]), pa.list_(pa.int64()))})

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held else table
        if len(held) > _MOST_TOGETHER:
            anchors = held["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut > 1:
                yield owners(held.slice(0, cut))
                held = held.slice(cut)
    if held and len(held) > 1:
        yield owners(held)


def _first_documents(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per surrounding (anchor, id) with a partner: the first document of each run in it.

    ``anchors`` are those of several documents.  One number stands for all runs
    if they have the same first document.
    """
    alone = anchors.where("low = high").select("anchor", F.col("low").alias("id"), F.array("lo").alias("firsts"))
    around = stored(_surroundings(docs, anchors.where("low != high")), "surroundings")
    crowded = stored(around.groupBy("anchor").count().where(F.col("count") > _MOST_TOGETHER).select("anchor"), "crowded")
    merged = (around.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_merge_shards, "anchor long, id long, firsts array<long>"))
    # An anchor with more surroundings than a task should hold has its runs grouped by their bytes.
    runs = around.join(crowded, "anchor").select(
        "id", "lo", "hi", "anchor", "ahead", "around", F.explode(F.sequence(F.lit(0), F.col("ahead"))).alias("at")).select(
        "id", "lo", "hi", "at", "anchor", (F.col("ahead") - F.col("at")).alias("before"),
        F.substring("around", F.col("at") + 1, F.lit(_AHEAD)).alias("run"))
    key = ["anchor", "before", "run"]
    large = runs.join(runs.groupBy(*key).agg(F.min("lo").alias("first")), key).groupBy("anchor", "id", "hi").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "first"))), lambda x: x["first"]).alias("firsts")).where(
        F.array_min("firsts") < F.col("hi")).drop("hi")
    several = merged.unionByName(large).withColumn("firsts", F.when(
        F.array_min("firsts") == F.array_max("firsts"), F.slice("firsts", 1, 1)).otherwise(F.col("firsts")))
    return alone.unionByName(several)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of their spans, which may overlap."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data, kept, end, removed, count = (text or "").encode(), [], 0, 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                if start > end or not count:
                    kept.append(data[end:start])
                    count += 1
                    end = start
                removed += max(0, stop - end)
                end = max(end, stop)
            kept.append(data[end:])
            rows.append((len(data), removed, count, b"".join(kept)))
        sizes, removed, counts, kept = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(counts, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())})


def _mark_copies(docs: DataFrame) -> DataFrame:
    """doc_id, text, doc (its rank), mark (of the text) and whether it is a known later copy.

    Only the texts with most copies are looked up; the search finds all others.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
                         F.xxhash64(text).alias("mark"), F.xxhash64(F.lit(RUN), text).alias("_check"))
    copied = (marked.where(F.octet_length("text") >= RUN).groupBy("mark", "_check")
              .agg(F.min("doc").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
              .orderBy(F.desc("_rows"), "mark", "_check").limit(_MOST_COPIED).drop("_rows").checkpoint())
    return marked.join(F.broadcast(copied), ["mark", "_check"], "left").select(
        "doc_id", "text", "doc", "mark", F.coalesce(F.col("_first") < F.col("doc"), F.lit(False)).alias("copy"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    A byte goes if a run of 50 bytes that covers it also starts in a document
    with a smaller doc_id; texts are judged as given and compared as UTF-8.
    Null texts are empty.  A null doc_id comes before all others, and rows that
    share a doc_id don't count as earlier than each other.
    """
    marked = _mark_copies(docs)
    others = marked.where("not copy")
    texts = others.select("doc", "mark", "text")
    seeds = _seeds(texts)
    anchors = stored(seeds.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.min("doc").alias("lo"), F.max("doc").alias("hi"))
        .where("lo < hi").select("anchor", "low", "high", "lo"), "anchor-owners")
    firsts = stored(_first_documents(texts, anchors), "first-documents")
    shared = docs.sparkSession.sparkContext.broadcast(_groups_of(firsts, "id"))

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_in_groups(batch.column("id").to_numpy(), shared.value)))

    # Runs around one anchor overlap, so what they cover is one span.  One first document stands for all runs.
    earlier = F.filter(F.sequence(F.lit(0), F.col("runs") - 1), lambda i: F.get(
        "firsts", F.least(i, F.size("firsts") - 1)) < F.col("doc"))
    alike = F.size("firsts") == 1
    spans = (seeds.mapInArrow(with_partner, seeds.schema).join(firsts, ["anchor", "id"])
             .where(F.array_min("firsts") < F.col("doc"))
             .groupBy("doc", "mark").agg(F.collect_set(F.struct(
                 (F.col("at") + F.when(alike, 0).otherwise(F.array_min(earlier))).alias("start"),
                 (F.col("at") + F.when(alike, F.col("runs") - 1).otherwise(F.array_max(earlier)) + RUN)
                 .alias("stop"))).alias("spans")))
    size = F.octet_length("text").cast("long")
    whole = marked.where("copy").select(
        "doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.lit(hashlib.sha256(b"").hexdigest()).alias("kept_sha256"))
    return others.join(spans, ["doc", "mark"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").unionByName(whole)
