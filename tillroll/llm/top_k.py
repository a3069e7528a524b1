"""Exact top-k search by inner product between a query set and all vectors.

Queries and data are cut into blocks of nearby vectors, each with a centre and
a covering radius.  A block of queries first meets the block of data that
promises most.  The k-th scores found there rule out data blocks whose radius
leaves no room for a better score; the others are searched.  Within a pair of
blocks, cover trees over both sides do the same at every level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.cover_tree import most_possible, search
from tillroll.llm.tables import stored

BLOCK_ROWS = 4096
MOST_CELLS = 256
_BLOCK = "block string, size int, ids binary, vectors binary, centre binary, radius double"


def _doubles(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.float64)


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and whole-number vector (doubles as bytes) of every usable row.

    A vector that is null or empty, or has a null or non-finite component, is
    left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for vec_id, v in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
                own = v.values.to_numpy(zero_copy_only=False).astype(np.float64) if v.is_valid else np.zeros(0)
                if len(own) and not v.values.null_count and np.isfinite(own).all():
                    ids.append(vec_id)
                    out.append(np.floor(own * scale).tobytes())
            yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(out, pa.binary())})

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector binary")


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors grouped into blocks of about ``rows``: ids, matrix, centre and radius.

    Cells around a bounded sample of vectors keep neighbours together; cells
    with more rows are split by id, so no block grows with the data.  Vectors
    of different lengths never share a block.
    """
    total = vectors.count()
    cells = max(1, min(MOST_CELLS, total // rows))
    lead = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vector").limit(cells).collect():
        lead.setdefault(len(row.vector), []).append(_doubles(row.vector))
    leads = {n: np.stack(v) for n, v in lead.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for v in batch.column("vector").to_pylist():
                own = leads.get(len(v))
                near = 0 if own is None else int(((own - _doubles(v)) ** 2).sum(axis=1).argmin())
                names.append(f"{len(v) // 8}-{near}")
            yield batch.append_column("cell", pa.array(names, pa.string()))

    placed = vectors.mapInArrow(assign, "vec_id long, vector binary, cell string")
    counts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / rows).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    placed = placed.join(F.broadcast(counts), "cell").select(
        "vec_id", "vector", F.concat_ws("-", "cell", part).alias("block"))

    def gather(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("vec_id").to_numpy(), b.column("vector").to_pylist()) for b in batches]
        ids = np.concatenate([p[0] for p in parts])
        matrix = np.stack([_doubles(v) for p in parts for v in p[1]])
        centre = matrix.mean(axis=0)
        radius = float(np.sqrt(((matrix - centre) ** 2).sum(axis=1).max()))
        yield pa.RecordBatch.from_pylist([{
            "block": key[0].as_py(), "size": len(ids), "ids": ids.astype(np.int64).tobytes(),
            "vectors": matrix.tobytes(), "centre": centre.tobytes(), "radius": radius}],
            pa.schema([("block", pa.string()), ("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()),
                       ("centre", pa.binary()), ("radius", pa.float64())]))

    return stored(placed.groupBy("block").applyInArrow(gather, _BLOCK), "vector-blocks")


def _bounds(queries: DataFrame, data: DataFrame) -> DataFrame:
    """The highest score that each pair of blocks allows: q, d, bound."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            own = [most_possible(_doubles(r["qc"]), r["qr"], _doubles(r["dc"]), r["dr"]) for r in rows]
            yield batch.select(["q", "d"]).append_column("bound", pa.array(own, pa.float64()))

    q = queries.select(F.col("block").alias("q"), F.col("centre").alias("qc"), F.col("radius").alias("qr"))
    d = data.select(F.col("block").alias("d"), F.col("centre").alias("dc"), F.col("radius").alias("dr"))
    pairs = q.join(d, F.octet_length("qc") == F.octet_length("dc"))  # summaries of blocks, not vectors
    return stored(pairs.mapInArrow(run, "q string, d string, bound double"), "block-pairs")


def _search(pairs: DataFrame, queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The best matches of every query within each pair of blocks (q, d, floors)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = np.frombuffer(row["qi"], np.int64), np.frombuffer(row["di"], np.int64)
                floors = dict(row["floors"] or [])
                floor = np.array([floors.get(i, -np.inf) for i in own.tolist()])
                best = search(_doubles(row["qv"]).reshape(len(own), -1), own,
                              _doubles(row["dv"]).reshape(len(ids), -1), ids, k, floor)
                there = np.isfinite(best.scores)
                yield pa.record_batch({
                    "q": pa.array([row["q"]] * int(there.sum()), pa.string()),
                    "query_id": pa.array(np.repeat(own, there.sum(axis=1))), "vec_id": pa.array(best.ids[there]),
                    "score": pa.array(best.scores[there].astype(np.int64))})

    q = queries.select(F.col("block").alias("q"), F.col("ids").alias("qi"), F.col("vectors").alias("qv"))
    d = data.select(F.col("block").alias("d"), F.col("ids").alias("di"), F.col("vectors").alias("dv"))
    tasks = data.sparkSession.sparkContext.defaultParallelism * 4
    return pairs.join(q, "q").join(d, "d").repartition(tasks, "q", "d").mapInArrow(
        run, "q string, query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best other vectors of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector; ``is_query`` is a condition on vec_id.
    Components are multiplied by ``scale`` and rounded down; the score is the
    inner product, ties to the smaller vec_id.  Rows with a null vec_id take no
    part.  A repeated vec_id is a candidate as often as it comes, but never for
    a query of the same id.
    """
    usable = stored(quantise(vectors.where("vec_id is not null"), scale), "vectors")
    data, queries = _blocks(usable, BLOCK_ROWS), _blocks(usable.where(is_query).dropDuplicates(["vec_id"]), 512)
    bounds = _bounds(queries, data)
    order = Window.partitionBy("q").orderBy(F.desc("bound"), "d")
    nearest = bounds.withColumn("at", F.row_number().over(order)).where("at = 1").select("q", "d")
    first = stored(_search(nearest.withColumn("floors", F.lit(None).cast("map<long,long>")), queries, data, k), "nearest")
    kth = first.groupBy("q", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("floor"))
    # One map per block of queries, so no longer than the block.
    floors = kth.groupBy("q").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("n") == k, F.struct("query_id", "floor")))).alias("floors"),
        F.sum((F.col("n") == k).cast("int")).alias("full"), F.min("floor").alias("least"))
    sizes = queries.select(F.col("block").alias("q"), "size")
    rest = (bounds.join(nearest, ["q", "d"], "left_anti").join(floors, "q", "left").join(sizes, "q")
            .where("full is null or full < size or bound >= least").select("q", "d", "floors"))
    found = first.unionByName(_search(rest, queries, data, k))
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
