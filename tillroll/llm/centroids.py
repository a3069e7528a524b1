"""Cluster vectors around centroids, reading most of them only as small cells.

Each vector is kept twice: whole, in files of fixed-size rows, and as one cell of a
few bits per dimension, a fraction of the size.  A cell bounds its component, so
lookup tables by dimension, cell and centroid add up to an interval that holds the
vector's distance to each centroid.  Where the nearest centroid's interval overlaps no
other, the cells decide; whole vectors are fetched for the rest.

Between rounds a cluster's sum changes only by the vectors that join or leave it, so
only they are fetched for that.  No task keeps state: each round decides from the cells
under the old and the new centroids, and a repeated task gives the same numbers.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.warc import open_folder
from tillroll.session import new_work_dir

LARGEST = 1 << 27  # components up to this size have distances within 64 bits, for up to 64 dimensions
_ROWS = 1 << 14
_GAP = 64  # rows further apart than this are fetched by separate reads


def whole_components(vectors: DataFrame, scale: int, dims: int) -> DataFrame:
    """``vectors`` (vec_id, vector) with each component x as floor(scale * x).

    Vectors of other lengths, or with components that are null, not finite or too
    large for exact distances, are left out.
    """
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where((F.size("vector") == dims) & fits).select("vec_id", scaled.cast("array<int>").alias("vector"))


def _row(dims: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("known", "?"), ("x", "<i4", (dims,))])


def write_vectors(vectors: DataFrame, folder: str, dims: int) -> DataFrame:
    """Write whole vectors as files below ``folder``: name, rows and least and largest components of each.

    Only files of tasks that succeeded are listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        name, out, rows, low, high = uuid.uuid4().hex, None, 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                system.create_dir(base, recursive=True)
                out = system.open_output_stream(f"{base}/{name}", compression=None)
            data = np.zeros(batch.num_rows, _row(dims))
            data["id"] = batch.column("vec_id").fill_null(0).to_numpy()
            data["known"] = batch.column("vec_id").is_valid().to_numpy(zero_copy_only=False)
            x = data["x"] = batch.column("vector").flatten().to_numpy().reshape(-1, dims)
            out.write(data.tobytes())
            rows += len(x)
            low = x.min(0) if low is None else np.minimum(low, x.min(0))
            high = x.max(0) if high is None else np.maximum(high, x.max(0))
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array(v) for v in ([name], [rows], [low.tolist()], [high.tolist()])],
                                  ["file", "rows", "low", "high"])

    return vectors.mapInArrow(run, "file string, rows long, low array<long>, high array<long>").checkpoint()


class Vectors:
    """Reads whole vectors by their row in a file."""

    def __init__(self, folder: str, dims: int) -> None:
        (self.system, self.base), self.row, self.files = open_folder(folder), _row(dims), {}

    def read(self, file: str, first: int, stop: int) -> np.ndarray:
        if file not in self.files:
            self.files = {file: self.system.open_input_file(f"{self.base}/{file}")}
        size = self.row.itemsize
        return np.frombuffer(self.files[file].read_at((stop - first) * size, first * size), self.row)

    def fetch(self, files: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The vectors of some rows, neighbouring ones by one read."""
        if not len(rows):
            return np.zeros((0, self.row["x"].shape[0]), np.int64)
        apart = (np.diff(rows) > _GAP) | (np.diff(rows) < 0) | (files[1:] != files[:-1])
        cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(rows)]
        return np.concatenate([self.read(files[a], int(rows[a]), int(rows[b - 1]) + 1)["x"][rows[a:b] - rows[a]]
                               for a, b in zip(cuts[:-1], cuts[1:], strict=True)]).astype(np.int64)


class Cells:
    """Equal-width cells between the least and the largest value of every dimension."""

    def __init__(self, low: np.ndarray, high: np.ndarray, bits: int) -> None:
        self.low, self.high, self.many = low, high, 1 << bits
        self.width = (high - low) // self.many + 1

    def of(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.low) // self.width).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Least and largest share of each cell in a distance, and what to add to all.

        Distances are taken relative to the one to the centroids' mean, in which the
        squares of the vector's own components cancel out; that keeps intervals short.
        """
        mean = centroids.sum(0) // len(centroids)
        ends = self.low + np.arange(self.many)[:, None] * self.width
        ends = [np.minimum(e, self.high).T[:, :, None] for e in (ends, ends + self.width - 1)]
        a, b = (-2 * e * (centroids - mean).T[:, None, :] for e in ends)
        return np.minimum(a, b), np.maximum(a, b), (centroids ** 2).sum(1) - (mean ** 2).sum()


def nearest(cells: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
    """The nearest centroid of each row of cells, or -1 where intervals overlap."""
    low, high = (np.tile(tables[2], (len(cells), 1)) for _ in range(2))
    for d in range(cells.shape[1]):
        low += tables[0][d][cells[:, d]]
        high += tables[1][d][cells[:, d]]
    best = high.argmin(1)
    alone = (low <= high.min(1)[:, None]).sum(1) == 1
    return np.where(alone, best, -1)


def nearest_whole(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each whole vector, the smaller number if two are as near."""
    return ((centroids ** 2).sum(1) - 2 * (x @ centroids.T)).argmin(1) if len(x) else np.zeros(0, np.int64)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(order, "vector").limit(k).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, dims: int = 64, k: int = 8, rounds: int = 10, scale: int = 1024,
                    seed: int = 3, bits: int = 8) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance to its centroid, and the centroids.

    ``vectors`` has vec_id and vector; other columns are ignored.  Components become
    whole numbers and vectors that can't are left out (see ``whole_components``).
    Centroids start as ``k`` vectors drawn by a hash of ``seed`` and their ids, or all if
    there are fewer, and move to the floor of their vectors' mean in each of ``rounds``;
    a centroid without vectors stays.  All sums are exact, so reruns agree.  Repeated rows count each time,
    rows with a null vec_id too.  No vectors give no rows and no centroids.

    ``bits``, up to 8, is the size of a cell.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vectors")
    whole = whole_components(vectors, scale, dims)
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    files = write_vectors(whole, folder, dims)
    limits = np.array([(r.low, r.high) for r in files.select(F.posexplode(F.arrays_zip("low", "high")).alias("d", "v"))
                       .groupBy("d").agg(F.min("v.low").alias("low"), F.max("v.high").alias("high")).orderBy("d")
                       .collect()], np.int64)
    grid = Cells(limits[:, 0], limits[:, 1], bits)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = Vectors(folder, dims)
        for batch in batches:
            for file, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = vectors.read(file, start, stop)
                cells = [c.tobytes() for c in grid.of(data["x"])]
                yield pa.record_batch([pa.array([file] * len(data)), pa.array(np.arange(start, stop)),
                                       pa.array(cells, pa.binary())], ["file", "row", "cells"])

    spans = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(_ROWS).cast("long")))
                         .alias("start"), "rows").select("file", "start", F.least(F.col("start") + _ROWS, "rows").alias("stop"))
    cells = stored(spans.repartition(max(1, files.count())).mapInArrow(
        approximate, "file string, row long, cells binary"), "cells")

    def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        found = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, dims)
        return batch.column("file").to_numpy(zero_copy_only=False), batch.column("row").to_numpy(), found

    def changes(old: np.ndarray | None, new: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
        """By how much each cluster's count and sum differ between two sets of centroids."""
        both = [(c, grid.tables(c)) for c in (old, new) if c is not None]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors, counts, sums = Vectors(folder, dims), np.zeros(len(new), np.int64), np.zeros((len(new), dims), np.int64)
            for batch in batches:
                names, rows, own = unpack(batch)
                found = [nearest(own, tables) for _, tables in both]
                needed = (found[0] != found[-1]) | (found[0] < 0) | (found[-1] < 0) | (old is None)
                x = vectors.fetch(names[needed], rows[needed])
                for (centroids, _), clusters, sign in zip(both, found, (-1, 1)[-len(both):], strict=True):
                    clusters = clusters[needed]
                    clusters[clusters < 0] = nearest_whole(x[clusters < 0], centroids)
                    np.add.at(counts, clusters, sign)
                    np.add.at(sums, clusters, sign * x)
            yield pa.record_batch([pa.array(np.arange(len(new), dtype=np.int32)), pa.array(counts), pa.array(sums.tolist())],
                                  ["cluster", "count", "sums"])

        found = cells.mapInArrow(run, "cluster int, count long, sums array<long>")
        total = found.groupBy("cluster").agg(F.sum("count").alias("count"), F.array(
            *[F.sum(F.col("sums")[d]) for d in range(dims)]).alias("sums"))
        return {r["cluster"]: (r["count"], np.array(r["sums"], np.int64)) for r in total.collect()}

    counts, sums, old = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), dims), np.int64), None
    for _ in range(rounds):
        for cluster, (count, change) in changes(old, centroids).items():
            counts[cluster] += count
            sums[cluster] += change
        old, centroids = centroids, np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        if (old == centroids).all():
            break  # nothing moves any more

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, tables = Vectors(folder, dims), grid.tables(centroids)
        for batch in batches:
            _, _, own = unpack(batch)
            names, rows = batch.column("file").to_pylist(), batch.column("row").to_pylist()
            cuts = [0, *[i for i in range(1, len(rows)) if names[i] != names[i - 1] or rows[i] != rows[i - 1] + 1], len(rows)]
            data = np.concatenate([vectors.read(names[a], rows[a], rows[b - 1] + 1)
                                   for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            x, clusters = data["x"].astype(np.int64), nearest(own, tables)
            clusters[clusters < 0] = nearest_whole(x[clusters < 0], centroids)
            yield pa.record_batch([pa.array(data["id"], mask=~data["known"]), pa.array(clusters.astype(np.int32)),
                                   pa.array(((x - centroids[clusters]) ** 2).sum(1))], ["vec_id", "cluster", "distance"])

    return cells.mapInArrow(measure, "vec_id long, cluster int, distance long"), centroids


def cluster_report(vectors: DataFrame, **options) -> DataFrame:
    """``cluster_vectors`` with each cluster's and the whole inertia and a digest of the centroid."""
    found, centroids = cluster_vectors(vectors, **options)
    found = stored(found, "clusters")
    digests = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    names = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    return (found.join(F.broadcast(totals), "cluster")  # one row per centroid
            .withColumn("inertia", found.agg(F.sum("distance")).scalar())
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
