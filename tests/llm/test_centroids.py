"""Clusters from cells against the same rounds over whole vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import centroids, queries

SCHEMA = "vec_id long, vector array<double>, cluster int, cells string, file string"


def by_hand(rows, dims, k, rounds, scale=1024, seed=3):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    x, centres = np.array([v for _, v in kept], np.int64), np.array([v for _, v in order[:k]], np.int64)

    def distances():
        return ((x[:, None] - centres[None]) ** 2).sum(2)

    for _ in range(rounds):
        own = distances().argmin(1)
        centres = np.array([x[own == j].sum(0) // (own == j).sum() if (own == j).any() else c
                            for j, c in enumerate(centres)])
    return sorted((-1 if i is None else i, int(d.argmin()), int(d.min())) for (i, _), d in zip(kept, distances(), strict=True))


def result(found):
    return sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in found.collect())


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_equals_whole_vectors(spark, bits):
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(5, 6))
    rows = [(i, (middles[i % 5] + draw.normal(size=6) / 4).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # many copies of one vector
    rows += [(2000, None), (2001, []), (2002, [0.0] * 5), (2003, [0.0] * 5 + [None]), (2004, [0.0] * 5 + [math.nan]),
             (2005, [math.inf] * 6), (None, [0.5] * 6), (3, rows[3][1])]
    table = spark.createDataFrame([(*r, 1, "c", "f") for r in rows], SCHEMA).repartition(4)
    found, centres = centroids.cluster_vectors(table, dims=6, rounds=4, bits=bits)
    assert result(found) == by_hand(rows, 6, 8, 4)
    assert len(centres) == 8


def test_few_or_no_vectors(spark):
    rows = [(i, [1.0, float(i)]) for i in range(3)]
    table = spark.createDataFrame([(*r, 1, "c", "f") for r in rows], SCHEMA)
    assert result(centroids.cluster_vectors(table, dims=2)[0]) == by_hand(rows, 2, 8, 10)
    assert centroids.cluster_report(table.limit(0), dims=2).count() == 0


def test_cells_decide_most_clear_cases():
    draw = np.random.default_rng(5)
    middles = draw.integers(-5000, 5000, (8, 16))
    x = middles[draw.integers(0, 8, 2000)] + draw.integers(-300, 300, (2000, 16))
    grid = centroids.Cells(x.min(0), x.max(0), 4)
    found = centroids.nearest(grid.of(x), grid.tables(middles))
    assert (found >= 0).mean() > 0.9
    assert (found == centroids.nearest_whole(x, middles))[found >= 0].all()


def test_query(spark, small_tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()]
    found = queries.vector_clusters(spark, small_tables)
    assert result(found) == by_hand(rows, 64, 8, 10)
    sums = found.groupBy("cluster", "cluster_inertia", "inertia", "centroid_sha256").agg(F.sum("distance").alias("s")).collect()
    assert all(r.s == r.cluster_inertia for r in sums)
    assert {r.inertia for r in sums} == {sum(r.s for r in sums)}
