"""Distributed positions, ntile and quantiles against brute force.

Values are generated for the test, with repeated values and null groups.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_quantiles, with_ntile, with_position


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["a", "b", "c", None]), float(rnd.randint(0, 40))) for i in range(n)]


def test_positions_are_a_total_order(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v double").repartition(7)
    got = sorted((r["position"], r["id"]) for r in
                 with_position(df, [F.col("v").desc(), F.col("id").asc()]).collect())
    want = sorted(_rows(), key=lambda r: (-r[2], r[0]))
    assert [i for _, i in got] == [r[0] for r in want]
    assert [p for p, _ in got] == list(range(len(want)))


def test_ntile_matches_equal_count_split(spark):
    rows = _rows(503)
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(5)
    got = {r["id"]: r["bucket"] for r in with_ntile(df, 5, [F.col("v").asc(), F.col("id").asc()]).collect()}
    order = [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]
    n, k = len(order), 5
    sizes = [n // k + (1 if b < n % k else 0) for b in range(k)]
    want, pos = {}, 0
    for b, size in enumerate(sizes, start=1):
        for i in order[pos:pos + size]:
            want[i] = b
        pos += size
    assert got == want


def test_exact_quantiles_match_numpy(spark):
    rows = _rows(701)
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(6)
    qs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    groups = {}
    for _, g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, q in qs.items():
            assert abs(got[g][name] - float(np.quantile(values, q))) < 1e-9, (g, name)


def test_group_ntile_matches_per_group_split(spark):
    from tillroll.operators.ranking import with_group_ntile

    rows = _rows(611, seed=11)
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(4)
    got = {r["id"]: r["bucket"] for r in
           with_group_ntile(df, 4, ["g"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        order = [r[0] for r in sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))]
        n = len(order)
        sizes = [n // 4 + (1 if b < n % 4 else 0) for b in range(4)]
        pos = 0
        for b, size in enumerate(sizes, start=1):
            for i in order[pos:pos + size]:
                want[i] = b
            pos += size
    assert got == want
