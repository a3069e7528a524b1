"""Graph, sketch, sampling and model jobs against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tillroll.operators import graph, insights
from tillroll.plans import jobs


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_on_hand_made_graph(spark):
    # A chain, a star, a cycle and a pair (made-up node ids).
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 11), (10, 12), (10, 13), (20, 21), (21, 22),
             (22, 20), (30, 31), (31, 30), (5, 5)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["label"] for r in graph.connected_components(df).collect()}
    want = _components([(a, b) for a, b in edges if a != b])
    assert got == {k: v[0] for k, v in want.items()}


def test_copurchase_groups_match_union_find(spark, medium_tables):
    pairs = jobs.product_pairs(spark, medium_tables).where(F.col("invoices") >= 5).collect()
    want = _components([(r["product_a"], r["product_b"]) for r in pairs])
    got = {r["StockCode"]: (r["group_id"], r["group_size"])
           for r in jobs.product_copurchase_groups(spark, medium_tables).collect()}
    assert got == want


@pytest.mark.parametrize("report", [insights.cohort_retention, insights.new_vs_returning])
def test_customer_months_are_found_once(spark, tmp_path, report):
    path = str(tmp_path / "filled")
    (spark.range(9).selectExpr("id % 3 as CustomerID", "'own' as CustomerSource",
                               "timestamp'2024-01-05' + make_dt_interval(cast(40 * id as int)) as InvoiceDate")
     .write.parquet(path))
    out = report(spark.read.parquet(path))
    assert out.count() and not any(f.startswith(f"file://{path}") for f in out.inputFiles())


def test_pairs_within_a_group_are_left_out(spark):
    bought = spark.createDataFrame(
        [(f"i{i}", code) for i in range(3) for code in "abcd"] + [("i3", "a"), ("i3", "d")], "InvoiceNo string, StockCode string")
    groups = spark.createDataFrame([("a", "a"), ("b", "a")], "node string, label string")
    found = {tuple(r) for r in insights.basket_pairs(bought, 3, groups=groups).collect()}
    assert found == {("a", "c", 3), ("a", "d", 4), ("b", "c", 3), ("b", "d", 3), ("c", "d", 3)}


def test_links_found_on_few_invoices_join_those_of_all(spark):
    # "a" and "b" are often together; "b" and "c" reach five invoices only over all of them.
    rows = [(i, code) for i in range(400) for code in "ab"] + [(i, code) for i in range(1000, 1005) for code in "bc"]
    rows += [(i, code) for i in range(2000, 2004) for code in "cd"]
    lines = spark.createDataFrame(rows, "InvoiceNo int, StockCode string").withColumn("InvoiceNo", F.col("InvoiceNo").cast("string"))
    assert {tuple(r) for r in graph.copurchase_groups(lines).collect()} == {(c, "a", 3) for c in "abc"}


@pytest.mark.parametrize("fixture", ["small_tables", "odd_tables"])
def test_linked_customers_match_union_find(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    members = (jobs.valid(spark, tables).where(F.col("InvoiceNo").isNotNull() & F.col("CustomerID").isNotNull())
               .select("InvoiceNo", "CustomerID").distinct().collect())
    by_invoice = defaultdict(list)
    for r in members:
        by_invoice[r["InvoiceNo"]].append(r["CustomerID"])
    edges = [(c[0], x) for c in by_invoice.values() for x in c[1:]]
    want = {k: v for k, v in _components(edges).items() if v[1] >= 2}
    got = {r["CustomerID"]: (r["group_id"], r["group_size"])
           for r in jobs.linked_customer_groups(spark, tables).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, small_tables):
    pairs = jobs.product_pairs(spark, small_tables).collect()
    nodes = sorted({r["product_a"] for r in pairs} | {r["product_b"] for r in pairs})
    pos = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in pairs:
        a, b = pos[r["product_a"]], pos[r["product_b"]]
        w[a, b] = w[b, a] = r["invoices"]
    share = w / w.sum(axis=1, keepdims=True)
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        rank = 0.15 / len(nodes) + 0.85 * share.T @ rank
    got = {r["StockCode"]: r["rank"] for r in jobs.product_pagerank(spark, small_tables).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    for n in nodes:
        assert abs(got[n] - rank[pos[n]]) <= 1e-4 * rank[pos[n]]


@pytest.mark.parametrize("fixture", ["medium_tables", "odd_tables"])
def test_approx_distinct_within_five_percent(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    exact = duckdb_over(tables).execute(
        "WITH v AS (" + _valid_sql() + ") SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, "
        "count(DISTINCT CustomerID) AS n FROM v WHERE Country IS NOT NULL AND InvoiceDate IS NOT NULL "
        "AND CustomerID IS NOT NULL GROUP BY ALL").fetchall()
    got = {(r["Country"], r["month"]): r["approx_customers"]
           for r in jobs.approx_distinct_customers(spark, tables).collect()}
    assert len(got) == len(exact)
    for country, month, n in exact:
        assert abs(got[(country, month)] - n) <= 0.05 * n


def _valid_sql():
    from tillroll.plans import reference_sql
    return reference_sql.statement("valid_sales")


def test_approx_quartiles_rank_error(spark, medium_tables):
    prices = defaultdict(list)
    for r in jobs.valid(spark, medium_tables).where(F.col("Country").isNotNull()).select(
            "Country", F.col("UnitPrice").cast("double").alias("p")).collect():
        prices[r["Country"]].append(r["p"])
    got = {r["Country"]: r for r in jobs.approx_value_quantiles(spark, medium_tables).collect()}
    assert set(got) == set(prices)
    for country, values in prices.items():
        values.sort()
        n = len(values)
        slack = math.ceil(0.01 * n)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = got[country][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rk - q * n) <= slack for rk in ranks), (country, name)


def test_heavy_hitters(spark, medium_tables):
    codes = [r[0] for r in jobs.valid(spark, medium_tables).where(F.col("StockCode").isNotNull())
             .select("StockCode").collect()]
    n = len(codes)
    counts = defaultdict(int)
    for c in codes:
        counts[c] += 1
    got = {r["StockCode"]: r["est_lines"] for r in jobs.heavy_hitter_products(spark, medium_tables).collect()}
    for code, c in counts.items():
        if c > 0.01 * n:
            assert code in got
        if c <= 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def test_stratified_sample(spark, medium_tables):
    valid = jobs.valid(spark, medium_tables)
    sizes = {r["Country"]: r["count"] for r in valid.groupBy("Country").count().collect()}
    sample = jobs.stratified_line_sample(spark, medium_tables)
    rows = sample.collect()
    again = sorted(tuple(r) for r in jobs.stratified_line_sample(spark, medium_tables).collect())
    assert sorted(tuple(r) for r in rows) == again
    per = defaultdict(int)
    for r in rows:
        per[r["Country"]] += 1
    assert set(per) == set(sizes)
    for country, n in sizes.items():
        expected = max(1, 0.01 * n)
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(per[country] - expected) <= 3 * sd + 1, country
    assert sample.exceptAll(jobs.valid_sales(spark, medium_tables)).count() == 0


@pytest.mark.parametrize("fixture", ["small_tables", "medium_tables", "odd_tables"])
def test_learned_forecast_beats_seasonal_mean(spark, request, fixture):
    medium_tables = request.getfixturevalue(fixture)
    lines = jobs.enriched(spark, medium_tables).where(
        F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
    idx = F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1
    hi = lines.agg(F.max(idx)).first()[0]
    held = {r["m"] for r in spark.range(1).select(F.explode(F.sequence(F.lit(hi - 2), F.lit(hi))).alias("m")).collect()}
    actual = defaultdict(float)
    for r in lines.where(idx > hi - 3).groupBy("StockCode", idx.alias("m")).agg(F.sum("Quantity").alias("q")).collect():
        actual[(r["StockCode"], r["m"])] = r["q"]
    model = {(r["StockCode"], r["month"].year * 12 + r["month"].month - 1): r["predicted"]
             for r in jobs.demand_forecast_model(spark, medium_tables).collect()}
    baseline = {(r["StockCode"], r["forecast_month"].year * 12 + r["forecast_month"].month - 1): r["forecast_quantity"]
                for r in insights.seasonal_forecast(lines.where(idx <= hi - 3)).collect()}
    assert set(model) == set(baseline)
    assert {m for _, m in model} == held
    assert all(v >= 0 for v in model.values())
    mae_model = np.mean([abs(v - actual[k]) for k, v in model.items()])
    mae_base = np.mean([abs((v or 0.0) - actual[k]) for k, v in baseline.items()])
    assert mae_model <= mae_base, (mae_model, mae_base)


def test_segments_and_churn_cover_customers(spark, small_tables):
    activity = jobs.customer_activity(spark, small_tables).where(F.col("last_purchase").isNotNull())
    ids = {r[0] for r in activity.select("CustomerID").collect()}
    seg = jobs.customer_segments_kmeans(spark, small_tables).collect()
    assert {r["CustomerID"] for r in seg} == ids
    assert {r["segment"] for r in seg} <= set(range(4))
    churn = jobs.churn_propensity(spark, small_tables).collect()
    assert {r["CustomerID"] for r in churn} == ids
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in churn)


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_kmeans_segments_explain_variance(spark, medium_tables):
    import numpy as np

    rows = jobs.customer_segments_kmeans(spark, medium_tables).collect()
    x = np.array([[np.log1p(r["recency_days"]), np.log1p(r["frequency"]), np.log1p(max(r["monetary"], 0))]
                  for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    seg = np.array([r["segment"] for r in rows])
    total = ((x - x.mean(axis=0)) ** 2).sum()
    within = sum(((x[seg == s] - x[seg == s].mean(axis=0)) ** 2).sum() for s in set(seg))
    assert within < 0.5 * total
    spend = [np.mean([r["monetary"] for r in rows if r["segment"] == s]) for s in sorted(set(seg))]
    assert spend == sorted(spend, reverse=True)


def test_pagerank_computes_its_edges_once(spark):
    edges = [("a", "b", 2.0), ("b", "c", 3.0), ("a", "d", 1.0)]
    read = spark.sparkContext.accumulator(0)

    def count(edge):
        read.add(1)
        return edge

    rows = spark.createDataFrame(spark.sparkContext.parallelize(edges, 2).map(count), "u string, v string, w double")
    assert graph.pagerank(rows).count() == 4
    assert read.value == len(edges)


@pytest.mark.parametrize("name", ["churn_propensity", "customer_segments_kmeans"])
def test_models_do_not_read_the_lines_again(spark, small_tables, name):
    plan = getattr(jobs, name)(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "UnitPrice" not in plan
