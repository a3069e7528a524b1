"""Properties of the enrichment on generated invoice lines.

All lines here are generated for the test: small codes, customers and
prices drawn so that keys repeat, cells go missing and amounts turn
negative.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import clean, impute, performance
from tillroll.plans import enrich as enrich_plan
from tillroll.plans import jobs

RAW_SCHEMA = ("index bigint, InvoiceNo string, StockCode string, Description string, "
              "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, "
              "Country string, source_file string")

def maybe(values):
    return st.one_of(st.none(), values)


line = st.tuples(
    maybe(st.sampled_from(["1001", "1002", "1003", "C1004", "1005"])),
    maybe(st.sampled_from(["A1", "B2", "C3", "D4"])),
    maybe(st.sampled_from(["RED MUG", "BLUE LAMP", "red mug", "RED MUG "])),
    maybe(st.sampled_from(["1", "2", "5", "-3", "0", "n/a", "12"])),
    maybe(st.sampled_from(["12/1/2021 9:55", "1/15/2022 14:05", "2/30/2022 9:00", "3/3/2023 23:59"])),
    maybe(st.sampled_from(["2.50", "0.85", "0", "-1.00", "1,25", "10"])),
    maybe(st.sampled_from(["101.0", "202.0", "303", "unknown"])),
    maybe(st.sampled_from(["France", "Germany", "France "])),
)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _frame(spark, rows):
    data = [(i,) + r + ("generated.csv",) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def _valid_count(spark, raw):
    return clean.valid_sales(clean.type_lines(raw)).count()


@SETTINGS
@given(st.lists(line, min_size=0, max_size=30))
def test_one_output_row_per_valid_line(spark, rows):
    raw = _frame(spark, rows)
    out = enrich_plan.enrich(clean.type_lines(raw))
    assert out.count() == _valid_count(spark, raw)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30))
def test_fills_never_change_present_values(spark, rows):
    lines = clean.valid_sales(clean.type_lines(_frame(spark, rows)))
    before = {r["index"]: (r["CustomerID"], r["Description"]) for r in lines.collect()}
    after = impute.fill_description(impute.fill_customer(lines)).collect()
    for r in after:
        own_customer, own_description = before[r["index"]]
        if own_customer is not None:
            assert r["CustomerID"] == own_customer and r["CustomerSource"] == "own"
        if own_description is not None:
            assert r["Description"] == own_description and r["DescriptionSource"] == "own"


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40))
def test_tier_sizes_differ_by_at_most_one(spark, rows):
    lines = clean.valid_sales(clean.type_lines(_frame(spark, rows))).withColumn("Year", F.year("InvoiceDate"))
    tiers = performance.sales_tier(performance.sales_volume(lines)).collect()
    sizes = defaultdict(Counter)
    for r in tiers:
        sizes[(r["Year"], r["Country"])][r["bucket"]] += 1
    for counts in sizes.values():
        present = [counts[b] for b in (1, 2, 3) if counts[b]]
        assert max(present) - min(present) <= 1
        assert [counts[b] for b in (1, 2, 3)] == sorted([counts[b] for b in (1, 2, 3)], reverse=True)


def test_repartitioning_changes_nothing(spark, small_tables):
    raw = jobs.raw_lines(spark, small_tables)
    once = sorted(tuple(r) for r in enrich_plan.enrich(clean.type_lines(raw)).collect())
    shuffled = raw.repartition(13, "Country").sortWithinPartitions(F.rand(7))
    again = sorted(tuple(r) for r in enrich_plan.enrich(clean.type_lines(shuffled)).collect())
    assert once == again


def test_core_jobs_run_no_python(spark, small_tables):
    for name in ["enriched_lines", "product_performance", "product_pairs", "dashboard_slice",
                 "cancellation_matching", "customer_activity", "seasonal_trends"]:
        plan = getattr(jobs, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name
