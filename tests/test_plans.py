"""Plan properties that matter on large inputs.

Each test plans a job and inspects the physical plan.
"""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.product_frequency(spark, small_tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names <= {"InvoiceNo", "StockCode", "Quantity", "UnitPrice"}, names


def test_null_filters_reach_the_scan(spark, small_tables):
    plan = _plan(jobs.sales_by_country(spark, small_tables))
    assert "PushedFilters: [IsNotNull(Country)]" in plan


@pytest.mark.parametrize("name", ["enriched_lines", "product_pairs", "customer_activity",
                                  "cancellation_matching", "invoice_summary", "seasonal_trends",
                                  "top_products_by_country_year", "sales_rollup"])
def test_no_cartesian_or_python(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_enrichment_joins_lookups_by_key(spark, small_tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.enriched_lines(spark, small_tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 3
    assert "FileScan" in plan and "Python" not in plan


def test_tiers_need_no_window_over_a_country(spark, small_tables):
    plan = _plan(jobs.product_performance(spark, small_tables))
    assert "ntile" not in plan


def test_pairs_without_adaptive_execution(spark, small_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert jobs.product_pairs(spark, small_tables).count() > 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_invoice_times_are_parsed_without_splitting_by_patterns(spark, small_tables):
    """Splitting every cell by a pattern once per part took most of the time of every report."""
    plan = _plan(jobs.calendar_features(spark, small_tables))
    assert "split(" not in plan and "date_format(" not in plan
