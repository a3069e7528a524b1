"""DuckDB statements that state what the jobs return, for testing.

Each ``sql/<name>.sql`` file is the body of one common table expression
named after the file.  Bodies may refer to the input tables by name and to
the expressions before them in ``CHAIN``.  ``statement(name)`` puts the chain
together and selects from ``name``; DuckDB skips expressions it does not use.
"""

from __future__ import annotations

from importlib import resources

# Dependency order of the expressions.
CHAIN = [
    "landing_discover", "ingest_restart", "landing_ingest", "staged_lines",
    "typed_lines", "valid_sales", "invoice_customer_mode", "product_description_mode",
    "global_modes", "customer_fill_lines", "filled_lines", "sales_volume", "profit_summary",
    "sales_tier", "profit_tier", "product_performance", "enriched_exact", "enriched_lines",
    "customer_fill", "description_fill", "imputation_audit", "calendar_features",
    "raw_profile", "duplicate_rows", "line_quarantine", "raw_preview",
    "product_metrics", "top_products", "top_products_by_country_year", "sales_by_country",
    "profitability", "dashboard_slice", "sales_rollup", "country_share_by_year",
    "seasonal_trends", "sales_by_weekday_hour", "demand_forecast", "customer_activity",
    "product_frequency", "product_pairs", "invoice_summary", "value_distribution",
    "product_yoy_growth", "customer_months", "monthly_cohort_retention",
    "new_vs_returning_monthly", "repeat_purchase_rate", "return_rates_by_product",
    "cancellation_matching", "product_price_history", "basket_size_by_month",
    "description_variants", "customer_country_changes", "late_arrivals", "price_outliers",
    "invoice_customer_conflicts", "daily_sales_running_total", "moving_average_7d",
    "customer_purchase_gaps", "slow_movers", "publish_enriched",
    "stream_daily_country_sales", "stream_hourly_window_counts", "stream_customer_running_spend",
    "stream_invoice_totals", "stream_dedup_lines", "customer_rfm_segments", "heavy_hitter_products",
    "filter_valid_sales", "filter_not_null", "sales_value", "filter_positive_sales", "cost_price",
    "profit_margin", "fill_from_column", "fill_constant", "tier_label", "reshape_columns",
    "conform_schema", "join_customer_mode", "join_description_mode", "join_sales_profit",
    "join_sales_tier", "join_performance", "row_count", "null_counts", "group_value_counts",
    "value_counts", "global_customer_mode", "global_description_mode", "preview",
    "parse_timestamp", "customer_id_cast", "date_year", "date_month", "date_month_name",
    "date_day_of_week", "date_day_name", "impute_customer", "impute_description",
    "dashboard_filter", "sink_overwrite", "sink_partitioned", "sink_clustered",
    "returns_by_country_month", "customer_value_bands", "warehouse_export", "sales_restatements",
]


def body(name: str) -> str:
    """The SQL text of one expression."""
    return resources.files("tillroll.plans").joinpath("sql", f"{name}.sql").read_text()


# Helper expressions that are not jobs of their own.
HELPERS = {"customer_fill_lines", "filled_lines", "enriched_exact", "customer_months",
           "staged_lines"}


def published() -> list[str]:
    """Job names that have a statement."""
    return [name for name in CHAIN if name not in HELPERS]


# Columns a job hands out as double while the expression keeps them exact.
DOUBLE_COLUMNS = {
    "typed_lines": ["UnitPrice"],
    "valid_sales": ["UnitPrice"],
    "sales_volume": ["TotalSales"],
    "profit_summary": ["Profit_TotalSales"],
    "sales_tier": ["TotalSales"],
    "product_performance": ["TotalSales"],
}


def statement(name: str, lines: str = "invoice_lines", extra: dict | None = None) -> str:
    """A full DuckDB statement returning what the job ``name`` returns.

    ``lines`` names the relation the typed lines are read from, so the
    same chain can describe a job over staged lines only.  ``extra`` adds
    expressions after the chain, in order; ``name`` may be one of them.
    """
    extra = extra or {}
    upto = CHAIN if name in extra else CHAIN[: CHAIN.index(name) + 1]
    parts = []
    for cte in upto:
        text = "\n".join(line for line in body(cte).splitlines()
                         if not line.lstrip().startswith("--"))
        if cte == "typed_lines":
            text = text.replace("FROM invoice_lines", f"FROM {lines}")
        parts.append(f"{cte} AS (\n{text.strip()}\n)")
    for cte, text in extra.items():
        parts.append(f"{cte} AS (\n{text.strip()}\n)")
    doubles = DOUBLE_COLUMNS.get(name)
    select = "*"
    if doubles:
        select = "* REPLACE (" + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in doubles) + ")"
    return "WITH " + ",\n".join(parts) + f"\nSELECT {select} FROM {name}"
