"""Named jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``invoice_lines``, ``landing_files``, ``ingest_log``, ``dashboard_filters``
as Parquet) and returns a lazy DataFrame; the caller picks the action.
Money is summed exactly as decimals and handed out as double at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import CALENDAR_COLUMNS, with_calendar
from tillroll.functions.money import DEFAULT_COST_RATIO
from tillroll.operators import (clean, customers, forecast, graph, impute, insights, modes,
                                patterns, performance, quality, reports, sketches)
from tillroll.plans import enrich as enrich_plan
from tillroll.plans import refresh as refresh_plan
from tillroll.plans.output import for_report
from tillroll.session import new_work_dir
from tillroll.sources import landing
from tillroll.sources.published import publish, read_published, with_day
from tillroll.sources.tables import (COSTS, DASHBOARD_FILTERS, LINES, LISTING, LOAD_LOG, read_lines,
                                     read_table)
from tillroll.sources.warehouse import export_lines, read_export


# ---------------------------------------------------------------- inputs

def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines as stored: nine text columns plus source_file."""
    return read_lines(spark, tables_dir)


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines typed by the declared schema (exact working types)."""
    return clean.type_lines(raw_lines(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale lines."""
    return clean.valid_sales(typed(spark, tables_dir))


def dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale lines with calendar columns: all that reports on sales alone read."""
    return with_calendar(valid(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str, keep_sources: bool = False) -> DataFrame:
    """The enriched lines in exact working types."""
    return enrich_plan.enrich_exact(typed(spark, tables_dir), keep_sources=keep_sources)


# ---------------------------------------------------------------- core

def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its cells typed; malformed cells are null."""
    return for_report(typed(spark, tables_dir))


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines with positive quantity and unit price."""
    return for_report(valid(spark, tables_dir))


def enriched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table: valid lines, filled, with calendar and metrics."""
    return enrich_plan.conform(enriched(spark, tables_dir))


def _filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with the customer fill and its source."""
    return impute.fill_customer(valid(spark, tables_dir))


# ---------------------------------------------------------------- modes and fills

def invoice_customer_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent known customer of each invoice among its valid lines."""
    return impute.invoice_customer_mode(valid(spark, tables_dir))


def product_description_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent description of each product; null is a candidate."""
    return impute.product_description_mode(valid(spark, tables_dir))


def global_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overall most frequent customer and description (the fill fallbacks)."""
    lines = valid(spark, tables_dir)
    cust = modes.global_mode(lines, "CustomerID")
    desc = modes.global_mode(lines, "Description")
    return spark.range(1).select(
        cust.select("CustomerID").scalar().alias("customer_mode"),
        cust.select(F.coalesce("lines", F.lit(0))).scalar().cast("bigint").alias("customer_lines"),
        desc.select("Description").scalar().alias("description_mode"),
        desc.select(F.coalesce("lines", F.lit(0))).scalar().cast("bigint").alias("description_lines"))


def customer_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's customer, filled, and where it came from."""
    return _filled(spark, tables_dir).select(
        "index", "InvoiceNo", "CustomerID", F.col("CustomerSource").alias("source"))


def description_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's description, filled, and where it came from."""
    return impute.fill_description(valid(spark, tables_dir)).select(
        "index", "StockCode", "Description", F.col("DescriptionSource").alias("source"))


def imputation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per column and fill source."""
    return quality.imputation_audit(impute.fill_both(valid(spark, tables_dir)))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines with year, month, month name, weekday and weekday name."""
    lines = with_calendar(typed(spark, tables_dir))
    return for_report(lines.select("index", "InvoiceDate", *CALENDAR_COLUMNS))


# ---------------------------------------------------------------- performance

def _valid_with_year(spark, tables_dir):
    return valid(spark, tables_dir).withColumn("Year", F.year("InvoiceDate"))


def sales_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and quantity per product, year and country."""
    return for_report(performance.sales_volume(_valid_with_year(spark, tables_dir)))


def profit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean margin and revenue per product, year and country."""
    return for_report(performance.profit_summary(_valid_with_year(spark, tables_dir)))


def sales_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-count sales thirds per year and country."""
    volume = performance.sales_volume(_valid_with_year(spark, tables_dir))
    return for_report(performance.sales_tier(volume).select(
        "StockCode", "Year", "Country", "TotalSales", "bucket", "SalesCategory"))


def profit_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-count margin thirds per year and country."""
    summary = performance.profit_summary(_valid_with_year(spark, tables_dir))
    return for_report(performance.profit_tier(summary).select(
        "StockCode", "Year", "Country", "AvgProfitMargin", "bucket", "ProfitCategory"))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and both tiers per full product key."""
    return for_report(performance.product_performance(_valid_with_year(spark, tables_dir)))


def margin_tiers_with_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product performance with margins from each product's own cost ratio.

    Products without a usable ratio on file cost 80% of their price.
    """
    costs = read_table(spark, tables_dir, COSTS).select(F.col("StockCode").alias("_code"), "cost_ratio")
    lines = _valid_with_year(spark, tables_dir).join(costs, F.col("StockCode") == F.col("_code"), "left")
    known = F.abs("cost_ratio") < float("inf")
    ratio = F.coalesce(F.when(known, F.col("cost_ratio").try_cast("decimal(20,10)")), F.lit(DEFAULT_COST_RATIO))
    return for_report(performance.product_performance(lines, cost_ratio=ratio.cast("decimal(20,10)")))


# ---------------------------------------------------------------- quality

def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per column and whole-row duplicate figures of the raw lines."""
    return quality.raw_profile(raw_lines(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once over the nine CSV columns."""
    return quality.duplicates(raw_lines(spark, tables_dir))


def line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines set aside in a side table, with every reason."""
    side = new_work_dir(spark, "quarantine")
    quality.quarantine_reasons(raw_lines(spark, tables_dir)).write.parquet(side)
    return spark.read.parquet(side)


def raw_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty raw lines."""
    return quality.raw_preview(raw_lines(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with several descriptions, before and after normalising."""
    return quality.description_variants(raw_lines(spark, tables_dir))


def invoice_customer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose valid lines name more than one customer."""
    return quality.invoice_customer_conflicts(valid(spark, tables_dir))


def customer_country_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own customers seen in more than one country."""
    return quality.customer_country_changes(typed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, lines of invoices two or more months older than the file."""
    listing = read_table(spark, tables_dir, LISTING)
    return for_report(insights.late_arrivals(typed(spark, tables_dir), listing))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines priced far from their product's median."""
    return for_report(insights.price_outliers(valid(spark, tables_dir)))


# ---------------------------------------------------------------- reports

def product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's per-product table."""
    lines = _valid_with_year(spark, tables_dir)
    return for_report(reports.product_metrics(impute.fill_description(lines),
                                              performance.product_performance(lines)))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products overall."""
    return for_report(reports.top_products(impute.fill_description(valid(spark, tables_dir))))


def top_products_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products within each year and country."""
    return for_report(reports.top_products_within(dated(spark, tables_dir)))


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity, sales and products per country."""
    return for_report(reports.sales_by(dated(spark, tables_dir), ["Country"]))


def profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, cost, profit and margin per product and country."""
    return for_report(reports.profitability(dated(spark, tables_dir)))


def dashboard_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each saved dashboard filter."""
    filters = read_table(spark, tables_dir, DASHBOARD_FILTERS)
    lines = _valid_with_year(spark, tables_dir)
    tiers = performance.sales_tier(performance.sales_volume(lines)).select(
        *performance.PRODUCT_KEY, F.col("SalesCategory").alias("SalesCategory_in_sales_final"))
    tiered = impute.fill_customer(lines).join(tiers, list(performance.PRODUCT_KEY), "left")
    return for_report(reports.dashboard_slices(tiered, filters))


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by year and country, by year and overall."""
    return for_report(reports.sales_rollup(dated(spark, tables_dir)))


def country_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of its year's sales and its rank."""
    return for_report(reports.country_share_by_year(dated(spark, tables_dir)))


# ---------------------------------------------------------------- analyses

def seasonal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per country and the change from the previous month."""
    return for_report(insights.monthly_trend(dated(spark, tables_dir)))


def sales_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sales per weekday and hour."""
    return for_report(insights.time_profile(dated(spark, tables_dir)))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-mean quantity per product for the three months after the data."""
    return for_report(insights.seasonal_forecast(dated(spark, tables_dir)))


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer activity without the global fill."""
    return for_report(insights.customer_activity(_filled(spark, tables_dir)))


def product_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, invoices and quantity per product."""
    return insights.product_frequency(valid(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together on at least two invoices."""
    return insights.product_pairs(valid(spark, tables_dir))


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice totals, customer and time."""
    return for_report(insights.invoice_summary(_filled(spark, tables_dir)))


def value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and share below ten of quantity and unit price."""
    return insights.distribution(valid(spark, tables_dir))


def product_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year sales growth per product."""
    return for_report(insights.yearly_growth(dated(spark, tables_dir)))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of monthly first-purchase cohorts."""
    return insights.cohort_retention(_filled(spark, tables_dir))


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning customers per month."""
    return insights.new_vs_returning(_filled(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each product's buyers who bought it again."""
    return insights.repeat_purchase_rate(_filled(spark, tables_dir))


def return_rates_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sold, cancelled and the return rate per product."""
    return insights.return_rates(typed(spark, tables_dir))


def cancellation_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cancellation matched to the latest earlier sale it may undo."""
    lines = typed(spark, tables_dir)
    return insights.match_cancellations(lines, clean.valid_sales(lines))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price each product sold at."""
    return for_report(insights.price_history(valid(spark, tables_dir)))


def basket_size_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, mean lines and mean and median value per month."""
    invoices = insights.invoice_summary(valid(spark, tables_dir))
    return insights.basket_size_by_month(invoices)


def daily_sales_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales and the year-to-date total."""
    return for_report(insights.daily_running_total(dated(spark, tables_dir)))


def moving_average_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per country with the trailing seven-day average."""
    return for_report(insights.moving_average(dated(spark, tables_dir)))


def customer_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest gap between a customer's purchase days."""
    return insights.purchase_gaps(_filled(spark, tables_dir))


def slow_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products without a sale in the last ninety days of the data."""
    return for_report(insights.slow_movers(dated(spark, tables_dir)))


# ---------------------------------------------------------------- landing and publishing

def next_run_id(log: DataFrame) -> int:
    """One past the largest run id in a load log (a single value)."""
    return int(log.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0])


def landing_discover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files a load considers, one per base name."""
    return landing.discover(read_table(spark, tables_dir, LISTING))


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which candidate files a restarted load loads and which it skips."""
    return landing.load_plan(read_table(spark, tables_dir, LISTING),
                             read_table(spark, tables_dir, LOAD_LOG))


def landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every candidate file not yet loaded into a new staging table.

    Staging and the run's log entries go to a fresh folder below the
    shared checkpoint folder; the loaded lines are returned as read back.
    """
    work = new_work_dir(spark, "ingest")
    log = read_table(spark, tables_dir, LOAD_LOG)
    return landing.ingest(read_lines(spark, tables_dir), read_table(spark, tables_dir, LISTING),
                          log, f"{work}/staging", f"{work}/log", next_run_id(log))


def publish_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the enriched lines (by day, clustered by customer) and read them back."""
    target = new_work_dir(spark, "published")
    publish(with_day(enrich_plan.enrich(typed(spark, tables_dir))), target)
    return read_published(spark, target).select(*refresh_plan.PUBLISHED_WITH_DAY)


def warehouse_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the enriched lines as plain load files for the warehouse and read them back."""
    target = new_work_dir(spark, "export")
    lines = enriched_lines(spark, tables_dir)
    export_lines(lines, target)
    return read_export(spark, target, lines.schema)


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's sales grew as later files landed."""
    return for_report(insights.restatements(valid(spark, tables_dir), landing_discover(spark, tables_dir)))


# ---------------------------------------------------------------- graphs, sketches, models

def product_copurchase_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of products often bought together."""
    return graph.copurchase_groups(valid(spark, tables_dir))


def linked_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked through shared invoices."""
    return graph.linked_customers(valid(spark, tables_dir))


def product_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by co-purchase centrality."""
    return graph.product_pagerank(valid(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct own customers per country and month."""
    return sketches.approx_distinct_customers(valid(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate unit-price quartiles per country."""
    return sketches.approx_quartiles(valid(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on more than one percent of valid lines."""
    return sketches.heavy_hitters(valid(spark, tables_dir))


def stratified_line_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A one percent sample of valid lines per country.

    Each line draws from its stored position (file name and row index), so
    the same seed selects the same lines in every run and in every copy of
    the table, and copies of a line draw independently.
    """
    scan = read_table(spark, tables_dir, LINES)
    located = scan.select("*", F.col("_metadata.file_name").alias("_file"),
                          F.col("_metadata.row_index").alias("_row"))
    lines = clean.valid_sales(clean.type_lines(located))
    sample = sketches.stratified_sample(lines, seed=seed, identity=[F.col("_file"), F.col("_row")])
    return for_report(sample.drop("_file", "_row"))


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scores per customer."""
    activity = insights.customer_activity(_filled(spark, tables_dir))
    return for_report(customers.rfm_segments(activity))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segments of customers by k-means."""
    activity = insights.customer_activity(_filled(spark, tables_dir))
    return for_report(customers.kmeans_segments(activity))


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's probability of not buying in the next ninety days."""
    return for_report(customers.churn_propensity(_filled(spark, tables_dir)))


def demand_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned forecast of the last three months from the months before."""
    return forecast.learned_forecast(dated(spark, tables_dir))


def returns_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation lines, quantity and value returned per country and month."""
    return for_report(insights.returns_by_month(typed(spark, tables_dir)))


def customer_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in equal-count spending bands within each country."""
    return for_report(customers.value_bands(_filled(spark, tables_dir)))


def basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product customers add when they buy two or more certain others."""
    return patterns.basket_rules(valid(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common orders in which customers buy products, and how often the last step follows."""
    return patterns.purchase_sequences(insights.direct_customer_lines(_filled(spark, tables_dir)))


def sales_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a product's monthly sales changed suddenly and stayed at a new level."""
    return patterns.level_shifts(valid(spark, tables_dir))
