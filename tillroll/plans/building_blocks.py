"""Each building block of the enrichment as a job over a folder of tables.

The composite jobs in ``jobs`` chain these blocks; exposing them one by one
lets a data team inspect and test every step (a parser, a filter, a lookup
join, a fill) on the real tables.  Every job takes (spark, tables_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar
from tillroll.functions.cells import parse_customer, parse_invoice_time
from tillroll.functions.money import cost_price as cost_price_col
from tillroll.functions.money import profit_margin as profit_margin_col
from tillroll.functions.money import sales_value as sales_value_col
from tillroll.functions.tiers import tier_label as tier_label_col
from tillroll.operators import clean, impute, modes, performance, quality, reports
from tillroll.plans import enrich as enrich_plan
from tillroll.plans import jobs
from tillroll.plans.output import for_report
from tillroll.session import new_work_dir
from tillroll.sources.published import publish, read_published, with_day
from tillroll.sources.tables import DASHBOARD_FILTERS, read_table


def _valid(spark, tables_dir):
    return jobs.valid(spark, tables_dir)


def _with_year(spark, tables_dir):
    return _valid(spark, tables_dir).withColumn("Year", F.year("InvoiceDate"))


# ---------------------------------------------------------------- filters and projections

def filter_valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines with positive quantity and positive unit price."""
    return jobs.valid_sales(spark, tables_dir)


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that carry their own customer (the lines customer modes count)."""
    return for_report(clean.known(_valid(spark, tables_dir), "CustomerID"))


def sales_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's value, quantity times unit price."""
    return for_report(_valid(spark, tables_dir).select("index", sales_value_col().alias("SalesValue")))


def filter_positive_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines whose value is above zero (a negative times a negative stays)."""
    lines = jobs.typed(spark, tables_dir).withColumn("SalesValue", sales_value_col())
    return for_report(clean.positive_sales(lines).select("index", "Quantity", "UnitPrice", "SalesValue"))


def cost_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's unit cost at 80% of the unit price."""
    return for_report(_valid(spark, tables_dir).select(
        "index", "UnitPrice", cost_price_col("UnitPrice").alias("CostPrice")))


def profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's margin, (price - cost) / price."""
    lines = _valid(spark, tables_dir)
    margin = profit_margin_col(F.col("UnitPrice"), cost_price_col("UnitPrice"))
    return for_report(lines.select("index", margin.cast("double").alias("ProfitMargin")))


def fill_from_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with a missing customer taken from their invoice only."""
    filled = impute.fill_customer(_valid(spark, tables_dir), global_fallback=False)
    return filled.select("index", "InvoiceNo", "CustomerID")


def fill_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with every missing customer set to the overall mode."""
    lines = _valid(spark, tables_dir)
    mode = modes.global_mode_value(lines, "CustomerID")
    return lines.select("index", F.coalesce(F.col("CustomerID"), mode).alias("CustomerID"))


def tier_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales tier buckets of each product key and their labels."""
    volume = performance.sales_volume(_with_year(spark, tables_dir))
    tiered = performance.with_tier_bucket(
        volume.where(F.col("Year").isNotNull() & F.col("Country").isNotNull()), "TotalSales")
    return tiered.select("StockCode", "Year", "Country", "bucket",
                         tier_label_col(F.col("bucket")).alias("label"))


def reshape_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice customer lookup reshaped for joining: kept, renamed, dropped."""
    lookup = impute.invoice_customer_mode(_valid(spark, tables_dir))
    return clean.reshape(lookup, rename={"CustomerID": "MostCommonCustomerID"}, drop=["lines"])


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published lines in the legacy warehouse types (money as floats)."""
    return enrich_plan.conform(enrich_plan.enrich_exact(jobs.typed(spark, tables_dir)),
                               enrich_plan.PUBLISHED_COMPAT)


# ---------------------------------------------------------------- joins

def join_customer_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line with its invoice's most frequent customer."""
    lines = _valid(spark, tables_dir)
    lookup = impute.invoice_customer_mode(lines).select(
        "InvoiceNo", F.col("CustomerID").alias("MostCommonCustomerID"))
    return lines.join(lookup, "InvoiceNo", "left").select(
        "index", "InvoiceNo", "CustomerID", "MostCommonCustomerID")


def join_description_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line with its product's most frequent description."""
    lines = _valid(spark, tables_dir)
    lookup = impute.product_description_mode(lines).select(
        "StockCode", F.col("Description").alias("MostCommonDescription"))
    return lines.join(lookup, "StockCode", "left").select(
        "index", "StockCode", "Description", "MostCommonDescription")


def join_sales_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales volume and profit summary merged on the product key (null keys drop out)."""
    lines = _with_year(spark, tables_dir)
    key = list(performance.PRODUCT_KEY)
    merged = performance.sales_volume(lines).join(performance.profit_summary(lines), key, "inner")
    return for_report(merged)


def join_sales_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product performance with its sales tier attached again from the tier table."""
    lines = _with_year(spark, tables_dir)
    perf = performance.product_performance(lines)
    tiers = performance.sales_tier(performance.sales_volume(lines)).select(
        *performance.PRODUCT_KEY, F.col("SalesCategory").alias("SalesCategory_in_sales"))
    return for_report(perf.join(tiers, list(performance.PRODUCT_KEY), "left"))


def join_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line with its product key's metrics (null when a key part is null)."""
    lines = _with_year(spark, tables_dir)
    perf = performance.product_performance(lines)
    joined = lines.join(perf, list(performance.PRODUCT_KEY), "left")
    return for_report(joined.select("index", *performance.PRODUCT_KEY, "TotalSales", "TotalQuantity",
                                    "AvgProfitMargin", "SalesCategory_in_sales_final", "ProfitCategory"))


# ---------------------------------------------------------------- counts and modes

def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of landed lines."""
    return quality.row_count(jobs.raw_lines(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per raw column, one row per column."""
    return quality.null_counts(jobs.raw_lines(spark, tables_dir))


def group_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per (invoice, known customer): the counts the invoice vote uses."""
    lines = clean.known(_valid(spark, tables_dir), "InvoiceNo", "CustomerID")
    return modes.value_counts(lines, "CustomerID", by=["InvoiceNo"])


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per known customer: the counts the overall vote uses."""
    return modes.value_counts(clean.known(_valid(spark, tables_dir), "CustomerID"), "CustomerID")


def global_customer_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer on the most valid lines and that count."""
    return modes.global_mode(_valid(spark, tables_dir), "CustomerID")


def global_description_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The description on the most valid lines and that count."""
    return modes.global_mode(_valid(spark, tables_dir), "Description")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty typed lines by index, then source file."""
    lines = jobs.typed(spark, tables_dir)
    order = [F.col("index").asc_nulls_last(), F.col("source_file").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in lines.columns if c not in ("index", "source_file")]]
    return for_report(quality.preview(lines, 20, order))


# ---------------------------------------------------------------- scalar functions

def _raw_and(spark, tables_dir, raw_col, parsed, name):
    raw = jobs.raw_lines(spark, tables_dir)
    return for_report(raw.select("index", F.col(raw_col).alias(f"{raw_col}Text"), parsed.alias(name)))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw invoice time with its parsed wall-clock value."""
    return _raw_and(spark, tables_dir, "InvoiceDate", parse_invoice_time("InvoiceDate"), "InvoiceDate")


def customer_id_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw customer cell with its 64-bit id (null unless a whole number)."""
    return _raw_and(spark, tables_dir, "CustomerID", parse_customer("CustomerID"), "CustomerID")


def _date_part(spark, tables_dir, name):
    lines = jobs.typed(spark, tables_dir)
    return lines.select("index", calendar.calendar_columns(F.col("InvoiceDate"))[name].alias(name))


def date_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year of each typed line."""
    return _date_part(spark, tables_dir, "Year")


def date_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month number of each typed line."""
    return _date_part(spark, tables_dir, "Month")


def date_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full English month name of each typed line."""
    return _date_part(spark, tables_dir, "MonthName")


def date_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday number (Sunday 1) of each typed line."""
    return _date_part(spark, tables_dir, "DayOfWeek")


def date_day_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full English weekday name of each typed line."""
    return _date_part(spark, tables_dir, "NameOfDay")


# ---------------------------------------------------------------- composites and sinks

def impute_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer fill: own, else invoice mode, else overall mode, with the source."""
    return jobs.customer_fill(spark, tables_dir)


def impute_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description fill: own, else product mode, else overall mode, with the source."""
    return jobs.description_fill(spark, tables_dir)


def dashboard_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published lines each saved dashboard filter keeps, as (filter_id, index)."""
    lines = jobs.enriched(spark, tables_dir)
    return reports.slice_members(lines, read_table(spark, tables_dir, DASHBOARD_FILTERS))


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the published lines as a plain Parquet table, replacing it, and read it back."""
    target = new_work_dir(spark, "sink-overwrite")
    publish(enrich_plan.enrich(jobs.typed(spark, tables_dir)), target, partition_by=None)
    return spark.read.parquet(target)


def sink_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the published lines partitioned by invoice day and read them back."""
    target = new_work_dir(spark, "sink-partitioned")
    publish(with_day(enrich_plan.enrich(jobs.typed(spark, tables_dir))), target, cluster_by=())
    return read_published(spark, target).select(*enrich_plan.PUBLISHED_COLUMNS, "InvoiceDay")


def sink_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write by day, each customer's rows together, and read back."""
    return jobs.publish_enriched(spark, tables_dir)
