"""Dashboard reports over the enriched lines.

Sales are always recomputed as the sum of Quantity * UnitPrice over lines;
the product metrics repeated on every line are never summed.  Inputs are
the enriched lines in exact types (decimal money).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import DEFAULT_COST_RATIO, cost_price, sales_value
from tillroll.operators.clean import known
from tillroll.operators.modes import group_mode
from tillroll.operators.performance import PRODUCT_KEY

METRIC_COLUMNS = ("TotalSales", "TotalQuantity", "AvgProfitMargin",
                  "SalesCategory_in_sales_final", "ProfitCategory")


def product_metrics(lines: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per full product key: usual description, metrics and tiers.

    ``lines`` have filled descriptions; ``metrics`` are those of
    ``product_performance`` and join the descriptions key by key, not line by line.
    """
    usual = group_mode(lines, "Description", list(PRODUCT_KEY), nulls_vote=True)
    return metrics.join(usual, list(PRODUCT_KEY)).select(*PRODUCT_KEY, "Description", *METRIC_COLUMNS)


def top_products(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest sales, ties by StockCode."""
    lines = enriched.where(F.col("StockCode").isNotNull())
    totals = lines.groupBy("StockCode").agg(
        F.sum(sales_value()).alias("sales"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"))
    order = [F.col("sales").desc(), F.col("StockCode").asc()]
    top = totals.orderBy(*order).limit(n)
    names = group_mode(lines, "Description", ["StockCode"], nulls_vote=True).select(
        "StockCode", "Description")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.join(names, "StockCode", "left").select(
        "rank", "StockCode", "Description", "sales", "quantity")


def top_products_within(enriched: DataFrame, within=("Year", "Country"), n: int = 10) -> DataFrame:
    """The ``n`` best-selling products within each group."""
    lines = known(enriched, "StockCode", *within)
    totals = lines.groupBy(*within, "StockCode").agg(
        F.sum(sales_value()).alias("sales"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"))
    w = Window.partitionBy(*within).orderBy(F.col("sales").desc(), F.col("StockCode").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(*within, "rank", "StockCode", "sales", "quantity"))


def sales_by(enriched: DataFrame, by=("Country",)) -> DataFrame:
    """Lines, quantity, sales and distinct products per group (null groups left out)."""
    lines = known(enriched, *by)
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"),
        F.sum(sales_value()).alias("sales"),
        F.count_distinct("StockCode").alias("products"))


def profitability(enriched: DataFrame, by=("StockCode", "Country"),
                  cost_ratio=DEFAULT_COST_RATIO) -> DataFrame:
    """Sales, cost, profit and margin per group."""
    lines = known(enriched, *by)
    out = lines.groupBy(*by).agg(
        F.sum(sales_value()).alias("sales"),
        F.sum(F.col("Quantity") * cost_price("UnitPrice", cost_ratio)).alias("cost"))
    out = out.withColumn("profit", F.col("sales") - F.col("cost"))
    return out.withColumn("margin", F.try_divide(F.col("profit").cast("double"),
                                                 F.col("sales").cast("double")))


def select_slice(enriched: DataFrame, years=None, countries=None, categories=None,
                 category_col: str = "SalesCategory_in_sales_final") -> DataFrame:
    """Lines passing every given list; ``None`` keeps everything, [] nothing."""
    out = enriched
    if years is not None:
        out = out.where(F.col("Year").isin(list(years)))
    if countries is not None:
        out = out.where(F.col("Country").isin(list(countries)))
    if categories is not None:
        out = out.where(F.col(category_col).isin(list(categories)))
    return out


def _filter_cells(enriched: DataFrame, filters: DataFrame, category_col: str):
    """(filter_id, cell) for every (Year, Country, tier) cell a filter keeps.

    Both sides are small: cells are bounded by years x countries x 3 tiers.
    """
    cell = ["Year", "Country", category_col]
    cells = enriched.select(*cell).distinct()

    def passes(list_col, value_col):
        return F.col(list_col).isNull() | F.coalesce(
            F.array_contains(F.col(list_col), F.col(value_col)), F.lit(False))

    f = filters.select("filter_id", "years", "countries", "categories")
    return cells.join(f, passes("years", "Year") & passes("countries", "Country")
                      & passes("categories", category_col)).select("filter_id", *cell)


def _on_cell(left: DataFrame, right: DataFrame, category_col: str):
    return ((left["Year"].eqNullSafe(right["Year"])) & (left["Country"].eqNullSafe(right["Country"]))
            & (left[category_col].eqNullSafe(right[category_col])))


def slice_members(enriched: DataFrame, filters: DataFrame,
                  category_col: str = "SalesCategory_in_sales_final") -> DataFrame:
    """(filter_id, index) of every line each saved filter keeps."""
    matches = _filter_cells(enriched, filters, category_col)
    lines = enriched.select("index", "Year", "Country", category_col)
    return lines.join(matches, _on_cell(lines, matches, category_col)).select("filter_id", "index")


def dashboard_slices(enriched: DataFrame, filters: DataFrame,
                     category_col: str = "SalesCategory_in_sales_final") -> DataFrame:
    """Totals of the lines each saved filter keeps, one row per filter.

    Lines are first reduced to one row per (Year, Country, tier, customer)
    cell.  The distinct cells are matched against the filters' lists (both
    sides are small: cells are bounded by years x countries x 3 tiers), and
    the matches are joined back to the reduced rows on the cell with
    null-safe equality, so a filter without a list also counts lines with a
    null in that column.
    """
    cell = ["Year", "Country", category_col]
    reduced = enriched.groupBy(*cell, "CustomerID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"),
        F.sum(sales_value()).alias("sales"))
    matches = _filter_cells(reduced, filters, category_col)
    keyed = reduced.join(matches, _on_cell(reduced, matches, category_col))
    per_filter = keyed.groupBy("filter_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales").alias("sales"),
        F.count_distinct("CustomerID").alias("customers"))
    out = filters.select("filter_id", "filter_name").join(per_filter, "filter_id", "left")
    return out.select(
        "filter_id", "filter_name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def sales_rollup(enriched: DataFrame) -> DataFrame:
    """Totals per (Year, Country), per Year and overall, labelled by level."""
    agg = enriched.rollup("Year", "Country").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"),
        F.sum(sales_value()).alias("sales"))
    level = (F.when(F.col("_g") == 0, F.lit("year_country"))
             .when(F.col("_g") == 1, F.lit("year")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "Year", "Country", "lines", "quantity", "sales")


def country_share_by_year(enriched: DataFrame) -> DataFrame:
    """Each country's sales, share of its year's sales and rank in the year."""
    lines = known(enriched, "Year", "Country")
    per = lines.groupBy("Year", "Country").agg(F.sum(sales_value()).alias("sales"))
    year = Window.partitionBy("Year")
    ranked = Window.partitionBy("Year").orderBy(F.col("sales").desc(), F.col("Country").asc())
    return per.select(
        "Year", "Country", "sales",
        F.try_divide(F.col("sales").cast("double"),
                     F.sum("sales").over(year).cast("double")).alias("share"),
        F.row_number().over(ranked).alias("rank"))
