"""Product performance per product key (StockCode, Year, Country).

Sales, quantity and margin come from one aggregation with partial
aggregation, so the input shrinks to one row per key before the shuffle.
Tiers are thirds of each (Year, Country), computed after aggregating from
each product's position in the whole order, so that a country with most of
the products is spread over the cluster like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import DEFAULT_COST_RATIO, cost_price, profit_margin, sales_value
from tillroll.functions.tiers import TIER_LABELS, tier_label
from tillroll.operators.ranking import with_group_ntile

PRODUCT_KEY = ("StockCode", "Year", "Country")
TIER_WITHIN = ("Year", "Country")
MARGIN_DECIMALS = 6


def product_aggregates(lines: DataFrame, key=PRODUCT_KEY, cost_ratio=DEFAULT_COST_RATIO) -> DataFrame:
    """TotalSales, TotalQuantity and AvgProfitMargin per key, null keys included.

    The margin is the unweighted mean of per-line margins, rounded to
    ``MARGIN_DECIMALS`` places so that tiers rank the margin and not float
    noise.  ``cost_ratio`` may be a number or a per-line Column.
    """
    margin = profit_margin(F.col("UnitPrice"), cost_price("UnitPrice", cost_ratio))
    return lines.groupBy(*key).agg(
        F.sum(sales_value()).alias("TotalSales"),
        F.sum(F.col("Quantity").cast("bigint")).alias("TotalQuantity"),
        F.round(F.avg(margin), MARGIN_DECIMALS).alias("AvgProfitMargin"),
    )


def sales_volume(lines: DataFrame, key=PRODUCT_KEY) -> DataFrame:
    """TotalSales and TotalQuantity per key, null keys included."""
    return lines.groupBy(*key).agg(
        F.sum(sales_value()).alias("TotalSales"),
        F.sum(F.col("Quantity").cast("bigint")).alias("TotalQuantity"),
    )


def profit_summary(lines: DataFrame, key=PRODUCT_KEY, cost_ratio=DEFAULT_COST_RATIO) -> DataFrame:
    """AvgProfitMargin and Profit_TotalSales (revenue, despite the name) per key."""
    margin = profit_margin(F.col("UnitPrice"), cost_price("UnitPrice", cost_ratio))
    return lines.groupBy(*key).agg(
        F.round(F.avg(margin), MARGIN_DECIMALS).alias("AvgProfitMargin"),
        F.sum(sales_value()).alias("Profit_TotalSales"),
    )


def with_tier_bucket(df: DataFrame, metric: str, within=TIER_WITHIN, tiebreak: str = "StockCode") -> DataFrame:
    """Add ``bucket``: thirds by descending metric within groups, ties by ascending key, nulls last."""
    order = [F.col(metric).desc(), F.col(tiebreak).asc_nulls_last()]
    return with_group_ntile(df, 3, list(within), order)


def tier(df: DataFrame, metric: str, label_col: str, within=TIER_WITHIN,
         labels=TIER_LABELS, tiebreak: str = "StockCode") -> DataFrame:
    """Rows with non-null ``within`` keys, plus ``bucket`` and ``label_col``."""
    src = df
    for key in within:
        src = src.where(F.col(key).isNotNull())
    out = with_tier_bucket(src, metric, within, tiebreak)
    return out.withColumn(label_col, tier_label(F.col("bucket"), labels))


def sales_tier(volume: DataFrame, labels=TIER_LABELS) -> DataFrame:
    """Sales tiers per (Year, Country); null-StockCode groups take a place."""
    return tier(volume, "TotalSales", "SalesCategory", labels=labels)


def profit_tier(summary: DataFrame, labels=TIER_LABELS) -> DataFrame:
    """Margin tiers per (Year, Country) over rows with a full product key."""
    return tier(summary.where(F.col("StockCode").isNotNull()), "AvgProfitMargin",
                "ProfitCategory", labels=labels)


def product_performance(lines: DataFrame, cost_ratio=DEFAULT_COST_RATIO,
                        labels=TIER_LABELS) -> DataFrame:
    """One row per full product key with metrics and both tiers.

    The sales tier is computed while null-StockCode groups are still
    present, the margin tier after they are dropped.
    """
    agg = product_aggregates(lines, cost_ratio=cost_ratio)
    in_scope = agg.where(F.col("Year").isNotNull() & F.col("Country").isNotNull())
    by_sales = with_tier_bucket(in_scope, "TotalSales").withColumn(
        "SalesCategory_in_sales_final", tier_label(F.col("bucket"), labels)).drop("bucket")
    full = by_sales.where(F.col("StockCode").isNotNull())
    by_margin = with_tier_bucket(full, "AvgProfitMargin").withColumn(
        "ProfitCategory", tier_label(F.col("bucket"), labels))
    return by_margin.select(*PRODUCT_KEY, "TotalSales", "TotalQuantity", "AvgProfitMargin",
                            "SalesCategory_in_sales_final", "ProfitCategory")

