"""The enrichment job: typed lines in, the 19 published columns out.

Plan shape: the valid lines feed three aggregations (lines per invoice and
customer, lines per product and description, product performance); the
overall modes are scalar subqueries over the first two.  Complete lines pass
by, lines missing a customer or a description are joined to the two mode
lookups, and every line is joined to its product metrics.  Each
aggregation reads only the columns it needs from the scan and combines
map-side; the lookups have one row per group, so adaptive execution
broadcasts them when they are measured small and otherwise falls back to a
sort-merge join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, TimestampNTZType, TimestampType)

from tillroll.functions.calendar import with_calendar
from tillroll.functions.cells import PRICE_TYPE
from tillroll.functions.money import DEFAULT_COST_RATIO
from tillroll.functions.tiers import TIER_LABELS
from tillroll.operators.clean import valid_sales
from tillroll.operators.impute import fill_both
from tillroll.operators.performance import PRODUCT_KEY, product_performance

# The published columns and the types reports see.
PUBLISHED: list[tuple[str, DataType]] = [
    ("index", LongType()),
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", IntegerType()),
    ("InvoiceDate", TimestampType()),
    ("UnitPrice", DoubleType()),
    ("CustomerID", LongType()),
    ("Country", StringType()),
    ("Year", IntegerType()),
    ("Month", IntegerType()),
    ("MonthName", StringType()),
    ("DayOfWeek", IntegerType()),
    ("NameOfDay", StringType()),
    ("Product_Performance_TotalSales", DoubleType()),
    ("TotalQuantity", LongType()),
    ("AvgProfitMargin", DoubleType()),
    ("SalesCategory_in_sales_final", StringType()),
    ("ProfitCategory", StringType()),
]

# Exact working types: decimals for money and wall-clock time.  Reports that
# sum money should start from these, then cast with ``conform`` at the end.
PUBLISHED_EXACT: list[tuple[str, DataType]] = [
    (name, {"InvoiceDate": TimestampNTZType(), "UnitPrice": PRICE_TYPE,
            "Product_Performance_TotalSales": DecimalType(38, PRICE_TYPE.scale)}.get(name, dtype))
    for name, dtype in PUBLISHED
]

# The legacy warehouse types: float money, for existing consumers.  Ids and totals are 64 bits
# wide, as the warehouse's own integers are, since 32 bits don't hold those of large tables.
PUBLISHED_COMPAT: list[tuple[str, DataType]] = [
    (name, {"UnitPrice": FloatType(), "Product_Performance_TotalSales": FloatType(),
            "AvgProfitMargin": FloatType()}.get(name, dtype))
    for name, dtype in PUBLISHED
]

PUBLISHED_COLUMNS = [name for name, _ in PUBLISHED]


def conform(df: DataFrame, schema=PUBLISHED, rename: dict | None = None) -> DataFrame:
    """Order and cast columns to a published schema in one projection."""
    rename = rename or {}
    return df.select(*[F.col(rename.get(name, name)).cast(dtype).alias(name)
                       for name, dtype in schema])


def enrich_exact(typed: DataFrame, cost_ratio=DEFAULT_COST_RATIO, labels=TIER_LABELS,
                 keep_sources: bool = False) -> DataFrame:
    """Valid typed lines with fills, calendar and product metrics, exact types.

    With ``keep_sources`` the CustomerSource and DescriptionSource columns
    saying where each filled value came from are kept as well.
    """
    valid = with_calendar(valid_sales(typed))
    performance = product_performance(valid, cost_ratio=cost_ratio, labels=labels)
    lines = fill_both(valid)
    joined = lines.join(performance, on=list(PRODUCT_KEY), how="left")
    rename = {"Product_Performance_TotalSales": "TotalSales"}
    columns = [F.col(rename.get(name, name)).cast(dtype).alias(name)
               for name, dtype in PUBLISHED_EXACT]
    if keep_sources:
        columns += [F.col("CustomerSource"), F.col("DescriptionSource")]
    return joined.select(*columns)


def enrich(typed: DataFrame, cost_ratio=DEFAULT_COST_RATIO, labels=TIER_LABELS,
           schema=PUBLISHED) -> DataFrame:
    """The published table: one row per valid line, 19 columns."""
    return conform(enrich_exact(typed, cost_ratio, labels), schema)
