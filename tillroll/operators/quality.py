"""Data-quality checks on raw and typed lines.

All of them are aggregations with map-side combining or narrow projections;
none removes rows from the data it inspects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cells import (parse_customer, parse_invoice_time, parse_price,
                                      parse_quantity)
from tillroll.functions.text import normalized_name
from tillroll.operators.clean import RAW_COLUMNS, SOURCE_COLUMN


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """One row per column: column_name and its null count, from one pass."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "null_count")


def duplicates(df: DataFrame, cols=RAW_COLUMNS, count_name: str = "occurrences") -> DataFrame:
    """Distinct rows over ``cols`` that occur more than once, with their count.

    Nulls compare equal.  Partial aggregation collapses copies map-side, so
    a row repeated millions of times costs one row per map task in the
    shuffle.
    """
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_stats(df: DataFrame, cols=RAW_COLUMNS) -> DataFrame:
    """One row: total_rows, duplicate_groups and extra_copies over ``cols``."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
    )


def raw_profile(raw: DataFrame, cols=RAW_COLUMNS) -> DataFrame:
    """Per column: null_count, plus the whole-table row and duplicate figures.

    The totals come in as scalar subqueries, so the null counts and the
    duplicate statistics are two independent aggregations over the input.
    """
    stats = duplicate_stats(raw, cols)
    profile = null_counts(raw)
    return profile.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        stats.select(F.coalesce("total_rows", F.lit(0)).cast("bigint")).scalar().alias("total_rows"),
        stats.select("duplicate_groups").scalar().alias("duplicate_groups"),
        stats.select(F.coalesce("extra_copies", F.lit(0)).cast("bigint")).scalar().alias("extra_copies"),
    )


# Reasons a raw line is set aside, in reporting order.
QUARANTINE_REASONS = ("missing_quantity", "bad_quantity", "missing_price", "bad_price",
                      "missing_date", "bad_date", "bad_customer", "not_sale")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows the enrichment drops or cannot fully use, with every reason.

    A missing customer or description is not a reason: it is filled.
    """
    qty, price = parse_quantity("Quantity"), parse_price("UnitPrice")
    checks = {
        "missing_quantity": F.col("Quantity").isNull(),
        "bad_quantity": F.col("Quantity").isNotNull() & qty.isNull(),
        "missing_price": F.col("UnitPrice").isNull(),
        "bad_price": F.col("UnitPrice").isNotNull() & price.isNull(),
        "missing_date": F.col("InvoiceDate").isNull(),
        "bad_date": F.col("InvoiceDate").isNotNull() & parse_invoice_time("InvoiceDate").isNull(),
        "bad_customer": F.col("CustomerID").isNotNull() & parse_customer("CustomerID").isNull(),
        "not_sale": qty.isNotNull() & price.isNotNull() & ((qty <= 0) | (price <= 0)),
    }
    tagged = F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS])
    reasons = F.filter(tagged, lambda x: x.isNotNull())
    return (raw.select("index", SOURCE_COLUMN, reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows in a stated order, with their position 1..n.

    A distributed top-n; only the n kept rows are numbered.
    """
    order = order_by or [F.col(c).asc_nulls_last() for c in df.columns]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *df.columns)


def raw_preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """First raw lines by index, then source file, then the other cells as text."""
    rest = [c for c in RAW_COLUMNS if c != "index"]
    order = ([F.col("index").asc_nulls_last(), F.col(SOURCE_COLUMN).asc_nulls_last()]
             + [F.col(c).cast("string").asc_nulls_last() for c in rest])
    return preview(raw.select(*RAW_COLUMNS, SOURCE_COLUMN), n, order)


def imputation_audit(filled: DataFrame) -> DataFrame:
    """Lines per (column, fill source) and their share of all lines."""
    pairs = filled.select(F.explode(F.array(
        F.struct(F.lit("CustomerID").alias("column_name"), F.col("CustomerSource").alias("source")),
        F.struct(F.lit("Description").alias("column_name"), F.col("DescriptionSource").alias("source")),
    )).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "source").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("lines") / total)


def description_variants(lines: DataFrame) -> DataFrame:
    """Products with more than one exact description, and the count after
    NFC composition, trimming and upper-casing.

    Names are made distinct first, so the Python normaliser sees each
    (product, name) pair once rather than every line.
    """
    src = lines.where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
    names = src.select("StockCode", "Description").distinct()
    per_name = names.withColumn("_norm", normalized_name(F.col("Description")))
    return (per_name.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct("_norm").alias("normalized_variants"))
        .where(F.col("variants") > 1))


def invoice_customer_conflicts(valid: DataFrame) -> DataFrame:
    """Invoices whose valid lines name two or more customers."""
    src = valid.where(F.col("InvoiceNo").isNotNull())
    per_pair = src.groupBy("InvoiceNo", "CustomerID").agg(F.count(F.lit(1)).alias("_n"))
    return (per_pair.groupBy("InvoiceNo").agg(
        F.count("CustomerID").alias("customers"),
        F.sort_array(F.collect_list("CustomerID")).alias("customer_list"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("CustomerID").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("missing"))
        .where(F.col("customers") >= 2))


def customer_country_changes(typed: DataFrame) -> DataFrame:
    """Own customers seen under two or more countries, with the sorted list."""
    pairs = (typed.where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull())
             .select("CustomerID", "Country").distinct())
    return (pairs.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sort_array(F.collect_list("Country")).alias("country_list"))
        .where(F.col("countries") >= 2))
