"""Filling missing customers and descriptions from the most frequent value.

A missing value is taken from its group's mode (the invoice for customers,
the product for descriptions), else from the overall mode.  Modes are counted
over the lines as given, before any fill, and a present value is never
changed.  Only the lines that lack a value are joined to the lookup; lines
that keep their own value pass by without a shuffle, which matters when most
lines are complete.  The lookups have one row per group and are joined with
a plain left join, so adaptive execution can broadcast them when their
measured size is small and split skewed line partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.modes import best_of_counts, group_mode


def invoice_customer_mode(lines: DataFrame) -> DataFrame:
    """Most frequent known customer per invoice: InvoiceNo, CustomerID, lines."""
    return group_mode(lines, "CustomerID", ["InvoiceNo"])


def product_description_mode(lines: DataFrame) -> DataFrame:
    """Most frequent description per product, null being a candidate."""
    return group_mode(lines, "Description", ["StockCode"], nulls_vote=True)


def customer_lookup(lines: DataFrame, global_fallback: bool = True):
    """The invoice customer modes and the overall mode (a scalar Column).

    Both are taken from the same count of lines per (invoice, customer),
    null invoices included; the overall mode is a scalar subquery,
    evaluated once on the cluster.
    """
    counts = (lines.where(F.col("CustomerID").isNotNull())
              .groupBy("InvoiceNo", "CustomerID").agg(F.count(F.lit(1)).alias("_n")))
    modes = best_of_counts(counts.where(F.col("InvoiceNo").isNotNull()), "CustomerID",
                           ["InvoiceNo"]).select(
        "InvoiceNo", F.col("CustomerID").alias("_invoice_customer"))
    overall = best_of_counts(counts.groupBy("CustomerID").agg(F.sum("_n").alias("_n")), "CustomerID")
    fallback = (overall.select("CustomerID").scalar() if global_fallback
                else F.lit(None).cast("bigint"))
    return modes, fallback


def description_lookup(lines: DataFrame, nulls_vote: bool = True):
    """The product description modes and the overall mode (a scalar Column).

    Both are taken from the same count of lines per (product, description),
    nulls included.
    """
    counts = lines.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("_n"))
    voters = counts.where(F.col("StockCode").isNotNull())
    if not nulls_vote:
        voters = voters.where(F.col("Description").isNotNull())
    modes = best_of_counts(voters, "Description", ["StockCode"]).select(
        "StockCode", F.col("Description").alias("_product_description"))
    overall = best_of_counts(
        counts.where(F.col("Description").isNotNull())
        .groupBy("Description").agg(F.sum("_n").alias("_n")), "Description")
    return modes, overall.select("Description").scalar()


def apply_customer(df: DataFrame, lookup, source_col: str = "CustomerSource") -> DataFrame:
    """Fill CustomerID of ``df`` from a ``customer_lookup`` and record the source."""
    modes, fallback = lookup
    own, by_invoice = F.col("CustomerID"), F.col("_invoice_customer")
    return df.join(modes, on="InvoiceNo", how="left").withColumns({
        source_col: (F.when(own.isNotNull(), F.lit("own"))
                     .when(by_invoice.isNotNull(), F.lit("invoice"))
                     .when(fallback.isNotNull(), F.lit("global"))),
        "CustomerID": F.coalesce(own, by_invoice, fallback),
    }).drop("_invoice_customer")


def apply_description(df: DataFrame, lookup, source_col: str = "DescriptionSource") -> DataFrame:
    """Fill Description of ``df`` from a ``description_lookup`` and record the source."""
    modes, fallback = lookup
    own, by_product = F.col("Description"), F.col("_product_description")
    return df.join(modes, on="StockCode", how="left").withColumns({
        source_col: (F.when(own.isNotNull(), F.lit("own"))
                     .when(by_product.isNotNull(), F.lit("product"))
                     .when(fallback.isNotNull(), F.lit("global"))),
        "Description": F.coalesce(own, by_product, fallback),
    }).drop("_product_description")


def fill_customer(lines: DataFrame, global_fallback: bool = True,
                  source_col: str = "CustomerSource") -> DataFrame:
    """Fill CustomerID from the invoice mode, else the global mode.

    Adds ``source_col`` (own, invoice, global or null).  With
    ``global_fallback=False`` lines that have no invoice value stay null.
    Lines with their own customer are not joined.
    """
    lookup = customer_lookup(lines, global_fallback)
    own = F.col("CustomerID").isNotNull()
    kept = lines.where(own).withColumn(source_col, F.lit("own"))
    return kept.unionByName(apply_customer(lines.where(~own), lookup, source_col))


def fill_description(lines: DataFrame, nulls_vote: bool = True,
                     source_col: str = "DescriptionSource") -> DataFrame:
    """Fill Description from the product mode, else the global mode.

    With ``nulls_vote`` (the default) a product whose lines mostly lack a
    description has a null mode, and its lines take the global mode.  Lines
    with their own description are not joined.
    """
    lookup = description_lookup(lines, nulls_vote)
    own = F.col("Description").isNotNull()
    kept = lines.where(own).withColumn(source_col, F.lit("own"))
    return kept.unionByName(apply_description(lines.where(~own), lookup, source_col))


def fill_both(lines: DataFrame, global_fallback: bool = True, nulls_vote: bool = True) -> DataFrame:
    """Both fills with their sources (CustomerSource, DescriptionSource).

    The lookups count every line, but only lines missing a customer or a
    description are joined to them; complete lines pass by untouched, so the
    lines are split once and at most the incomplete share is shuffled.
    """
    customers = customer_lookup(lines, global_fallback)
    descriptions = description_lookup(lines, nulls_vote)
    complete = F.col("CustomerID").isNotNull() & F.col("Description").isNotNull()
    kept = lines.where(complete).withColumns(
        {"CustomerSource": F.lit("own"), "DescriptionSource": F.lit("own")})
    partial = apply_description(apply_customer(lines.where(~complete), customers), descriptions)
    return kept.unionByName(partial)
