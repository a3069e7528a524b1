"""Typing raw lines and keeping the sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tillroll.functions.cells import (PRICE_TYPE, parse_customer, parse_invoice_time,
                                      parse_price, parse_quantity)

__all__ = ["RAW_COLUMNS", "SOURCE_COLUMN", "LINE_SCHEMA", "type_lines", "valid_sales",
           "positive_sales", "known", "reshape", "parse_customer", "parse_invoice_time",
           "parse_price", "parse_quantity"]

# The nine columns of an exported CSV, in file order.
RAW_COLUMNS = ("index", "InvoiceNo", "StockCode", "Description", "Quantity",
               "InvoiceDate", "UnitPrice", "CustomerID", "Country")

# Column naming the landed file a line came from.
SOURCE_COLUMN = "source_file"

# Declared schema of a typed invoice line.  Money is decimal and the invoice
# time is wall-clock TIMESTAMP_NTZ; reports cast to double and timestamp last.
LINE_SCHEMA = StructType([
    StructField("index", LongType()),
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", TimestampNTZType()),
    StructField("UnitPrice", PRICE_TYPE),
    StructField("CustomerID", LongType()),
    StructField("Country", StringType()),
])

_PARSERS = {
    "Quantity": parse_quantity,
    "UnitPrice": parse_price,
    "CustomerID": parse_customer,
    "InvoiceDate": parse_invoice_time,
}


def type_lines(raw: DataFrame, schema: StructType = LINE_SCHEMA) -> DataFrame:
    """Apply the declared schema to raw text lines in one projection.

    Text columns pass through unchanged, typed columns go through their
    parser (malformed cells become null) and nothing is dropped.  Columns
    beyond the schema, such as ``source_file``, are kept at the end.
    """
    names = [f.name for f in schema.fields]
    typed = []
    for field in schema.fields:
        parser = _PARSERS.get(field.name)
        expr = parser(field.name) if parser else F.col(field.name)
        typed.append(expr.cast(field.dataType).alias(field.name))
    extra = [F.col(c) for c in raw.columns if c not in names]
    return raw.select(*typed, *extra)


def valid_sales(typed: DataFrame, quantity: str = "Quantity", price: str = "UnitPrice") -> DataFrame:
    """Keep lines with a positive quantity and a positive unit price.

    Two plain comparisons rather than ``quantity * price > 0`` so that both
    can be pushed towards the scan; nulls in either column drop the line.
    """
    return typed.where((F.col(quantity) > 0) & (F.col(price) > 0))


def positive_sales(df: DataFrame, column: str = "SalesValue") -> DataFrame:
    """Keep rows whose sales value is above zero."""
    return df.where(F.col(column) > 0)


def known(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def reshape(df: DataFrame, keep=None, rename: dict | None = None, drop=None) -> DataFrame:
    """Select, rename and drop columns in one step."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(rename)
    if drop:
        out = out.drop(*drop)
    return out
