"""Erasing a customer, accounting for landed lines, and load files for a warehouse."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.operators.clean import RAW_COLUMNS, type_lines
from tillroll.plans.enrich import enrich, enrich_exact
from tillroll.plans.jobs import margin_tiers_with_costs
from tillroll.plans.reconcile import reconcile

RAW = ", ".join(f"{c} {'long' if c == 'index' else 'string'}" for c in RAW_COLUMNS) + ", source_file string"
FILES = "file_path string, file_name string, size_bytes long, modified_at timestamp_ntz"


def line(index, invoice, code, customer, file, name="MUG", quantity="2", price="1.50", date="12/1/2021 8:26"):
    return (index, invoice, code, name, quantity, date, price, customer, "France", file)


# Made-up lines: customer 7 buys on invoices 1 and 2 and leaves some lines of them without an id.
FIRST = [line(1, "1", "A", "7.0", "s/a.csv"), line(2, "1", "B", None, "s/a.csv"), line(3, "9", "A", "8", "s/a.csv", "CUP")]
SECOND = [line(4, "2", "A", "7", "s/b.csv"), line(5, "C2", "A", "7.0", "s/b.csv", quantity="-1")]
THIRD = [line(6, "9", "B", "8.0", "s/c.csv", "CUP"), line(7, "5", "A", None, "s/c.csv"), line(8, "5", "A", None, "s/c.csv")]


def listing(spark, *paths):
    return spark.createDataFrame([(p, p.rsplit("/", 1)[-1], 1, None) for p in paths], FILES)


def held_ids(folder):
    found = set()
    for at, _, files in os.walk(folder):
        for name in files:
            if name.endswith(".parquet"):
                found |= set(pq.ParquetFile(os.path.join(at, name)).read(columns=["index"]).column(0).to_pylist())
    return found


def staged_files(staging):
    return {(at, f) for at, _, files in os.walk(staging) for f in files if f.endswith(".parquet")}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reconciliation(spark):
    kept = [line(1, "1", "A", None, "s/a.csv"), line(1, "1", "A", None, "s/a.csv"), line(2, "1", "B", "7", "s/a.csv", quantity="-1")]
    # The retry copy holds one line three times, a changed one, and none of another.
    copy = [line(1, "1", "A", None, "s/retry/a.csv")] * 3 + [line(2, "1", "B", "7", "s/retry/a.csv", quantity="1")]
    other = [line(9, "3", "A", "7", "s/x.CSV"), line(9, "3", "A", "7", "lost/y.csv")]
    lines, files = spark.createDataFrame(kept + copy + other, RAW), listing(spark, "s/a.csv", "s/retry/a.csv", "s/x.CSV", "s/empty.csv")
    published = enrich(type_lines(spark.createDataFrame(kept, RAW)))
    found = {r.file_path: tuple(r)[1:] for r in reconcile(lines, files, published).collect()}
    assert found == {"s/a.csv": ("loaded", 3, 2, 1, 0, 6.0, 0), "s/retry/a.csv": ("duplicate_name", 4, 0, 0, 4, 0.0, 2),
                     "s/x.CSV": ("ignored", 1, 0, 0, 1, 0.0, 0), "lost/y.csv": ("unlisted", 1, 0, 0, 1, 0.0, 0),
                     "s/empty.csv": ("loaded", 0, 0, 0, 0, 0.0, 0)}
    with pytest.raises(ValueError):
        reconcile(lines, files, published.limit(1))
    with pytest.raises(ValueError):
        reconcile(lines, files, published.withColumn("UnitPrice", F.col("UnitPrice") + 0.01))


def test_published_prices_keep_their_digits(spark):
    prices = ["1.23456789", "0.0000004", "123456789012345.5"]
    typed = type_lines(spark.createDataFrame([line(i, "1", "A", "7", "f", price=p) for i, p in enumerate(prices)], RAW))
    assert [r.UnitPrice for r in enrich(typed).orderBy("index").collect()] == [float(p) for p in prices]
    assert str(enrich_exact(typed).first().Product_Performance_TotalSales) == "246913578024693.4691365800"


def test_margins_follow_each_product_cost(spark):
    folder = tempfile.mkdtemp(prefix="costs-")
    spark.createDataFrame([line(i, "1", code, "7", "f") for i, code in enumerate("ABCDE")], RAW).write.parquet(
        f"{folder}/invoice_lines.parquet")
    costs = [("A", 0.5), ("B", None), ("C", 1.2), ("D", float("nan")), ("unsold", 0.1)]  # E has no cost on file
    spark.createDataFrame(costs, "StockCode string, cost_ratio double").write.parquet(f"{folder}/product_costs.parquet")
    found = {r.StockCode: (r.AvgProfitMargin, r.ProfitCategory) for r in margin_tiers_with_costs(spark, folder).collect()}
    assert found == {"A": (0.5, "Low"), "B": (0.2, "Low"), "D": (0.2, "Medium"), "E": (0.2, "Medium"), "C": (-0.2, "High")}
