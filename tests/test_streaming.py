"""Streaming jobs end where their DuckDB statements say, and survive restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from tillroll.streaming import jobs, rollups

STREAMS = ["stream_daily_country_sales", "stream_hourly_window_counts",
           "stream_customer_running_spend", "stream_invoice_totals", "stream_dedup_lines"]


def test_restart_neither_loses_nor_doubles(spark, small_tables):
    work = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    stream = rollups.daily_country_sales(rollups.line_stream(spark, small_tables))
    first = rollups.run_to_upsert(stream, ["day", "Country"], table, ckpt).read(spark)
    before = sorted(tuple(r) for r in first.collect())
    again = rollups.daily_country_sales(rollups.line_stream(spark, small_tables))
    second = rollups.run_to_upsert(again, ["day", "Country"], table, ckpt).read(spark)
    assert sorted(tuple(r) for r in second.collect()) == before
    assert first.agg(F.sum("lines")).first()[0] == second.agg(F.sum("lines")).first()[0]


def test_late_copy_is_dropped_after_restart(spark):
    import os

    import pandas as pd

    # Made-up lines; the third file repeats a line of the first.
    cols = ["index", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
            "UnitPrice", "CustomerID", "Country", "source_file"]
    first = [(1, "1001", "A1", "RED MUG", "6", "12/1/2021 8:26", "2.50", "101.0", "France", "a.csv"),
             (2, "1001", "B2", None, "2", "12/1/2021 8:26", "1.00", None, "France", "a.csv")]
    second = [(3, "1002", "C3", "LAMP", "1", "12/2/2021 9:00", "5.00", "102.0", "Spain", "b.csv")]
    copy = [(1, "1001", "A1", "RED MUG", "6", "12/1/2021 8:26", "2.50", "101.0", "France", "retry/a.csv")]
    root = tempfile.mkdtemp(prefix="stream-lines-")
    table = os.path.join(root, "invoice_lines.parquet")
    os.makedirs(table)

    def land(name, rows):
        pd.DataFrame(rows, columns=cols).astype({"index": "int64"}).to_parquet(
            os.path.join(table, name), index=False)

    land("part-0.parquet", first)
    land("part-1.parquet", second)
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    rollups.run_to_files(rollups.distinct_lines(rollups.line_stream(spark, root)), out, ckpt)
    assert spark.read.parquet(out).count() == 3
    land("part-2.parquet", copy)
    rollups.run_to_files(rollups.distinct_lines(rollups.line_stream(spark, root)), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == 3
    assert got.where("`index` = 1").count() == 1


def test_late_lines_within_three_months_are_counted(spark):
    import os

    import pandas as pd

    # Made-up lines: the second file arrives later and holds a line two months old.
    cols = ["index", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
            "UnitPrice", "CustomerID", "Country", "source_file"]
    march = [(1, "2001", "A1", "RED MUG", "2", "3/20/2022 10:00", "2.50", "101.0", "France", "m.csv"),
             (2, "2002", "A1", "RED MUG", "1", "3/21/2022 10:00", "2.50", "101.0", "France", "m.csv")]
    late = [(3, "1999", "B2", "LAMP", "4", "1/25/2022 9:00", "1.00", "102.0", "France", "l.csv")]
    root = tempfile.mkdtemp(prefix="stream-late-")
    table = os.path.join(root, "invoice_lines.parquet")
    os.makedirs(table)

    def land(name, rows):
        pd.DataFrame(rows, columns=cols).astype({"index": "int64"}).to_parquet(
            os.path.join(table, name), index=False)

    land("part-0.parquet", march)
    work = tempfile.mkdtemp(prefix="stream-late-out-")
    args = (["day", "Country"], f"{work}/table", f"{work}/ckpt")
    rollups.run_to_upsert(rollups.daily_country_sales(rollups.line_stream(spark, root)), *args)
    land("part-1.parquet", late)
    table_out = rollups.run_to_upsert(rollups.daily_country_sales(rollups.line_stream(spark, root)), *args)
    got = {(str(r["day"]), r["Country"]): (r["lines"], r["sales"]) for r in table_out.read(spark).collect()}
    assert got == {("2022-03-20", "France"): (1, 5.0), ("2022-03-21", "France"): (1, 2.5),
                   ("2022-01-25", "France"): (1, 4.0)}


def test_rollups_count_lines_of_any_age_by_clock_time(spark):
    import os

    import pandas as pd

    # Made-up lines in four files whose dates go back and forth.
    cols = ["index", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
            "UnitPrice", "CustomerID", "Country", "source_file"]
    dates = ["12/5/2023 10:10", "12/6/2023 23:30", "1/4/2021 9:00", "12/5/2023 10:50"]
    root = tempfile.mkdtemp(prefix="stream-order-")
    table = os.path.join(root, "invoice_lines.parquet")
    os.makedirs(table)
    for i, date in enumerate(dates):
        row = (i, f"30{i % 2}", "A1", "MUG", "1", date, "2.00", "101.0", "France", "m.csv")
        path = os.path.join(table, f"part-{i}.parquet")
        pd.DataFrame([row], columns=cols).astype({"index": "int64"}).to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        work = tempfile.mkdtemp(prefix="stream-order-out-")
        stream = rollups.line_stream(spark, root, files_per_batch=1)
        days = rollups.run_to_upsert(rollups.daily_country_sales(stream), ["day", "Country"],
                                     f"{work}/d", f"{work}/dc").read(spark)
        assert {str(r["day"]): r["lines"] for r in days.collect()} == {
            "2023-12-05": 2, "2023-12-06": 1, "2021-01-04": 1}
        hours = rollups.hourly_counts(rollups.run_to_upsert(
            rollups.hourly_invoices(stream), ["window_start", "InvoiceNo"], f"{work}/h", f"{work}/hc").read(spark))
        got = {r["t"]: (r["lines"], r["invoices"]) for r in hours.withColumn(
            "t", F.col("window_start").cast("string")).collect()}
        assert got == {"2023-12-05 10:00:00": (2, 2), "2023-12-06 23:00:00": (1, 1), "2021-01-04 09:00:00": (1, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_upsert_compaction_keeps_latest_rows(spark):
    from tillroll.streaming.sinks import UpsertTable

    # Made-up keyed totals arriving in three micro-batches.
    table = UpsertTable(tempfile.mkdtemp(prefix="upsert-") + "/t", ["k"])
    schema = "k string, total long"
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], schema), 1)
    assert table.compact(spark) == 1
    table.write_batch(spark.createDataFrame([("b", 7), ("c", 3)], schema), 2)
    got = {r["k"]: r["total"] for r in table.read(spark).collect()}
    assert got == {"a": 5, "b": 7, "c": 3}
    table.write_batch(spark.createDataFrame([("b", 9)], schema), 2)
    assert {r["k"]: r["total"] for r in table.read(spark).collect()} == {"a": 5, "b": 9}
    assert table.compact(spark) == 2
    assert {r["k"]: r["total"] for r in table.read(spark).collect()} == {"a": 5, "b": 9}
