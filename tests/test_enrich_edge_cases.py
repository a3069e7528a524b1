"""Hand-made invoice lines, small enough to check by eye.

The shop, products and customers below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import clean, impute, performance
from tillroll.plans import enrich as enrich_plan

RAW_SCHEMA = ("index bigint, InvoiceNo string, StockCode string, Description string, "
              "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, "
              "Country string, source_file string")

ROWS = [
    (0, "1001", "A1", "RED MUG", "6", "12/1/2010 8:26", "2.50", "101.0", "United Kingdom"),
    (1, "1001", "B2", '7" FRAME, OAK', "2", "12/1/2010 8:26", "10.00", "101.0", "United Kingdom"),
    (2, "1001", "C3", "TEA TOWEL", "4", "12/1/2010 8:26", "1.25", None, "United Kingdom"),
    (3, "1002", "A1", None, "10", "12/5/2010 14:05", "2.50", "203.0", "United Kingdom"),
    (4, "1002", "D4", None, "1", "12/5/2010 14:05", "5.00", "202.0", "United Kingdom"),
    (5, "1002", "A1", "red mug (old)", "2", "12/5/2010 14:05", "2.50", None, "United Kingdom"),
    (6, "1003", "E5", None, "3", "1/4/2011 10:00", "4.00", None, "France"),
    (7, "1003", "E5", None, "1", "1/4/2011 10:00", "4.00", None, "France"),
    (8, "1004", "E5", "BLUE LAMP", "2", "2/14/2011 9:30", "4.00", "304.0", "France"),
    (9, "1004", "A1", "RED MUG", "1", "2/14/2011 9:30", "3.00", "304.0", "France"),
    (10, "C1005", "A1", "RED MUG", "-2", "2/15/2011 9:00", "2.50", "304.0", "France"),
    (11, "1006", "B2", None, "5", "2/16/2011 11:00", "0.00", None, "United Kingdom"),
    (12, "1007", "B2", "ADJUSTMENT", "-1", "2/16/2011 11:05", "-10.00", None, "United Kingdom"),
    (13, "1008", "A1", "RED MUG", "1", "2/30/2011 9:00", "2.50", "304.0", "France"),
    (14, "1009", "A1", "RED MUG", "1", "3/1/2011 9:00", "2.50", "405.0", None),
    (15, "1010", "A1", "RED MUG", "six", "3/1/2011 9:10", "2.50", "405.0", "France"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([r + ("shop/a.csv",) for r in ROWS], RAW_SCHEMA)


@pytest.fixture(scope="module")
def published(raw):
    rows = enrich_plan.enrich(clean.type_lines(raw)).collect()
    return {r["index"]: r for r in rows}


def test_drops_returns_zero_prices_and_bad_quantities(published):
    assert sorted(published) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 13, 14]


def test_customer_from_invoice_with_smallest_on_tie(published):
    assert published[2]["CustomerID"] == 101
    assert published[5]["CustomerID"] == 202


def test_global_customer_counted_before_fill(published):
    assert published[6]["CustomerID"] == 304
    assert published[7]["CustomerID"] == 304


def test_present_values_never_change(published):
    assert published[5]["Description"] == "red mug (old)"
    assert published[1]["Description"] == '7" FRAME, OAK'


def test_description_from_product_else_global(published):
    assert published[3]["Description"] == "RED MUG"
    assert published[4]["Description"] == "RED MUG"
    # Null wins the vote for E5, so its lines fall back to the global name.
    assert published[6]["Description"] == "RED MUG"


def test_description_without_null_vote(raw):
    lines = clean.valid_sales(clean.type_lines(raw))
    filled = impute.fill_description(lines, nulls_vote=False)
    got = {r["index"]: r["Description"] for r in filled.collect()}
    assert got[6] == "BLUE LAMP"


def test_calendar_week_starts_on_sunday(published):
    row = published[3]
    assert (row["DayOfWeek"], row["NameOfDay"], row["MonthName"]) == (1, "Sunday", "December")


def test_impossible_date_and_null_country_keep_the_line(published):
    assert published[13]["InvoiceDate"] is None
    assert published[13]["Year"] is None
    assert published[13]["Product_Performance_TotalSales"] is None
    assert published[14]["Product_Performance_TotalSales"] is None
    assert published[14]["Country"] is None


def test_product_performance(raw):
    lines = clean.valid_sales(clean.type_lines(raw)).withColumn("Year", F.year("InvoiceDate"))
    got = {(r["StockCode"], r["Year"], r["Country"]): r
           for r in performance.product_performance(lines).collect()}
    want = {
        ("A1", 2010, "United Kingdom"): (Decimal("45"), 18, "Low", "Low"),
        ("B2", 2010, "United Kingdom"): (Decimal("20"), 2, "Low", "Low"),
        ("C3", 2010, "United Kingdom"): (Decimal("5"), 4, "Medium", "Medium"),
        ("D4", 2010, "United Kingdom"): (Decimal("5"), 1, "High", "High"),
        ("A1", 2011, "France"): (Decimal("3"), 1, "Medium", "Low"),
        ("E5", 2011, "France"): (Decimal("24"), 6, "Low", "Medium"),
    }
    assert set(got) == set(want)
    for key, (sales, qty, sales_tier, profit_tier) in want.items():
        row = got[key]
        assert row["TotalSales"] == sales
        assert row["TotalQuantity"] == qty
        assert row["AvgProfitMargin"] == Decimal("0.2")
        assert row["SalesCategory_in_sales_final"] == sales_tier
        assert row["ProfitCategory"] == profit_tier


def test_empty_and_all_null_input(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert enrich_plan.enrich(clean.type_lines(empty)).count() == 0
    nulls = spark.createDataFrame([(1,) + (None,) * 8 + ("f",)], RAW_SCHEMA)
    assert enrich_plan.enrich(clean.type_lines(nulls)).count() == 0


def test_cell_typing(spark):
    # Dirty cells as an export might hold them (made up for the test).
    rows = [("7", " 2.55", "17850.0", " 12/1/2021 9:55"), ("n/a", "1,25", "unknown", "2/30/2022 9:00"),
            ("+3", "3", "17850", "2022-03-04 10:15:00"), ("99999999999", "-1.5", "1.5", "4/18/22 17:56"),
            (None, None, None, None), ("-4", "0", "20000001.00", "12/31/2023 23:59")]
    df = spark.createDataFrame(rows, "Quantity string, UnitPrice string, CustomerID string, InvoiceDate string")
    typed = df.select(clean.parse_quantity("Quantity").alias("q"), clean.parse_price("UnitPrice").alias("p"),
                      clean.parse_customer("CustomerID").alias("c"),
                      clean.parse_invoice_time("InvoiceDate").cast("string").alias("t")).collect()
    assert [tuple(r) for r in typed] == [
        (7, Decimal("2.55"), 17850, "2021-12-01 09:55:00"),
        (None, None, None, None),
        (3, Decimal("3"), 17850, None),
        (None, Decimal("-1.5"), None, None),
        (None, None, None, None),
        (-4, Decimal("0"), 20000001, "2023-12-31 23:59:00"),
    ]


def test_timestamp_patterns(spark):
    from tillroll.functions import date_part, parse_timestamp

    df = spark.createDataFrame([("2022-03-04 10:15:00",), ("3/4/2022 10:15",), ("junk",)], "t string")
    got = df.select(parse_timestamp("t", ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm"]).cast("string").alias("a"),
                    parse_timestamp("t").cast("string").alias("b"),
                    date_part(parse_timestamp("t"), "NameOfDay").alias("c")).collect()
    assert [tuple(r) for r in got] == [
        ("2022-03-04 10:15:00", None, None),
        ("2022-03-04 10:15:00", "2022-03-04 10:15:00", "Friday"),
        (None, None, None)]


def test_command_line_runs_a_job(spark, small_tables):
    import tempfile

    from tillroll.__main__ import find_job, main

    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    main(["sales_by_country", small_tables, out])
    assert spark.read.parquet(out).count() == find_job("sales_by_country")(spark, small_tables).count()


def test_legacy_types_hold_large_ids_and_totals(spark):
    large = {"index": 3_000_000_000, "CustomerID": 4_000_000_000, "TotalQuantity": 5_000_000_000}
    line = spark.range(1).select(*[F.lit(large.get(name)).cast(dtype).alias(name) for name, dtype in enrich_plan.PUBLISHED])
    row = enrich_plan.conform(line, enrich_plan.PUBLISHED_COMPAT).first()
    assert {name: row[name] for name in large} == large
