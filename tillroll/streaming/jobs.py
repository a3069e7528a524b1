"""Named streaming jobs over a folder of input tables.

Each reads ``invoice_lines`` as a stream, runs until it has caught up
(``availableNow``) with its checkpoint and output in a fresh folder below
the shared checkpoint folder, and returns the final state as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.clean import RAW_COLUMNS
from tillroll.session import new_work_dir
from tillroll.streaming import rollups


def _state_partitions(spark: SparkSession) -> int:
    """State store partitions for a new query: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _upsert(spark, tables_dir, name, build, keys) -> DataFrame:
    work = new_work_dir(spark, name)
    stream = build(rollups.line_stream(spark, tables_dir))
    table = rollups.run_to_upsert(stream, keys, f"{work}/table", f"{work}/checkpoint",
                                  state_partitions=_state_partitions(spark))
    return table.read(spark)


def stream_daily_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily valid sales per country, late lines included."""
    return _upsert(spark, tables_dir, "stream-daily", rollups.daily_country_sales, ["day", "Country"])


def stream_hourly_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly windows of lines, invoices and sales."""
    return rollups.hourly_counts(_upsert(
        spark, tables_dir, "stream-hourly", rollups.hourly_invoices, ["window_start", "InvoiceNo"]))


def stream_customer_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming running spend per own customer."""
    return _upsert(spark, tables_dir, "stream-spend", rollups.customer_running_spend, ["CustomerID"])


def stream_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-invoice totals, upserted by InvoiceNo."""
    return _upsert(spark, tables_dir, "stream-invoices", rollups.invoice_totals, ["InvoiceNo"])


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw line once, from the stream."""
    work = new_work_dir(spark, "stream-dedup")
    stream = rollups.distinct_lines(rollups.line_stream(spark, tables_dir))
    rollups.run_to_files(stream, f"{work}/table", f"{work}/checkpoint",
                         state_partitions=_state_partitions(spark))
    return spark.read.parquet(f"{work}/table").select(*RAW_COLUMNS)
