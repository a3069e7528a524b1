"""Streaming rollups of invoice lines.

Each builder turns a stream of raw lines into a streaming DataFrame; the
``run_*`` helpers start it with a checkpoint so that a restart neither loses
nor double-counts lines.  Aggregations are Spark's own stateful operators
without a watermark, since files may land in any order: no line is too late to
count.  State is kept in the RocksDB store, on disk beyond its cache; give
``state_partitions`` to size it for the cluster on the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import sales_value
from tillroll.operators.clean import RAW_COLUMNS, type_lines, valid_sales
from tillroll.session import is_folder
from tillroll.sources.tables import LINES
from tillroll.streaming.sinks import UpsertTable

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def line_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = 64) -> DataFrame:
    """The invoice_lines table of a folder read as a stream, in file order.

    The table may be a folder of Parquet files, which new files join as
    they land, or a single Parquet file.
    """
    path = f"{tables_dir.rstrip('/')}/{LINES}.parquet"
    schema = spark.read.parquet(path).schema
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d"))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{LINES}.parquet").parquet(tables_dir)


def _dated_sales(raw: DataFrame) -> DataFrame:
    return valid_sales(type_lines(raw)).where(F.col("InvoiceDate").isNotNull())


def daily_country_sales(raw: DataFrame) -> DataFrame:
    """Valid lines and sales per (day, Country), however late a line arrives."""
    lines = _dated_sales(raw).where(F.col("Country").isNotNull())
    return lines.groupBy(F.to_date("InvoiceDate").alias("day"), "Country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(sales_value()).cast("double").alias("sales"))


def hourly_invoices(raw: DataFrame) -> DataFrame:
    """Lines and sales per clock hour and invoice, from which ``hourly_counts`` reads the hours."""
    hour = F.date_trunc("hour", F.col("InvoiceDate").cast("timestamp")).alias("window_start")
    return _dated_sales(raw).groupBy(hour, "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(sales_value()).alias("sales"))


def hourly_counts(invoices: DataFrame) -> DataFrame:
    """Lines, distinct invoices and sales per hour."""
    return invoices.groupBy("window_start").agg(
        F.sum("lines").alias("lines"), F.count("InvoiceNo").alias("invoices"),
        F.sum("sales").cast("double").alias("sales"))


def customer_running_spend(raw: DataFrame) -> DataFrame:
    """Lines, sales and last purchase per own customer, kept up to date."""
    lines = valid_sales(type_lines(raw)).where(F.col("CustomerID").isNotNull())
    return lines.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(sales_value()).cast("double").alias("sales"),
        F.max(F.col("InvoiceDate").cast("timestamp")).alias("last_seen"))


def invoice_totals(raw: DataFrame) -> DataFrame:
    """Per invoice: lines, priced lines, net value, cancellation flag (all lines)."""
    lines = type_lines(raw).where(F.col("InvoiceNo").isNotNull())
    priced = F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()
    return lines.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(priced).alias("priced_lines"),
        F.sum(F.when(priced, sales_value())).cast("double").alias("net_value"),
        F.max(F.col("InvoiceNo").startswith("C")).alias("is_cancellation"))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Each distinct nine-column line once, however late a copy arrives."""
    return raw.select(*RAW_COLUMNS).dropDuplicates(list(RAW_COLUMNS))


def _start(stream_writer, spark: SparkSession, state_partitions: int | None):
    """Start a query; ``state_partitions`` sets its state store partitions.

    A stateful query fixes its partition count from the session setting when
    it first starts (later restarts keep the checkpoint's count), so the
    setting is applied just for the start and then restored.  So is the
    state store.
    """
    wanted = dict(STATE_STORE_CONF)
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return stream_writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_to_upsert(stream: DataFrame, keys, target: str, checkpoint: str,
                  available_now: bool = True, state_partitions: int | None = None):
    """Run an aggregation in update mode into an ``UpsertTable``; returns the table."""
    table = UpsertTable(target, keys)
    query = (stream.writeStream.outputMode("update").foreachBatch(table.write_batch)
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query
    handle = _start(query, stream.sparkSession, state_partitions)
    if available_now:
        handle.awaitTermination()
    return table


def run_to_files(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                 state_partitions: int | None = None):
    """Run an append-only stream into Parquet files (exactly once via the checkpoint)."""
    query = (stream.writeStream.outputMode("append").format("parquet")
             .option("path", target).option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query
    handle = _start(query, stream.sparkSession, state_partitions)
    if available_now:
        handle.awaitTermination()
    return handle
