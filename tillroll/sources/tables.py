"""Reading the input tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the landing area: exported lines (raw text plus the landed file
# they came from), the listing of the landing folder, the load log, and
# saved dashboard selections.
LINES = "invoice_lines"
LISTING = "landing_files"
LOAD_LOG = "ingest_log"
DASHBOARD_FILTERS = "dashboard_filters"
COSTS = "product_costs"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed invoice lines."""
    return read_table(spark, tables_dir, LINES)
