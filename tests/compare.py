"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("invoice_lines", "landing_files", "ingest_log", "dashboard_filters")


def duckdb_over(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _cell(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.strftime("%Y-%m-%d") if v == v.normalize() else str(v)
    if isinstance(v, datetime.datetime):
        return _cell(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):
        v = float(v)
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return str(int(v)) if v.is_integer() and abs(v) < 1e15 else f"{v:.9g}"
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_cell(x) for x in list(v)])
    return str(v)


def canonical(df: pd.DataFrame) -> list[tuple]:
    """Rows as tuples of canonical text, sorted, so order and dtype do not matter."""
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).dt.tz_localize(None)
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple("" if x is None else x for x in r))


def assert_same(spark_df, sql: str, tables_dir: str):
    got = spark_df.toPandas()
    want = duckdb_over(tables_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"row differs:\n{x}\n{y}"
