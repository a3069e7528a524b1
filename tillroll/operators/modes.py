"""Most frequent value per group and overall.

A mode is two aggregations, both with map-side partial aggregation: count
lines per (group, value), then keep the best count per group with
``min(struct(-count, value_is_null, value))``.  A group or value holding a
large share of all rows therefore shrinks to one row per map task before any
shuffle, and no window has to buffer a whole group.  Ties go to the smallest
value and a null value loses every tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, value: str, by=(), count_name: str = "count") -> DataFrame:
    """Rows per value (within groups ``by``); nulls form their own value."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(count_name))


def _best(value: str) -> Column:
    return F.min(F.struct(
        (-F.col("_n")).alias("neg"),
        F.col(value).isNull().alias("is_null"),
        F.col(value).alias("value"),
    ))


def best_of_counts(counts: DataFrame, value: str, by=(), count_col: str = "_n",
                   count_name: str = "lines") -> DataFrame:
    """Per group (or overall with no ``by``), the value with the highest count.

    ``counts`` holds one row per (group, value) with its count.  Ties go to
    the smallest value; a null value loses every tie.
    """
    by = list(by)
    src = counts.withColumnRenamed(count_col, "_n") if count_col != "_n" else counts
    best = src.groupBy(*by).agg(_best(value).alias("_best"))
    return best.select(*by, F.col("_best.value").alias(value),
                       (-F.col("_best.neg")).alias(count_name))


def group_mode(df: DataFrame, value: str, by, nulls_vote: bool = False,
               count_name: str = "lines") -> DataFrame:
    """One row per group: its most frequent ``value`` and that line count.

    Rows with a null group key are left out.  With ``nulls_vote`` a null
    value is a candidate of its own and wins only when strictly most
    frequent; otherwise null values are not counted and a group with none
    gives no row.
    """
    by = [by] if isinstance(by, str) else list(by)
    src = df
    for key in by:
        src = src.where(F.col(key).isNotNull())
    if not nulls_vote:
        src = src.where(F.col(value).isNotNull())
    counts = src.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*by).agg(_best(value).alias("_best"))
    return best.select(*by, F.col("_best.value").alias(value),
                       (-F.col("_best.neg")).alias(count_name))


def global_mode(df: DataFrame, value: str, count_name: str = "lines") -> DataFrame:
    """One row: the most frequent non-null value over all rows and its count.

    Value and count are null when no row has a value.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    best = counts.agg(_best(value).alias("_best"))
    return best.select(F.col("_best.value").alias(value),
                       (-F.col("_best.neg")).alias(count_name))


def global_mode_value(df: DataFrame, value: str) -> Column:
    """The global mode as a scalar subquery Column, evaluated once on the cluster."""
    return global_mode(df, value).select(value).scalar()
