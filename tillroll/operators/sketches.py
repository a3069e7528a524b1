"""Approximate and sampled views for quick dashboards and exploration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators.clean import known


def approx_distinct_customers(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct own customers per (Country, month).

    ``rsd`` is the relative standard deviation of each estimate; sketches
    merge map-side, so only a few kilobytes per cell cross the network.
    """
    lines = known(valid, "Country", "InvoiceDate", "CustomerID")
    return lines.groupBy("Country", month_start(F.col("InvoiceDate")).alias("month")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("approx_customers"))


def approx_quartiles(valid: DataFrame, by: str = "Country", value: str = "UnitPrice",
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quartiles per group; rank error at most n / ``accuracy``.

    Each result is one of the group's values.
    """
    lines = known(valid, by, value)
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return lines.groupBy(by).agg(q.alias("_q")).select(
        by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def heavy_hitters(valid: DataFrame, share: float = 0.01, key: str = "StockCode") -> DataFrame:
    """Keys holding more than ``share`` of all lines, with their line counts.

    One pass over the lines: each task keeps a counter per key it sees and
    only those partial counts are shuffled, so the estimate is exact (error
    zero) and memory is bounded by the keys, not the lines.  The total
    comes from the same partial counts.
    """
    counts = valid.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") > total * share).select(
        key, F.col("_n").cast("double").alias("est_lines"))


def seeded_draw(seed: int, *identity) -> Column:
    """A uniform number in [0, 1) from a hash of the seed and a row identity.

    The same row and seed always draw the same number, wherever the row
    sits after a shuffle.
    """
    bits = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 53))
    return bits.cast("double") / float(1 << 53)


def stratified_sample(valid: DataFrame, fraction: float = 0.01, seed: int = 42,
                      by: str = "Country", identity=None) -> DataFrame:
    """A Bernoulli ``fraction`` sample per stratum, never leaving a stratum empty.

    Every line draws a uniform number and is kept below ``fraction``; in a
    stratum where no line was kept, its line with the smallest draw is kept
    instead.  Null forms its own stratum.  With ``identity`` columns that
    tell rows apart (such as the file and row position a line was read
    from), draws depend only on the seed and the row, so the same seed gives
    the same rows in any run; without them a seeded generator is used.  The
    per-stratum minimum is an aggregation (one row per stratum), so no
    stratum is ever gathered into one task.
    """
    draw = seeded_draw(seed, *identity) if identity else F.rand(seed)
    drawn = valid.withColumn("_u", draw)
    kept = drawn.where(F.col("_u") < fraction)
    # One row for each stratum that drew nothing, so the lines need no shuffle to meet it.
    bare = drawn.groupBy(F.col(by).alias("_stratum")).agg(F.min("_u").alias("_min")).where(F.col("_min") >= fraction)
    lowest = drawn.join(F.broadcast(bare), F.col(by).eqNullSafe(F.col("_stratum")) & (F.col("_u") == F.col("_min")))
    return kept.select(*valid.columns).unionByName(lowest.select(*valid.columns))
