"""A learned monthly demand forecast per product.

Two seasonal forecasts are computed for every (product, target month,
horizon) on a dense product x month grid (months without lines count as
zero; the grid is bounded by the catalogue and the calendar, not by the
lines):

* own    - the product's mean quantity in earlier months with the same
           month number;
* pooled - the product's mean monthly quantity up to the forecast origin
           times the month's seasonal index pooled over all products (mean
           total of that month number over mean total per month), which is
           far less noisy than one product's own history.

The forecast blends the two with a weight learned by rolling-origin
validation on the training months only: each weight on a grid is scored by
mean absolute error over all (product, month, horizon) rows in one
aggregation, and the best one is kept.  The seasonal index is computed from
the monthly totals, a table with one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.clean import known

HORIZONS = (1, 2, 3)


def _month_index(col) -> Column:
    return F.year(col) * 12 + F.month(col) - 1


def _month_date(idx) -> Column:
    return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def monthly_grid(lines: DataFrame, first, last) -> DataFrame:
    """Quantity per product and month index on a dense grid from ``first`` to ``last``."""
    first = F.lit(first) if not isinstance(first, Column) else first
    last = F.lit(last) if not isinstance(last, Column) else last
    monthly = lines.groupBy("StockCode", _month_index(F.col("InvoiceDate")).alias("m")).agg(
        F.sum(F.col("Quantity").cast("bigint")).cast("double").alias("qty"))
    products = monthly.select("StockCode").distinct()
    grid = products.select("StockCode", F.explode(F.sequence(first, last)).alias("m"))
    return grid.join(monthly, ["StockCode", "m"], "left").fillna(0.0, ["qty"])


def rolling_index(grid: DataFrame) -> DataFrame:
    """Per target month and horizon: the pooled seasonal index known at the origin."""
    totals = grid.groupBy("m").agg(F.sum("qty").alias("total"))
    same = Window.partitionBy(F.col("m") % 12).orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.avg("total").over(same).alias("_same")]
    for k in HORIZONS:
        upto = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -k)
        cols.append(F.avg("total").over(upto).alias(f"_all{k}"))
    # One row per month: a calendar-sized table, fine in one partition.
    idx = totals.select("m", *cols)
    return idx.select("m", *[F.try_divide(F.col("_same"), F.col(f"_all{k}")).alias(f"index{k}")
                             for k in HORIZONS])


def training_rows(grid: DataFrame) -> DataFrame:
    """Both forecasts and the actual quantity for every target with history."""
    by_num = Window.partitionBy("StockCode", F.col("m") % 12).orderBy("m").rowsBetween(
        Window.unboundedPreceding, -1)
    by_product = Window.partitionBy("StockCode").orderBy("m")
    cols = [F.avg("qty").over(by_num).alias("own")]
    for k in HORIZONS:
        cols.append(F.avg("qty").over(by_product.rowsBetween(Window.unboundedPreceding, -k))
                    .alias(f"level{k}"))
    feats = grid.select("StockCode", "m", "qty", *cols).join(rolling_index(grid), "m")
    stacked = feats.select("StockCode", "m", "qty", "own", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), (F.col(f"level{k}") * F.col(f"index{k}")).alias("pooled"))
        for k in HORIZONS])).alias("h"))
    return (stacked.where(F.col("own").isNotNull() & F.col("h.pooled").isNotNull())
            .select("StockCode", "m", F.col("h.k").alias("k"), "own",
                    F.col("h.pooled").alias("pooled"), F.col("qty").alias("label")))


def learn_weight(rows: DataFrame, steps: int = 20) -> float:
    """Weight of the product's own seasonal mean with the lowest validation MAE."""
    weights = [i / steps for i in range(steps + 1)]
    scored = rows.select("own", "pooled", "label",
                         F.explode(F.array(*[F.lit(w) for w in weights])).alias("w"))
    pred = F.greatest(F.lit(0.0), F.col("w") * F.col("own") + (1 - F.col("w")) * F.col("pooled"))
    errors = scored.groupBy("w").agg(F.sum(F.abs(pred - F.col("label"))).alias("err"))
    best = errors.orderBy("err", F.col("w").desc()).first()
    return float(best["w"]) if best is not None else 1.0


def learned_forecast(enriched: DataFrame, holdout: int = 3, steps: int = 20) -> DataFrame:
    """Forecast the last ``holdout`` months of the span from the months before.

    One row per product sold before the holdout and each held-out month:
    StockCode, month (first day) and predicted quantity (at least 0).
    """
    lines = known(enriched, "StockCode", "InvoiceDate")
    idx = _month_index(F.col("InvoiceDate"))
    bounds = lines.agg(F.min(idx).alias("lo"), F.max(idx).alias("hi")).first()
    lo, end = bounds["lo"], bounds["hi"] - holdout
    train = lines.where(idx <= end)
    grid = monthly_grid(train, lo, end).checkpoint()
    w = learn_weight(training_rows(grid), steps)
    own = grid.groupBy("StockCode", (F.col("m") % 12).alias("_num")).agg(F.avg("qty").alias("own"))
    level = grid.groupBy("StockCode").agg(F.avg("qty").alias("level"))
    totals = grid.groupBy("m").agg(F.sum("qty").alias("total"))
    overall = totals.agg(F.avg("total")).scalar()
    index = totals.groupBy((F.col("m") % 12).alias("_num")).agg(
        F.try_divide(F.avg("total"), overall).alias("index"))
    targets = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(holdout))).alias("k"))
    targets = targets.withColumn("_m", F.lit(end) + F.col("k")).withColumn("_num", F.col("_m") % 12)
    joined = (targets.join(own, ["StockCode", "_num"], "left")
              .join(F.broadcast(index), "_num", "left"))
    pooled = F.col("level") * F.coalesce(F.col("index"), F.lit(1.0))
    pred = F.greatest(F.lit(0.0), F.lit(w) * F.coalesce(F.col("own"), pooled) + F.lit(1 - w) * pooled)
    return joined.select("StockCode", _month_date(F.col("_m")).alias("month"), pred.alias("predicted"))
