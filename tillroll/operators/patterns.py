"""Products bought together or one after another, and sudden changes in monthly sales."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import lcm

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sales_value
from tillroll.operators.clean import known


def _threshold(total: int, least: int, share_percent: int) -> int:
    """The smallest count that is at least ``least`` and ``share_percent`` percent of ``total``."""
    return max(least, -(-total * share_percent // 100))


def basket_rules(valid: DataFrame, least: int = 100, share_percent: int = 1, confidence: float = 0.5) -> DataFrame:
    """Which product buyers of two or more certain others add.

    A basket is an invoice's set of products.  Sets of three and more products that are in at
    least ``least`` baskets and ``share_percent`` percent of all give a rule for each of their
    products, kept from a ``confidence`` on.  Baskets are cut to products that are frequent on their
    own before they are gathered, so one has at most as many as there are of those.
    """
    pairs = known(valid, "InvoiceNo", "StockCode").select("InvoiceNo", "StockCode").distinct()
    total = pairs.select("InvoiceNo").distinct().count()
    enough = _threshold(total, least, share_percent)
    items = pairs.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_item")).where(F.col("_item") >= enough).checkpoint()
    baskets = pairs.join(items, "StockCode").groupBy("InvoiceNo").agg(F.collect_list("StockCode").alias("items"))
    frequent = baskets.count()
    sets = (FPGrowth(minSupport=min(1.0, (enough - 0.5) / max(frequent, 1)), minConfidence=0.0).fit(baskets)
            .freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("invoices"))).checkpoint()
    rules = (sets.where((F.size("items") >= 3) & (F.col("invoices") >= enough))
             .select("items", "invoices", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_except("items", F.array("consequent"))))
    parts = sets.select(F.col("items").alias("antecedent"), F.col("invoices").alias("_part"))
    found = rules.join(parts, "antecedent").join(items, F.col("consequent") == F.col("StockCode"))
    share = F.col("invoices") / F.col("_part")
    return found.where(share >= confidence).select(
        "antecedent", "consequent", "invoices", share.alias("confidence"),
        (share / (F.col("_item") / F.lit(total))).alias("lift"))


def purchase_sequences(lines: DataFrame, least: int = 20, share_percent: int = 10) -> DataFrame:
    """Common orders in which customers buy products, each on a later day than the one before.

    Sequences of two and more products followed by at least ``least`` customers and
    ``share_percent`` percent of all.  Only products that so many customers bought can take
    part.  Sequences grow by one product at a time: each customer keeps the day on which they
    first complete one, and only what they buy later can follow.
    """
    bought = known(lines, "StockCode", "InvoiceDate", "CustomerID").select(
        "CustomerID", "StockCode", F.to_date("InvoiceDate").alias("day")).distinct()
    total = bought.select("CustomerID").distinct().count()
    enough = _threshold(total, least, share_percent)
    items = (bought.groupBy("StockCode").agg(F.count_distinct("CustomerID").alias("_n"))
             .where(F.col("_n") >= enough).select("StockCode"))
    bought = bought.join(items, "StockCode").checkpoint()
    # Where each customer first completes a sequence; what they buy later can extend it.
    ends = bought.groupBy("CustomerID", F.array("StockCode").alias("products")).agg(F.min("day").alias("end"))
    counts, found = ends.groupBy("products").agg(F.count(F.lit(1)).alias("customers")), []
    while True:
        longer = (ends.join(bought, "CustomerID").where(F.col("day") > F.col("end"))
                  .groupBy("CustomerID", "products", "StockCode").agg(F.min("day").alias("end")))
        steps = (longer.groupBy("products", "StockCode").agg(F.count(F.lit(1)).alias("customers"))
                 .where(F.col("customers") >= enough))
        kept = (steps.join(counts.withColumnRenamed("customers", "_n"), "products")
                .select(F.concat("products", F.array("StockCode")).alias("longer"), "products", "StockCode", "customers",
                        (F.col("customers") / F.col("_n")).alias("share_next")).checkpoint())
        found.append(kept.select(F.col("longer").alias("products"), "customers", "share_next"))
        if kept.isEmpty():
            return reduce(DataFrame.unionByName, found)
        ends = (longer.join(kept.select("products", "StockCode", "longer"), ["products", "StockCode"])
                .select("CustomerID", F.col("longer").alias("products"), "end").checkpoint())
        counts = kept.select(F.col("longer").alias("products"), "customers")


def best_cuts(series: list[int], shortest: int = 3, penalty: Fraction = Fraction(1, 5)) -> tuple[int, ...]:
    """Where to cut a series so that its stretches are closest to their means.

    The cost is the sum of squared differences from each stretch's mean, plus per cut
    ``penalty`` times that sum for the whole series.  Costs are compared exactly, as whole numbers on
    one denominator; ties go to fewer cuts, then to earlier ones.
    """
    many = len(series)
    common = lcm(*range(1, many + 1))
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)

    def spread(a: int, b: int) -> int:
        return (squares[b] - squares[a]) * common - (sums[b] - sums[a]) ** 2 * (common // (b - a))

    per_cut, weight = spread(0, many) * penalty.numerator, penalty.denominator
    best: dict[int, tuple] = {0: (-per_cut, -1, ())}
    for end in range(shortest, many + 1):
        options = [(best[start][0] + per_cut + weight * spread(start, end), best[start][1] + 1,
                    best[start][2] + ((start,) if start else ()))
                   for start in best if end - start >= shortest]
        best[end] = min(options)
    return best[many][2] if many in best and many else ()


def level_shifts(valid: DataFrame, shortest: int = 3) -> DataFrame:
    """Months from which a product's monthly sales stay at a new level.

    Series run over all months of the lines, 0 where a product has none.  One row per
    cut with the mean monthly sales of the stretches on either side.
    """
    lines = known(valid, "StockCode", "InvoiceDate")
    month = F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1
    span = lines.agg(F.min(month).alias("first"), F.max(month).alias("last")).first()  # one row
    monthly = lines.groupBy("StockCode", month.alias("month")).agg(F.sum(sales_value()).alias("sales"))
    scale = monthly.schema["sales"].dataType.scale
    series = monthly.groupBy("StockCode").agg(F.collect_list(F.struct("month", "sales")).alias("months"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for code, months in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sales = [0] * (span["last"] - span["first"] + 1)
                for m in months:
                    sales[m["month"] - span["first"]] = int(Fraction(m["sales"]) * 10**scale)
                cuts = best_cuts(sales, shortest)
                ends = [0, *cuts, len(sales)]
                means = [float(Fraction(sum(sales[a:b]), (b - a) * 10**scale)) for a, b in zip(ends, ends[1:], strict=False)]
                rows += [(code, span["first"] + cut, *means[i:i + 2]) for i, cut in enumerate(cuts)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = (pa.string(), pa.int32(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  ["StockCode", "at", "level_before", "level_after"])

    found = series.mapInArrow(run, "StockCode string, at int, level_before double, level_after double")
    first_day = F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    return found.select("StockCode", first_day.alias("month"), "level_before", "level_after")
