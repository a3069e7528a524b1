"""Exact ranks and equal-count buckets over a whole table, without one task.

A window without PARTITION BY sorts every row in a single task.  Here the
rows are range-partitioned on the ordering and sorted within partitions;
each row's position is its partition's offset plus its place in the
partition.  Offsets come from one count per partition, a table whose size
is the number of partitions, which is what makes broadcasting it safe.
The ordered rows are stored first so positions cannot shift if a
partition is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

_LOW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``."""
    ranked = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_mono", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(F.col("_mono"), _LOW_BITS)
    counts = ranked.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    out = ranked.join(F.broadcast(offsets), part == F.col("_p"))
    return out.withColumn(name, F.col("_off") + local).drop("_mono", "_p", "_off")


def with_ntile(df: DataFrame, n: int, order: list[Column], name: str = "bucket") -> DataFrame:
    """``ntile(n)`` over the whole table: equal-count buckets 1..n, earlier ones larger."""
    total = df.agg(F.count(F.lit(1))).scalar()
    pos = F.col("_pos")
    q, r = F.floor(total / n), total % n
    big = r * (q + 1)
    bucket = F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(pos - big, q)) + 1)
    return with_position(df, order, "_pos").withColumn(name, bucket.cast("int")).drop("_pos")


def exact_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly.

    For the n values of a group sorted ascending as x(0)..x(n-1), the
    quantile q is read at position q * (n - 1), between its two neighbours.
    Rows are ordered by (group, value) across the cluster with
    ``with_position``; a group's first position is the smallest position
    among its rows, and only the rows at the needed positions are kept, so
    no group is ever held in one task or one buffer.  Nulls are ignored.
    """
    src = df.select(*[F.col(c) for c in by], F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    keys = [F.col(c).asc_nulls_first() for c in by]
    ranked = with_position(src, [*keys, F.col("_v").asc()], "_pos")
    # A group's rows hold consecutive positions: its start is their minimum.
    starts = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"))
    wanted = starts.select(*by, "_n", "_start", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("q"))
        for name, q in quantiles.items()])).alias("_q"))
    at = F.col("_q.q") * (F.col("_n") - 1)
    wanted = wanted.select(*by, "_q", "_start", F.floor(at).alias("_lo"), F.ceil(at).alias("_hi"),
                           (at - F.floor(at)).alias("_frac"))
    needed = wanted.select(*by, "_q", F.explode(F.array_distinct(F.array(
        F.col("_start") + F.col("_lo"), F.col("_start") + F.col("_hi")))).alias("_pos"),
        "_start", "_lo", "_hi", "_frac")
    hit = needed.join(ranked.select("_pos", "_v"), "_pos")
    lo_v = F.max(F.when(F.col("_pos") == F.col("_start") + F.col("_lo"), F.col("_v")))
    hi_v = F.max(F.when(F.col("_pos") == F.col("_start") + F.col("_hi"), F.col("_v")))
    per = hit.groupBy(*by, F.col("_q.name").alias("_name")).agg(
        (lo_v + (hi_v - lo_v) * F.first("_frac")).alias("_x"))
    return per.groupBy(*by).pivot("_name", list(quantiles)).agg(F.first("_x"))


def with_group_ntile(df: DataFrame, n: int, by: list[str], order: list[Column],
                     name: str = "bucket") -> DataFrame:
    """``ntile(n)`` within each group of ``by``, without one task per group.

    Rows are ordered by (group, order) across the cluster; a group's rows
    hold consecutive positions, so each row's place in its group is its
    position minus the group's smallest one, and the group size is a plain
    count.  A group holding most rows is spread like any other.  The table of
    group sizes is broadcast, so use this for few groups, such as countries.
    """
    keys = [F.col(c).asc_nulls_first() for c in by]
    ranked = with_position(df, [*keys, *order], "_pos")
    renamed = {c: f"_g{i}" for i, c in enumerate(by)}
    groups = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_start"))
    groups = groups.select(*[F.col(c).alias(renamed[c]) for c in by], "_size", "_start")
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(renamed[c]))
    joined = ranked.join(F.broadcast(groups), cond).drop(*renamed.values())
    pos = F.col("_pos") - F.col("_start")
    q, r = F.floor(F.col("_size") / n), F.col("_size") % n
    big = r * (q + 1)
    bucket = F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(pos - big, q)) + 1)
    return joined.withColumn(name, bucket.cast("int")).drop("_pos", "_size", "_start")

