"""Mix sources to target weights by repeating or leaving out documents.

Every source gets a target size.  A document of a source is expected to be
taken target / source size times.  Systematic sampling turns that into whole
numbers: expected copies are summed along the source, the sums start at one
random offset, and a document is taken once for each integer its stretch
crosses.  Documents are ordered by size first, so that long and short ones are
drawn evenly and what is taken stays within about one document of the target.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import free_names
from tillroll.operators.ranking import with_position

WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: dict, weights: dict, max_repeats: float) -> dict:
    """Split the sum of ``sizes`` by weight, no source above ``max_repeats`` times its size.

    What a capped source can't take goes to the others by weight, until none
    is above its cap.
    """
    left, targets = float(sum(sizes.values())), {}
    open_ = [s for s in sizes if weights.get(s, 0) > 0]
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * unit >= max_repeats * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    for s in open_:
        targets[s] = weights[s] * unit
    return {s: targets.get(s, 0.0) for s in sizes}


def cycle_weights(sources: list, cycle: tuple[float, ...] = (5, 2, 1)) -> dict:
    """Weights repeating ``cycle`` over the sources by code point, null last."""
    ordered = sorted((s for s in sources if s is not None), key=lambda s: s.encode())
    ordered += [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _small_table(spark: SparkSession, rows: list[tuple], types: dict[str, pa.DataType]) -> DataFrame:
    """Rows as a table.  Spark reads Arrow itself; for a list it would start more Python processes and keep them."""
    return spark.createDataFrame(pa.table({
        name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())}))


def draw_copies(docs: DataFrame, weights=cycle_weights, max_repeats: float = 3,
                seed: int = 17, tries: int = 16) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` has doc_id, text and source; ``weights`` maps the list of sources
    to a weight for each.  A size is a number of words; null and empty texts
    have size 0.  A null source is a source of its own, every row counts by
    itself even if it repeats another, and an empty table gives no rows.
    Reruns with one seed agree.  Of ``tries`` random offsets each source uses
    the one whose taken size lands nearest to its target.
    """
    sized = docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    # One row per source: weights are set for each by name, so the list fits on the driver.
    totals = {r.source: r for r in sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()}
    sizes = {s: r["size"] for s, r in totals.items()}
    targets = share_targets(sizes, weights(list(sizes)), max_repeats)
    ordered = [*([None] if None in totals else []),
               *sorted((s for s in totals if s is not None), key=lambda s: s.encode())]
    rates, start = [], 0
    for s in ordered:
        rate = min(targets[s] / sizes[s], max_repeats) if sizes[s] else 0.0
        rates.append((s, sizes[s], targets[s], math.floor(rate), rate - math.floor(rate), start))
        start += totals[s]["rows"]
    spark = docs.sparkSession
    sources = _small_table(spark, rates, {"_source": pa.string(), "source_size": pa.int64(), "target": pa.float64(),
                                          "_whole": pa.int64(), "_part": pa.float64(), "_start": pa.int64()})
    order = [F.col("source").asc_nulls_first(), F.col("size"), F.col("doc_id")]
    placed = (with_position(sized, order, "_pos")
              .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_at", F.col("_pos") - F.col("_start")))

    def copies(offset: Column) -> Column:
        return (F.col("_whole") + F.floor(offset + (F.col("_at") + 1) * F.col("_part"))
                - F.floor(offset + F.col("_at") * F.col("_part")))

    draw = random.Random(seed)
    offsets = [draw.random() for _ in range(tries)]
    taken = placed.groupBy("source").agg(*[
        F.sum(F.col("size") * copies(F.lit(u))).alias(f"u{i}") for i, u in enumerate(offsets)]).collect()
    chosen = [(r.source, min(offsets, key=lambda u: abs(r[f"u{offsets.index(u)}"] - targets[r.source])))
              for r in taken]
    nearest = _small_table(spark, chosen, {"_name": pa.string(), "_offset": pa.float64()})
    return (placed.join(F.broadcast(nearest), F.col("source").eqNullSafe(F.col("_name")))
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("_offset")).alias("copies")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as ``draw_copies`` takes it, all columns kept.

    Rows that share doc_id, source and size are taken equally often, their
    copies divided evenly and rounded up.
    """
    doc_id, source, size, copies, copy = free_names(docs, "_doc_id", "_source", "_size", "_copies", "_copy")
    drawn = draw_copies(docs, **options).groupBy("doc_id", "source", "size").agg(
        F.ceil(F.avg("copies")).cast("int").alias("copies")).where("copies > 0").select(
        F.col("doc_id").alias(doc_id), F.col("source").alias(source), F.col("size").alias(size), F.col("copies").alias(copies))
    own_size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    kept = docs.join(drawn, docs.doc_id.eqNullSafe(F.col(doc_id))
                     & docs.source.eqNullSafe(F.col(source)) & (own_size == F.col(size)))
    return (kept.withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
            .select(*[docs[c] for c in docs.columns]))
