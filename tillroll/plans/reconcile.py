"""Accounting for every landed line after a refresh."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import PRICE_TYPE
from tillroll.functions.money import sales_value
from tillroll.operators.clean import RAW_COLUMNS, SOURCE_COLUMN, type_lines
from tillroll.sources.landing import discover, is_candidate


def file_outcomes(listing: DataFrame) -> DataFrame:
    """What a load makes of each listed file: file_path, outcome and the file kept for its name."""
    kept = discover(listing).select("file_name", F.col("file_path").alias("kept_path"))
    outcome = (F.when(F.col("file_path") == F.col("kept_path"), "loaded")
               .when(is_candidate("file_name"), "duplicate_name").otherwise("ignored"))
    return listing.join(kept, "file_name", "left").select("file_path", outcome.alias("outcome"), "kept_path")


def unseen_lines(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per skipped copy, how many of its lines the file kept for its name lacks.

    Lines count as often as they occur.  Those of the copy add one and those of the kept file
    take one away; what stays above zero for a line was never loaded.  Only lines of
    such pairs of files are read on.
    """
    copies = outcomes.where("outcome = 'duplicate_name'")
    signs = copies.select("file_path", F.explode(F.array(
        F.struct(F.col("file_path").alias("path"), F.lit(1).alias("sign")),
        F.struct(F.col("kept_path").alias("path"), F.lit(-1).alias("sign")))).alias("_s")).select("file_path", "_s.*")
    counted = (lines.join(signs, F.col(SOURCE_COLUMN) == F.col("path"))
               .groupBy("file_path", *RAW_COLUMNS).agg(F.sum("sign").alias("_n")))
    return counted.where("_n > 0").groupBy("file_path").agg(F.sum("_n").alias("unseen_lines"))


def _sums_to(found: float | None, wanted: float | None) -> bool:
    return math.isclose(float(found or 0), float(wanted or 0), rel_tol=1e-12, abs_tol=1e-9)


def reconcile(lines: DataFrame, listing: DataFrame, published: DataFrame) -> DataFrame:
    """One row per file: its outcome and what became of its lines.

    outcome is ``loaded``, ``duplicate_name`` (another file of that name was kept),
    ``ignored``, or ``unlisted`` for files known only from their lines.  published_lines,
    dropped_lines and skipped_lines add up to lines; unseen_lines counts those of a
    skipped copy that were never loaded.  Raises ValueError if lines or sales of the loaded
    files are not what the published table holds.
    """
    typed = type_lines(lines)
    is_valid = F.coalesce((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0), F.lit(False))
    per_file = typed.groupBy(F.col(SOURCE_COLUMN).alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_valid).alias("valid"),
        F.sum(F.when(is_valid, sales_value())).alias("sales"))
    outcomes = file_outcomes(listing)
    loaded = F.col("outcome") == "loaded"

    def when(condition: Column, value: str) -> Column:
        return F.when(condition, F.coalesce(F.col(value), F.lit(0))).otherwise(0)

    found = (outcomes.join(per_file, "file_path", "full_outer").join(unseen_lines(lines, outcomes), "file_path", "left")
             .withColumns({"outcome": F.coalesce("outcome", F.lit("unlisted")), "lines": F.coalesce("lines", F.lit(0))})
             .select("file_path", "outcome", "lines", when(loaded, "valid").alias("published_lines"),
                     when(loaded, "lines").alias("_loaded"), when(~loaded, "lines").alias("skipped_lines"),
                     when(loaded, "sales").alias("published_sales"),
                     F.coalesce("unseen_lines", F.lit(0)).alias("unseen_lines"))
             .withColumn("dropped_lines", F.col("_loaded") - F.col("published_lines")).checkpoint())  # one row per file
    mine = found.agg(F.sum("published_lines"), F.sum("published_sales")).first()
    theirs = published.agg(F.count(F.lit(1)), F.sum(F.col("Quantity") * F.col("UnitPrice").cast(PRICE_TYPE))).first()
    if (mine[0] or 0) != theirs[0] or not _sums_to(mine[1], theirs[1]):
        raise ValueError(f"files account for {mine[0]} lines worth {mine[1]}, but {theirs[0]} worth {theirs[1]} are published")
    return found.select("file_path", "outcome", "lines", "published_lines", "dropped_lines", "skipped_lines",
                        F.col("published_sales").cast("double").alias("published_sales"), "unseen_lines")
