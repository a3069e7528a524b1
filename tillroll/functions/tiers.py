"""Tier labels for ``ntile(3)`` buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of buckets 1, 2 and 3.  Buckets are numbered in descending order of
# the metric, so by default the best third is labelled "Low"; pass
# ("High", "Medium", "Low") for the natural reading.
TIER_LABELS = ("Low", "Medium", "High")


def tier_label(bucket: Column, labels=TIER_LABELS) -> Column:
    """Bucket 1 takes the first label, 2 the second, anything else the third."""
    first, second, third = labels
    return (F.when(bucket == 1, F.lit(first))
            .when(bucket == 2, F.lit(second))
            .when(bucket.isNotNull(), F.lit(third)))
