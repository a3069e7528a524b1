"""Casting exact working types to the types reports hand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, TimestampNTZType


def for_report(df: DataFrame) -> DataFrame:
    """Decimals become doubles and wall-clock times become timestamps.

    Done once, as the last projection, so every sum before it is exact.
    """
    cols = []
    for field in df.schema.fields:
        dtype = field.dataType
        c = F.col(f"`{field.name}`")
        if isinstance(dtype, DecimalType):
            c = c.cast("double")
        elif isinstance(dtype, TimestampNTZType):
            c = c.cast("timestamp")
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, DecimalType):
            c = c.cast("array<double>")
        cols.append(c.alias(field.name))
    return df.select(*cols)
