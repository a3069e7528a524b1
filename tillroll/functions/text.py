"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC), Arrow-batched; null stays null."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def normalized_name(col: Column) -> Column:
    """NFC form, surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(nfc(col), r"^\s+|\s+$", ""))
