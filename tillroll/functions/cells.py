"""Typing of raw CSV cells.

Landed cells are text.  Each parser trims surrounding spaces, accepts only
the documented shape and returns null for anything else, so dirty input never
fails a job and never turns into a wrong value.  Everything is a built-in
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is exact: prices are decimals, so sums do not depend on partitioning.
PRICE_TYPE = DecimalType(26, 10)

# Shapes of well-formed cells.
QUANTITY_PATTERN = r"^[+-]?[0-9]+\z"
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.0*)?\z"
INVOICE_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _text(cell) -> Column:
    return F.trim(F.col(cell) if isinstance(cell, str) else cell)


def parse_quantity(cell) -> Column:
    """Signed integer text within 32 bits, else null."""
    text = _text(cell)
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("int"))


def parse_price(cell) -> Column:
    """Signed decimal text with a ``.`` fraction (``1,25`` is null)."""
    text = _text(cell)
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def parse_customer(cell) -> Column:
    """A whole number written as ``17850.0`` or ``17850``, as a 64-bit id.

    Going through text keeps ids above 2**24 exact, which a float would not.
    """
    text = _text(cell)
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))


def parse_invoice_time(cell) -> Column:
    """``M/d/yyyy H:mm`` naming a real wall-clock time, as TIMESTAMP_NTZ.

    The shape is checked by one pattern, then the parts are put in ISO order and
    cast, which is several times cheaper than splitting the text by a pattern for
    every part.  Impossible days, two-digit years, seconds and ISO text are null and
    no time zone is involved.
    """
    text = _text(cell)
    day, clock = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    month, year = F.substring_index(day, "/", 1), F.substring_index(day, "/", -1)
    of_month = F.substring_index(F.substring_index(day, "/", 2), "/", -1)
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), of_month, F.lit(" "), clock)
    return F.when(text.rlike(INVOICE_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_timestamp(cell, fmt=None) -> Column:
    """Parse text to a wall-clock TIMESTAMP_NTZ, null when it does not parse.

    With no ``fmt`` the export format ``M/d/yyyy H:mm`` is read strictly
    (``parse_invoice_time``).  ``fmt`` may name another Spark datetime
    pattern, or a list of them tried in order.
    """
    if fmt is None:
        return parse_invoice_time(cell)
    patterns = [fmt] if isinstance(fmt, str) else list(fmt)
    text = _text(cell)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)).cast("timestamp_ntz") for p in patterns])


def integer_id(cell) -> Column:
    """A whole-number id written as ``17850.0`` or ``17850`` (see ``parse_customer``)."""
    return parse_customer(cell)
