"""Calendar columns derived from the invoice time (wall clock, no zone)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("Year", "Month", "MonthName", "DayOfWeek", "NameOfDay")
_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
           "November", "December")
_DAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _named(number: Column, names: tuple[str, ...]) -> Column:
    """The name at a 1-based number; a lookup costs far less than formatting the time."""
    name = F.element_at(F.array(*[F.lit(name) for name in names]), number)
    return F.when(number.isNotNull(), name)  # with ANSI rules, Spark takes the lookup itself for never null


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, month, full month name, weekday (Sunday = 1) and weekday name."""
    return {
        "Year": F.year(ts),
        "Month": F.month(ts),
        "MonthName": _named(F.month(ts), _MONTHS),
        "DayOfWeek": F.dayofweek(ts),
        "NameOfDay": _named(F.dayofweek(ts), _DAYS),
    }


def date_part(ts: Column, name: str) -> Column:
    """One calendar part by name: Year, Month, MonthName, DayOfWeek or NameOfDay."""
    return calendar_columns(ts)[name]


def with_calendar(df: DataFrame, ts: str = "InvoiceDate") -> DataFrame:
    """Add the five calendar columns in one projection."""
    return df.withColumns(calendar_columns(F.col(ts)))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")
