"""Column expressions used by the operators."""

from tillroll.functions.calendar import calendar_columns, date_part, month_start, with_calendar
from tillroll.functions.cells import (integer_id, parse_customer, parse_invoice_time, parse_price,
                                      parse_quantity, parse_timestamp)
from tillroll.functions.money import cost_price, profit_margin, sales_value
from tillroll.functions.tiers import TIER_LABELS, tier_label

__all__ = [
    "calendar_columns", "date_part", "month_start", "with_calendar", "integer_id",
    "parse_customer", "parse_invoice_time", "parse_price", "parse_quantity", "parse_timestamp",
    "cost_price",
    "profit_margin", "sales_value", "TIER_LABELS", "tier_label",
]
