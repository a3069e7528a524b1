"""Sales, cost and margin arithmetic on exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of the unit price taken as cost when no better figure is known.
DEFAULT_COST_RATIO = Decimal("0.8")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_value(quantity="Quantity", price="UnitPrice") -> Column:
    """Line value: quantity times unit price."""
    return _col(quantity) * _col(price)


def cost_price(price="UnitPrice", ratio=DEFAULT_COST_RATIO) -> Column:
    """Cost of one unit: the price times a ratio (a number or a Column)."""
    ratio_col = ratio if isinstance(ratio, Column) else F.lit(Decimal(str(ratio)))
    return _col(price) * ratio_col


def profit_margin(price="UnitPrice", cost="CostPrice") -> Column:
    """(price - cost) / price; null when the price is zero or null."""
    return F.try_divide(_col(price) - _col(cost), _col(price))
