"""Exact decimal quantities read from cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QTY_TYPE = DecimalType(18, 6)

# A plain decimal number: optional sign, digits with an optional point (or a leading point),
# optional exponent.  Anything else (5d, nan, inf, 1,000, 1_000, full-width digits) is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(col: Column | str) -> Column:
    """The value as decimal(18,6), rounded half-up; null when it is not a number or does not fit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(QTY_TYPE))


def zero_qty() -> Column:
    return F.lit(0).cast(QTY_TYPE)


def quantity(col: Column | str) -> Column:
    """Quantity of a product cell: the decimal value, or 0 for text that is not a number."""
    return F.coalesce(parse_decimal(col), zero_qty())
