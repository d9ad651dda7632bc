"""Lenient and strict number conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.text import strip_char

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. Spark's own cast would also accept texts
# such as 12d or 7F, which the store API uses for unreadable values.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SMALLINT_RANGE = (-32768, 32767)
PRICE_TYPE = "decimal(12,2)"


def lenient_number(col: Column) -> Column:
    """A double when the whole text is a plain decimal number, else null."""
    return F.when(col.rlike(PLAIN_NUMBER), col.cast("double"))


def product_price(raw_price: Column) -> Column:
    """Price in pounds, the pound sign stripped from both ends; null if that is no plain number or too large."""
    text = strip_char(raw_price, "£")
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(PRICE_TYPE))


def fits_smallint(value: Column) -> Column:
    """Whether a number rounds half-to-even into the smallint range."""
    rounded = F.bround(value, 0)
    return rounded.between(*SMALLINT_RANGE)


def to_smallint(value: Column) -> Column:
    """Round half-to-even and narrow to smallint; null when out of range."""
    return F.when(fits_smallint(value), F.bround(value, 0).cast("smallint"))
