"""Date, expiry, time-of-day and instant parsing.

Each parser is lenient where the raw extracts are messy (bad text becomes
null) except ``sale_instant``, which fails the job on parts that form no
valid date-time, because a wrong instant would silently corrupt the gaps
between sales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats of the customer, card and store extracts, tried in this order.
# Year-first texts are always year-month-day; slashed texts are day first, with
# month-first as the fallback. Month names match full or three-letter English
# names in any case (Spark parses month names case-insensitively).
MIXED_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d", "yyyy MMM d",
    "MMMM yyyy d", "MMM yyyy d",
    "d MMMM yyyy", "d MMM yyyy",
    "d/M/yyyy",
    "M/d/yyyy",
)
# The product export writes dates year-month-day, and a few slashed dates month first.
PRODUCT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

EXPIRY_PATTERN = r"^([0-9]{1,2})/([0-9]{2})\z"
# Two-digit expiry years from 69 on belong to the 1900s, as in POSIX strptime.
EXPIRY_CENTURY_PIVOT = 69
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def parse_dates(col: Column, formats: tuple[str, ...]) -> Column:
    """The date given by the first format that matches the whole text, else null."""
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in formats])


def parse_mixed_date(col: Column) -> Column:
    """Parse a date written in any of the extracts' mixed formats, day first."""
    return parse_dates(col, MIXED_DATE_FORMATS)


def parse_expiry(col: Column) -> Column:
    """First day of the month for ``M/yy`` or ``MM/yy`` text with month 1-12, else null."""
    month = F.regexp_extract(col, EXPIRY_PATTERN, 1).try_cast("int")
    yy = F.regexp_extract(col, EXPIRY_PATTERN, 2).try_cast("int")
    year = yy + F.when(yy >= EXPIRY_CENTURY_PIVOT, F.lit(1900)).otherwise(F.lit(2000))
    valid = col.rlike(EXPIRY_PATTERN)
    return F.when(valid & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def time_value(col: Column) -> Column:
    """The time of day as a timestamp on the epoch day, or null.

    The pattern guard keeps one or two digits per field; Spark's ``H:m:s``
    parser checks the ranges (so 24:00:00 and 12:60:00 are null).
    """
    return F.when(col.rlike(TIME_PATTERN), F.try_to_timestamp(col, F.lit("H:m:s")))


def time_parts(col: Column) -> tuple[Column, Column, Column]:
    """Hour, minute and second of an ``H:M:S`` text, each null unless the time is valid."""
    value = time_value(col)
    return F.hour(value), F.minute(value), F.second(value)


def parse_time(col: Column) -> Column:
    """The time of day as padded ``HH:mm:ss`` text, or null (24:00:00 included)."""
    return F.date_format(time_value(col), "HH:mm:ss")


def sale_instant(year: Column, month: Column, day: Column, time_of_day: Column) -> Column:
    """A zone-less timestamp from text parts; parts forming no valid date-time fail the job."""
    hour, minute, second = time_parts(time_of_day)
    return F.make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                hour, minute, second)
