"""Rendering of mean durations for the time-between-sales report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def format_duration(micros: Column) -> Column:
    """'hours: H  minutes: M  seconds: S  milliseconds: L' for a duration in microseconds.

    Hours wrap at 24 (whole days are not shown); S is the seconds within the
    minute rounded half away from zero, and L is the same seconds in
    milliseconds, so it includes the whole seconds. This is the report format
    the sales team reads; integer arithmetic keeps it exact.
    """
    hours = F.floor(micros / MICROS_PER_HOUR) % 24
    minutes = F.floor(micros / MICROS_PER_MINUTE) % 60
    within_minute = micros % MICROS_PER_MINUTE
    seconds = F.floor((within_minute + MICROS_PER_SECOND // 2) / MICROS_PER_SECOND)
    millis = F.floor((within_minute + 500) / 1000)
    return F.concat(
        F.lit("hours: "), hours.cast("string"),
        F.lit("  minutes: "), minutes.cast("string"),
        F.lit("  seconds: "), seconds.cast("string"),
        F.lit("  milliseconds: "), millis.cast("string"),
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)
