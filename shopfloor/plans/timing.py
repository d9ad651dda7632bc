"""Time between sales.

All joined sale lines are ordered by instant over all years; a line's gap is
its instant minus the previous line's, so a year's first gap reaches back
into the previous year and lines sharing an instant add zero gaps.

Scaling. A global ``lag`` over the lines would run in one partition. The
per-year means need no per-line lag at all: within a year the gaps
telescope, so a year's gap sum is its last instant minus the last instant of
the previous year with sales (or its own first instant for the first year),
over as many gaps as it has lines (one fewer for the first year). One
partial aggregate per year replaces the sort. The per-line form,
``previous_sale_gap``, lags distinct instants within calendar days and
re-expands repeated instants; it is the cross-check of the shortcut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.durations import MICROS_PER_SECOND, format_duration, micros_between
from shopfloor.operators.sequence import previous_distinct, repeat_rows


def year_gap_totals(lines: DataFrame) -> DataFrame:
    """Per year text: lines, gaps and the total gap in microseconds.

    ``lines`` needs ``year`` and ``sale_instant``. Years occupy consecutive
    stretches of the global order because the instant is built from the year,
    unless several texts mean one year (``2014`` and ``2014 ``): their lines
    interleave, and the gaps of single instants are added up instead.
    """
    per_year = lines.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("sale_instant").alias("first_instant"),
        F.max("sale_instant").alias("last_instant"))
    # One row for each year text that a date can have: few enough to put in order here.
    years = sorted(per_year.collect(), key=lambda row: row["first_instant"])
    if len({row["first_instant"].year for row in years}) < len(years):
        return _gap_totals_of_instants(lines)
    before = [None, *(row["last_instant"] for row in years[:-1])]
    with_prev = lines.sparkSession.createDataFrame(
        [(*row, last) for row, last in zip(years, before)], per_year.withColumn("prev_last", F.col("last_instant")).schema)
    return with_prev.select(
        "year", "lines",
        F.when(F.col("prev_last").isNull(), F.col("lines") - 1).otherwise(F.col("lines")).alias("gaps"),
        micros_between(F.coalesce(F.col("prev_last"), F.col("first_instant")),
                       F.col("last_instant")).alias("gap_micros"))


def _gap_totals_of_instants(lines: DataFrame) -> DataFrame:
    """``year_gap_totals`` from each instant's own gap, which counts for the smallest of the instant's year texts."""
    counts = lines.groupBy("year").agg(F.count(F.lit(1)).alias("lines"))
    instants = lines.groupBy("sale_instant").agg(F.min("year").alias("year"))
    gaps = previous_distinct(instants, "sale_instant", "before").groupBy("year").agg(
        F.coalesce(F.sum(micros_between(F.col("before"), F.col("sale_instant"))), F.lit(0)).alias("gap_micros"),
        F.count_if(F.col("before").isNull()).alias("firsts"))
    return counts.join(gaps, "year", "left").fillna(0, ["gap_micros", "firsts"]).select(
        "year", "lines", (F.col("lines") - F.col("firsts")).alias("gaps"), "gap_micros")


def mean_gap_by_year(lines: DataFrame) -> DataFrame:
    """Per year: lines, gaps, exact mean gap in seconds and its whole hours."""
    totals = year_gap_totals(lines)
    mean = F.col("gap_micros") / F.col("gaps") / MICROS_PER_SECOND
    mean_seconds = F.when(F.col("gaps") > 0, mean)
    return totals.select(
        "year", F.col("lines").cast("long").alias("lines"), F.col("gaps").cast("long").alias("gaps"),
        mean_seconds.alias("mean_gap_seconds"),
        F.floor(mean_seconds / 3600).cast("long").alias("total_hours"))


def time_between_sales(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` years with the largest mean gap, as hours/minutes/seconds/milliseconds text."""
    totals = year_gap_totals(lines)
    exact_mean = F.col("gap_micros").cast("decimal(38,0)") / F.col("gaps").cast("decimal(38,0)")
    mean_micros = F.when(F.col("gaps") > 0, F.round(exact_mean, 0).cast("long"))
    with_mean = totals.select("year", mean_micros.alias("m"))
    return (with_mean.orderBy(F.col("m").desc_nulls_last(), F.col("year").asc_nulls_last())
            .limit(k)
            .select("year", format_duration(F.col("m")).alias("actual_time_taken")))


def previous_sale_gap(lines: DataFrame) -> DataFrame:
    """Every line with the previous line's instant in global order and the gap in seconds.

    Lines are counted per distinct instant (a partial aggregate, so a hot
    instant is reduced inside each task). Each distinct instant gets the one
    before it; its first line carries the real gap and the others a zero gap.
    """
    counted = lines.groupBy("sale_instant").agg(F.count(F.lit(1)).alias("n"))
    each = repeat_rows(previous_distinct(counted, "sale_instant", "previous_instant"), "n", position="copy")
    previous = F.when(F.col("copy") == 0, F.col("previous_instant")).otherwise(F.col("sale_instant"))
    gap = micros_between(F.col("previous_instant"), F.col("sale_instant")) / MICROS_PER_SECOND
    return each.select("sale_instant", previous.alias("previous_instant")).select(
        "sale_instant", "previous_instant", gap.cast("long").alias("gap_seconds"))
