"""Monthly revenue forecasts for every store, a year ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 12
# Numbers of past months whose average may serve as a forecast; HORIZON stands for last year's same month as well.
AVERAGED = (12, 24, 60, 120, 240)


def _month(instant: Column) -> Column:
    """Months since the year 0."""
    return F.year(instant) * 12 + F.month(instant) - 1


def monthly_revenue(star_lines: DataFrame) -> DataFrame:
    """(store_code, month, revenue) with months counted from the year 0; exact sums, 0 where all are null."""
    return star_lines.groupBy("store_code", _month(F.col("sale_instant")).alias("month")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def _candidates(monthly: DataFrame, first: Column) -> DataFrame:
    """Every store's forecasts for the HORIZON months from ``first`` on, one column for each method.

    Only earlier months are used; months without sales count as zero, those before a store's first sale not at all.
    """
    age = first - F.col("month")
    past = monthly.where(age > 0).groupBy("store_code").agg(
        F.max(age).alias("months"), F.map_from_entries(F.collect_list(F.when(
            age <= HORIZON, F.struct((HORIZON - age).alias("ahead"), F.col("revenue").cast("double"))))).alias("year"),
        *[F.sum(F.when(age <= n, F.col("revenue"))).cast("double").alias(f"sum_{n}") for n in AVERAGED])
    means = [F.coalesce(F.col(f"sum_{n}") / F.least("months", F.lit(n)), F.lit(0.0)).alias(f"mean_{n}") for n in AVERAGED]
    return past.select("store_code", "year", *means, F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("ahead")).select(
        "store_code", (first + F.col("ahead")).alias("month"),
        F.coalesce(F.try_element_at("year", F.col("ahead")), F.lit(0.0)).alias("last_year"),
        *[f"mean_{n}" for n in AVERAGED])


def store_revenue_forecast(monthly: DataFrame) -> DataFrame:
    """(store_code, month_start, actual, forecast) for the last 12 full months, from ``monthly_revenue``.

    Forecasts know only what came before those months. The method is last year's same month or an average of past
    months, whichever came closest over all stores when forecasting the year before. ``monthly`` has one row for each
    store and month and is read several times, so it should be written.
    """
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        last = 0
    first = F.lit(last - HORIZON)
    methods = ["last_year", *[f"mean_{n}" for n in AVERAGED]]
    actual = monthly.select("store_code", "month", F.col("revenue").cast("double").alias("actual"))

    def compared(start: Column) -> DataFrame:
        return _candidates(monthly, start).join(actual, ["store_code", "month"], "left").fillna(0.0, ["actual"])

    errors = compared(first - HORIZON).agg(*[F.sum((F.col(x) - F.col("actual")) ** 2).alias(x) for x in methods]).first()
    best = min(methods, key=lambda x: (errors[x] is None, errors[x] or 0.0))
    start = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return compared(first).select("store_code", start.alias("month_start"), "actual", F.col(best).alias("forecast"))
