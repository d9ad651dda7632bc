"""Cards used in shops of different countries within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.labels import WEB_STORE_TYPE
from shopfloor.plans.cleaning import SERVED_COUNTRIES

MICROS_PER_HOUR = 3_600_000_000


def card_travel_alerts(star_lines: DataFrame, hours: int = 2) -> DataFrame:
    """Shop sales whose card was used in another country at the same instant or at most ``hours`` earlier.

    ``star_lines`` carries card_number. ``previous_instant`` is the latest such use.

    Time is cut into spans of ``hours``, so a sale looks back at its own span and the one before. Each card and span
    is gone through once in time order, with the latest sale in each country at hand; of the span before, only those
    latest sales are needed. A card with very many sales is thus spread over its spans.
    """
    width = max(hours, 1) * MICROS_PER_HOUR
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("sale_instant"))
    shops = star_lines.where(F.col("card_number").isNotNull() & ~F.col("store_type").eqNullSafe(WEB_STORE_TYPE)).select(
        "index", "card_number", "sale_instant", "country_code", F.floor(micros / width).alias("span"))
    before = shops.groupBy("card_number", "country_code", (F.col("span") + 1).alias("span")).agg(
        F.max("sale_instant").alias("sale_instant"))
    sales = shops.withColumn("asked", F.lit(True)).unionByName(
        before.select(F.lit(None).cast("long").alias("index"), "*", F.lit(False).alias("asked")))
    # With an order, a window reaches from its start to the last row of the same instant.
    so_far = Window.partitionBy("card_number", "span").orderBy("sale_instant")
    latest = {country: F.max(F.when(F.col("country_code") == country, F.col("sale_instant"))).over(so_far)
              for country in SERVED_COUNTRIES}
    seen = sales.select("*", *[column.alias(f"latest_{country}") for country, column in latest.items()]).where("asked")
    abroad = F.greatest(*[F.when(F.col("country_code") != country, F.col(f"latest_{country}"))
                          for country in SERVED_COUNTRIES])
    found = seen.withColumn("previous_instant", abroad)
    apart = F.timestamp_diff("MICROSECOND", F.col("previous_instant"), F.col("sale_instant"))
    return found.where(apart <= hours * MICROS_PER_HOUR).select(
        "index", "card_number", "sale_instant", "country_code", "previous_instant")
