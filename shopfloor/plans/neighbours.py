"""How near shops are to each other, and what the shops around each one sell."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.labels import WEB_STORE_TYPE
from shopfloor.plans.star import store_dim

EARTH_RADIUS_KM = 6371.0
HALF_ROUND_KM = math.pi * EARTH_RADIUS_KM
WIDER = 4  # how much further each search for a lone shop's nearest neighbour reaches


def shop_revenue(star_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Each shop's place on the unit sphere (x, y, z) and exact revenue, 0 without sales.

    Web shops and stores without valid coordinates are left out.
    """
    shops = store_dim(stores).where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        & ~F.col("store_type").eqNullSafe(WEB_STORE_TYPE))
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    revenue = star_lines.groupBy("store_code").agg(F.sum("revenue").alias("revenue"))
    return shops.join(revenue, "store_code", "left").select(
        "store_code", (F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"), F.coalesce("revenue", F.lit(0)).alias("revenue"))


def shops_around(queries: DataFrame, shops: DataFrame, km: float) -> DataFrame:
    """(store_code, distance, other_store, other_revenue) for all other shops within ``km``, and some beyond.

    Space is cut into cubes as wide as the straight line between points ``km`` apart, so those points lie in touching
    cubes, also across the date line and at the poles.
    """
    side = 2 * math.sin(min((km + 0.001) / EARTH_RADIUS_KM, math.pi) / 2)
    cube = [F.floor(F.col(axis) / side) for axis in "xyz"]
    touching = F.array(*[F.struct(*[c + step for c, step in zip(cube, steps, strict=True)]) for steps in product((-1, 0, 1), repeat=3)])
    others = shops.select(F.struct(*cube).alias("cube"), F.struct("store_code", "x", "y", "z", "revenue").alias("other"))
    line = F.sqrt(sum(F.pow(F.col(axis) - F.col(f"other.{axis}"), 2) for axis in "xyz"))
    distance = F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(line / 2, F.lit(1.0))), 3)
    return (queries.withColumn("cube", F.explode(touching)).join(others, "cube")
            .where(F.col("store_code") != F.col("other.store_code"))
            .select("store_code", distance.alias("distance"), F.col("other.store_code").alias("other_store"),
                    F.col("other.revenue").alias("other_revenue")))


def neighbouring_stores(shops: DataFrame, km: float = 250.0) -> DataFrame:
    """For each of ``shop_revenue``'s shops: the nearest other shop, and number and revenue of those at most ``km`` away.

    ``shops`` is read several times, so it should be a written table. Shops with no other within ``km`` look further
    and further, up to the far side of the globe; few are left by then. Pairs of shops are added up in the tasks that
    find them.
    """
    nearest = F.min(F.struct("distance", "other_store")).alias("nearest")
    near = F.col("distance") <= km
    around = shops_around(shops, shops, km).groupBy("store_code").agg(
        nearest, F.count_if(near).alias("neighbours"), F.sum(F.when(near, F.col("other_revenue"))).alias("others"))
    found = shops.join(around, "store_code", "left").checkpoint()
    settled = found.select("store_code", "nearest")
    while km < HALF_ROUND_KM:
        lone = settled.where(F.col("nearest").isNull() | (F.col("nearest.distance") > km)).select("store_code")
        if lone.isEmpty():
            break
        km = max(1.0, km * WIDER)
        further = shops_around(shops.join(lone, "store_code"), shops, km).groupBy("store_code").agg(nearest.alias("further"))
        settled = settled.join(further, "store_code", "left").select(
            "store_code", F.coalesce("further", "nearest").alias("nearest")).checkpoint()
    return found.drop("nearest").join(settled, "store_code").select(
        "store_code", F.col("nearest.other_store").alias("nearest_store"), F.col("nearest.distance").alias("nearest_km"),
        F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"), F.col("revenue").cast("double").alias("revenue"),
        F.coalesce("others", F.lit(0)).cast("double").alias("neighbours_revenue"))
