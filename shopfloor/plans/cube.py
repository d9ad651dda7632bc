"""Sales totals for every combination of a few dimensions at once."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("country_code", "store_type", "category", "year")


def cube_base(star_lines: DataFrame) -> DataFrame:
    """Lines, units and exact revenue for each customer and combination of dimensions that occurs.

    This is the only pass over the sale lines. A customer has at most one row for each combination, whatever their
    number of lines. ``sales_cube`` reads the result twice, so it should be written.
    """
    lines = star_lines.withColumn("year", F.year("sale_instant"))
    return lines.groupBy("user_uuid", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"), F.sum("revenue").alias("revenue"))


def _levels(row: Column | None = None) -> Column:
    """An array with the row's group at each of the 16 levels; dimensions not kept are null."""
    value = (lambda name: F.col(name)) if row is None else (lambda name: row[name])
    null = {"year": F.lit(None).cast("int")}
    return F.array(*[
        F.struct(F.lit(",".join(kept) or "all").alias("level"),
                 *[(value(d) if d in kept else null.get(d, F.lit(None).cast("string"))).alias(d) for d in DIMENSIONS])
        for size in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, size)])


def sales_cube(base: DataFrame) -> DataFrame:
    """One row per level and group: lines, units, revenue and distinct buyers, from ``cube_base``.

    Totals are first reduced to the combinations of dimensions, of which there are few. For buyers, each customer's
    combinations are gathered, and a customer counts once in each group that they lead to.
    """
    totals = base.groupBy(*DIMENSIONS).agg(*[F.sum(x).alias(x) for x in ("lines", "units", "revenue")])
    totals = totals.select(F.explode(_levels()).alias("at"), "lines", "units", "revenue", F.lit(0).alias("buyers"))
    bought = base.where("user_uuid is not null").groupBy("user_uuid").agg(
        F.collect_set(F.struct(*DIMENSIONS)).alias("combinations"))
    groups = F.array_distinct(F.flatten(F.transform("combinations", _levels)))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in totals.dtypes if c in ("lines", "units", "revenue")]
    buyers = bought.select(F.explode(groups).alias("at"), *nothing, F.lit(1).alias("buyers"))
    return totals.unionByName(buyers).groupBy("at").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue"),
        F.sum("buyers").alias("buyers")).select("at.*", "lines", "units", "revenue", "buyers")
