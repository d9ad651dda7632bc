"""The nine business reports over the clean tables.

Each report is a function of clean DataFrames with the business constants as
parameters. Revenue is quantity x decimal price summed exactly and returned
as a double. Every ordering is total (ties broken on the group keys) so the
same data always gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.labels import sales_channel
from shopfloor.functions.numbers import lenient_number
from shopfloor.plans.star import lines_with_dates, revenue_by, store_dim, units_by_keys


def stores_by_country(stores: DataFrame) -> DataFrame:
    """Stores per country code (stores with a store code counted; repeats count)."""
    return stores.groupBy(F.col("country_code").alias("country")).agg(
        F.count("store_code").alias("total_no_stores"))


def top_localities(stores: DataFrame, min_stores: int = 10) -> DataFrame:
    """Localities with at least ``min_stores`` stores, most stores first."""
    counted = stores.groupBy("locality").agg(F.count("store_code").alias("total_no_stores"))
    return (counted.where(F.col("total_no_stores") >= min_stores)
            .orderBy(F.col("total_no_stores").desc(), F.col("locality").asc_nulls_last()))


def month_number(month: F.Column) -> F.Column:
    """The month text read as a number, so 7 and 07 agree."""
    return lenient_number(month)


def top_sales_months(orders: DataFrame, products: DataFrame, dates: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` calendar months with the highest revenue, pooled over all years."""
    lines = lines_with_dates(orders, dates, {"month": month_number(F.col("month"))})
    reduced = units_by_keys(lines, ["month", "product_code"])
    by_month = revenue_by(reduced, products, ["month"])
    return (by_month.select(F.col("revenue").cast("double").alias("total_sales"), "month")
            .orderBy(F.col("total_sales").desc(), F.col("month").asc_nulls_last())
            .limit(k))


def web_vs_offline(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Sale lines and units through the web portal versus physical stores, Web first."""
    per_store = orders.groupBy("store_code").agg(
        F.count("product_quantity").alias("lines"),
        F.sum("product_quantity").alias("units"))
    s = store_dim(stores).select("store_code", sales_channel(F.col("store_type")).alias("location"))
    joined = per_store.join(s, "store_code")
    return (joined.groupBy("location")
            .agg(F.sum("lines").cast("long").alias("numbers_of_sales"),
                 F.sum("units").cast("long").alias("product_quantity_count"))
            .select("numbers_of_sales", "product_quantity_count", "location")
            .orderBy(F.col("location").desc()))


def _store_revenue(orders: DataFrame, stores: DataFrame, products: DataFrame,
                   store_cols: list[str], store_filter: F.Column | None = None) -> DataFrame:
    s = store_dim(stores)
    if store_filter is not None:
        s = s.where(store_filter)
    s = s.select("store_code", *store_cols)
    reduced = units_by_keys(orders, ["store_code", "product_code"]).join(s, "store_code")
    return revenue_by(reduced, products, store_cols)


def store_type_share(orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and percentage of all revenue per store type, both rounded to 2 places."""
    by_type = _store_revenue(orders, stores, products, ["store_type"])
    everything = Window.partitionBy()  # one row per store type, so a single partition is fine
    # Sums are exact decimals; a decimal quotient would be rounded to six places before the final rounding.
    share = F.col("revenue").cast("double") * 100 / F.sum("revenue").over(everything).cast("double")
    return (by_type
            .select("store_type", "revenue", share.alias("share"))
            .orderBy(F.col("revenue").desc(), F.col("store_type").asc_nulls_last())
            .select("store_type",
                    F.round("revenue", 2).cast("double").alias("total_sales"),
                    F.round("share", 2).cast("double").alias("percentage_total")))


def best_month_per_year(orders: DataFrame, products: DataFrame, dates: DataFrame, k: int = 10) -> DataFrame:
    """Each year's best month by revenue, then the ``k`` years with the largest such month."""
    lines = lines_with_dates(orders, dates, {"year": F.col("year"), "month": month_number(F.col("month"))})
    reduced = units_by_keys(lines, ["year", "month", "product_code"])
    by_month = revenue_by(reduced, products, ["year", "month"])
    in_year = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("month").asc_nulls_last())
    best = by_month.withColumn("rn", F.row_number().over(in_year)).where(F.col("rn") == 1)
    return (best.orderBy(F.col("revenue").desc(), F.col("year").asc_nulls_last())
            .limit(k)
            .select(F.round("revenue", 2).cast("double").alias("total_sales"), "month", "year"))


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Staff numbers summed per country, largest first (a country of unknown counts first)."""
    return (stores.groupBy("country_code")
            .agg(F.sum("staff_numbers").cast("long").alias("total_staff_numbers"))
            .select("total_staff_numbers", "country_code")
            .orderBy(F.col("total_staff_numbers").desc_nulls_first(), F.col("country_code").asc_nulls_last()))


def country_store_sales(orders: DataFrame, stores: DataFrame, products: DataFrame,
                        country: str = "DE") -> DataFrame:
    """Rounded revenue per store type within one country, smallest first."""
    by_type = _store_revenue(orders, stores, products, ["store_type", "country_code"],
                             F.col("country_code") == country)
    return (by_type.select(F.round("revenue", 2).cast("double").alias("total_sales"),
                           "store_type", "country_code")
            .orderBy(F.col("total_sales").asc(), F.col("store_type").asc_nulls_last()))
