"""The sales star: dimension lookups, sale instants and joined sale lines.

Join strategy. Sale lines and sale instants are both fact-sized (each line
has its own instant), so they meet in a sort-merge join on the lower-cased
date key, which is not skewed. Stores and products are catalogues: Spark
broadcasts them when their measured size is under the broadcast threshold
and adaptive execution splits hot store and product keys otherwise. Reports
that only need a few dimension attributes aggregate the lines by their
dimension keys first, so the later joins see one row per key combination
instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import sale_instant
from shopfloor.functions.uuids import uuid_key
from shopfloor.operators.lookup import first_row_per_key

REVENUE_TYPE = "decimal(22,2)"


def revenue(quantity: F.Column, price: F.Column) -> F.Column:
    """Exact line revenue: quantity x decimal price."""
    return (quantity.cast("decimal(20,0)") * price).cast(REVENUE_TYPE)


def store_dim(stores: DataFrame) -> DataFrame:
    """Clean stores, one row per store_code (smallest index wins).

    Stores that still carry store_id (see ``cleaning.report_stores``) are
    ordered by it, which is the order of the renumbered index.
    """
    order = "store_id" if "store_id" in stores.columns else "index"
    return first_row_per_key(stores.where(F.col("store_code").isNotNull()), "store_code", order)


def product_dim(products: DataFrame) -> DataFrame:
    """Typed products, one row per product_code (smallest index wins)."""
    return first_row_per_key(products.where(F.col("product_code").isNotNull()), "product_code", "index")


def with_date_key(df: DataFrame) -> DataFrame:
    """``df`` with the lower-cased date_uuid as ``date_key``; a table that has the column keeps it.

    Warehouse tables hold lower-cased keys and are bucketed on them, so they bring
    their own ``date_key``: computing it again would hide the bucketing.
    """
    return df if "date_key" in df.columns else df.withColumn("date_key", uuid_key(F.col("date_uuid")))


def date_dim(dates: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """One row per ``date_key`` with the named ``values`` of its clean date row (smallest time of day wins).

    The date table is as large as the sale lines, so only these values and the
    time of day are shuffled. Numbers keep the whole group-by in hash tables;
    texts make Spark sort the keys.
    """
    time_digits = F.replace(F.col("timestamp"), F.lit(":"), F.lit("")).cast("int")  # HH:mm:ss as HHmmss
    keyed = with_date_key(dates).where(F.col("date_key").isNotNull()).select(
        "date_key", time_digits.alias("_time"),
        *[value.alias(name) for name, value in values.items()])
    if len(values) == 1:
        return keyed.groupBy("date_key").agg(*[F.min_by(name, "_time").alias(name) for name in values])
    rows = keyed.groupBy("date_key").agg(F.min_by(F.struct(*values), F.col("_time")).alias("_row"))
    return rows.select("date_key", "_row.*")


def sale_instants(dates: DataFrame) -> DataFrame:
    """One zone-less instant per clean date row; invalid parts fail the job."""
    keys = [c for c in ("date_uuid", "date_key") if c in dates.columns]
    return dates.select(*keys, "year",
                        sale_instant(F.col("year"), F.col("month"), F.col("day"),
                                     F.col("timestamp")).alias("sale_instant"))


def instant_dim(instants: DataFrame) -> DataFrame:
    """Sale instants keyed by lower-cased date_uuid as ``date_key`` (smallest instant wins)."""
    keyed = with_date_key(instants).where(F.col("date_key").isNotNull())
    return keyed.groupBy("date_key").agg(F.min("sale_instant").alias("sale_instant"))


def lines_with_instants(orders: DataFrame, instants: DataFrame) -> DataFrame:
    """Every clean sale line joined to every sale instant of its date key, repeats kept."""
    right = with_date_key(instants).select("date_key", "year", "sale_instant")
    return with_date_key(orders).join(right, "date_key")


def sales_star_lines(orders: DataFrame, stores: DataFrame, products: DataFrame,
                     instants: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One denormalised row per matched sale line with instant, store, product, price and revenue.

    ``extra`` names further sale-line columns to carry along (such as card_number).
    """
    s = store_dim(stores).select("store_code", "store_type", "country_code")
    p = product_dim(products).select("product_code", "category", "weight_class", "product_price")
    joined = (with_date_key(orders)
              .join(instant_dim(instants), "date_key")
              .join(s, "store_code")
              .join(p, "product_code"))
    return joined.select(
        "index", "sale_instant",
        F.lower(F.col("user_uuid")).alias("user_uuid"),
        "store_code", "store_type", "country_code",
        "product_code", "category", "weight_class",
        "product_quantity", "product_price",
        revenue(F.col("product_quantity"), F.col("product_price")).alias("revenue"),
        *extra,
    )


def units_by_keys(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Sale lines reduced to one row per key combination: lines counted, units summed."""
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("product_quantity").alias("units"))


def revenue_by(orders_reduced: DataFrame, products: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact revenue per group from lines already reduced by product_code and the group columns."""
    p = product_dim(products).select("product_code", "product_price")
    priced = orders_reduced.join(p, "product_code")
    return priced.groupBy(*group_cols).agg(
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("product_price")).alias("revenue"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"))


def lines_with_dates(orders: DataFrame, dates: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """Sale lines inner-joined to the named values of their clean date row (one per date key)."""
    return with_date_key(orders).join(date_dim(dates, values), "date_key")
