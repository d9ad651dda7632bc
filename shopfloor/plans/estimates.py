"""Approximate sales statistics and customer linkage.

These answer questions whose exact form would need a full count or a full
distinct set per group; the sketches keep a bounded state per group instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.uuids import uuid_key
from shopfloor.operators.components import connected_components
from shopfloor.operators.sketches import approx_distinct, approx_percentiles, heavy_hitters

# Quantity percentiles reported per store.
QUANTITY_PERCENTILES = ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))


def approx_distinct_buyers_per_store(orders: DataFrame) -> DataFrame:
    lines = orders.where(F.col("store_code").isNotNull())
    return approx_distinct(lines, ["store_code"], uuid_key(F.col("user_uuid")), "buyers_estimate")


def approx_distinct_buyers_per_month(lines_with_instants: DataFrame) -> DataFrame:
    return approx_distinct(lines_with_instants,
                           [F.year("sale_instant").alias("year"), F.month("sale_instant").alias("month")],
                           uuid_key(F.col("user_uuid")), "buyers_estimate")


def approx_quantity_percentiles(orders: DataFrame) -> DataFrame:
    lines = orders.where(F.col("store_code").isNotNull() & F.col("product_quantity").isNotNull())
    result = approx_percentiles(lines, ["store_code"], "product_quantity",
                                [p for p, _ in QUANTITY_PERCENTILES], [n for _, n in QUANTITY_PERCENTILES])
    return result.select("store_code", F.col("n").alias("lines"),
                         *[F.col(n).cast("long").alias(n) for _, n in QUANTITY_PERCENTILES])


def approx_top_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sale lines, found with Spark's frequent-items sketch.

    Lines with a null product code count towards the total but are never reported.
    """
    return heavy_hitters(orders.select("product_code"), "product_code", share)


def linked_customers_by_card(orders: DataFrame) -> DataFrame:
    """Customers clustered by shared cards; cluster is the smallest user_uuid of the cluster.

    Each card links its customers as a star around the card's smallest
    customer, so a card used by m customers adds m - 1 edges (never all pairs).
    """
    lines = orders.where(F.col("user_uuid").isNotNull()).select(
        uuid_key(F.col("user_uuid")).alias("user_uuid"), "card_number")
    pairs = lines.where(F.col("card_number").isNotNull()).distinct()
    first_user = pairs.groupBy("card_number").agg(F.min("user_uuid").alias("first_user"))
    edges = pairs.join(first_user, "card_number").select("user_uuid", "first_user")
    components = connected_components(lines, "user_uuid", edges, "user_uuid", "first_user")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "user_uuid", F.col("component").alias("cluster"), "cluster_size")
