"""Streaming sales totals and store snapshots.

* Running sale lines and units per store while sale lines arrive.
* Daily revenue kept up to date, including late lines of old days: there is
  no watermark, so every day stays open and a late line updates its day.
  State holds one row per calendar day, which stays small at any volume.
* The latest successful API record per store, merged by store id.

Each query joins the stream to fixed (static) dimension tables and keeps its
aggregation state in the checkpoint; results go to a ``SnapshotTable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.cleaning import clean_orders
from shopfloor.plans.star import product_dim, revenue, store_dim, with_date_key
from shopfloor.sources.store_api import STORE_FIELDS, decode_store_body, successful_responses
from shopfloor.streaming.tables import SnapshotTable, run_until_caught_up

STORE_SALES_SCHEMA = "store_code string, lines bigint, units bigint"
DAILY_REVENUE_SCHEMA = "sale_date date, lines bigint, units bigint, revenue double"


def store_sales_totals(order_stream: DataFrame, stores: DataFrame) -> DataFrame:
    """Streaming sale-line and unit totals per store code (lines matched to clean stores)."""
    codes = store_dim(stores).select("store_code")
    lines = clean_orders(order_stream).join(codes, "store_code")
    return lines.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"))


def daily_revenue_totals(order_stream: DataFrame, products: DataFrame, instants: DataFrame) -> DataFrame:
    """Streaming lines, units and exact revenue per calendar day of the sale instant.

    The instant table is as large as the sale lines, so each micro-batch
    joins it by a shuffle on the date key, to every instant of its key; the product catalogue is small and
    broadcast by Spark when its size allows.
    """
    p = product_dim(products).select("product_code", "product_price")
    d = with_date_key(instants).select("date_key", "sale_instant")
    lines = with_date_key(clean_orders(order_stream)).join(d, "date_key").join(p, "product_code")
    daily = lines.groupBy(F.to_date("sale_instant").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"),
        F.sum(revenue(F.col("product_quantity"), F.col("product_price"))).alias("revenue"))
    return daily


def store_snapshot_state(response_stream: DataFrame) -> DataFrame:
    """Streaming latest successful body per store id (a later fetched_at replaces an earlier one)."""
    return successful_responses(response_stream).groupBy("store_id").agg(
        F.max_by("body", "fetched_at").alias("body"))


def _run(totals: DataFrame, table: SnapshotTable, checkpoint: str, name: str) -> None:
    query = (totals.writeStream.queryName(name)
             .outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(table.write_batch)
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)


def run_store_sales(order_stream: DataFrame, stores: DataFrame, table_dir: str, checkpoint: str) -> None:
    _run(store_sales_totals(order_stream, stores), SnapshotTable(table_dir), checkpoint, "store_sales")


def run_daily_revenue(order_stream: DataFrame, products: DataFrame, instants: DataFrame,
                      table_dir: str, checkpoint: str) -> None:
    totals = daily_revenue_totals(order_stream, products, instants)
    _run(totals, SnapshotTable(table_dir), checkpoint, "daily_revenue")


def run_store_snapshots(response_stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    _run(store_snapshot_state(response_stream), SnapshotTable(table_dir), checkpoint, "store_snapshots")


def read_store_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    return SnapshotTable(table_dir).read(spark, STORE_SALES_SCHEMA).select(
        "store_code", F.col("lines").cast("long").alias("lines"), F.col("units").cast("long").alias("units"))


def read_daily_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    return SnapshotTable(table_dir).read(spark, DAILY_REVENUE_SCHEMA).select(
        "sale_date", F.col("lines").cast("long").alias("lines"), F.col("units").cast("long").alias("units"),
        F.col("revenue").cast("double").alias("revenue"))


def read_store_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged store table, decoded into raw store columns."""
    state = SnapshotTable(table_dir).read(spark, "store_id bigint, body string")
    return state.select("store_id", decode_store_body(F.col("body"))).select(
        "store_id", *STORE_FIELDS)
