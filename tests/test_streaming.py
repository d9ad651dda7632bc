"""Streaming jobs: restart without loss or doubling, and equality with the batch results."""

import os

from pyspark.sql import functions as F

from shopfloor.plans.cleaning import clean_orders, clean_stores
from shopfloor.sources.store_api import parse_store_responses
from shopfloor.sources.tables import read_table
from shopfloor.streaming import orders_load, sales
from shopfloor.streaming.tables import KEPT_SNAPSHOTS, SnapshotTable, file_stream


def _land(df, folder, parts, name):
    """Write a table as several files into a landing folder, one call per batch of files."""
    df.repartition(parts).write.mode("append").parquet(os.path.join(folder, name))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_incremental_load_resumes_without_loss_or_doubling(spark, scratch, data_dir):
    orders = read_table(spark, f"{data_dir}/sf0.001", "orders_table")
    landing = os.path.join(scratch, "landing")
    first, second = orders.randomSplit([0.5, 0.5], seed=3)
    _land(first, landing, 3, "orders")
    fact, checkpoint = os.path.join(scratch, "fact"), os.path.join(scratch, "checkpoint")
    folder = os.path.join(landing, "orders")
    loaded = orders_load.load_orders(spark, folder, "*.parquet", fact, checkpoint, max_files_per_trigger=1)
    assert loaded.count() == first.count()
    # A stop right after starting, then two restarts: nothing is lost or loaded twice.
    query = orders_load.start_orders_load(spark, folder, "*.parquet", fact, checkpoint, 1, available_now=False)
    query.stop()
    _land(second, landing, 2, "orders")
    orders_load.load_orders(spark, folder, "*.parquet", fact, checkpoint, max_files_per_trigger=1)
    final = orders_load.load_orders(spark, folder, "*.parquet", fact, checkpoint)
    assert _multiset(final) == _multiset(clean_orders(orders))


def test_stream_store_sales_equals_batch(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    orders = read_table(spark, source, "orders_table")
    landing = os.path.join(scratch, "landing")
    _land(orders, landing, 4, "orders")
    stores = clean_stores(parse_store_responses(read_table(spark, source, "store_responses")))
    stream = file_stream(spark, os.path.join(landing, "orders"), "*.parquet", max_files_per_trigger=1)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    sales.run_store_sales(stream, stores, table, checkpoint)
    got = sales.read_store_sales(spark, table)
    codes = stores.select("store_code").distinct()
    want = clean_orders(orders).join(codes, "store_code").groupBy("store_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"))
    assert _multiset(got) == _multiset(want)


def test_stream_store_snapshots_equal_latest_wins_merge(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.01"
    responses = read_table(spark, source, "store_responses")
    landing = os.path.join(scratch, "landing")
    _land(responses, landing, 3, "responses")
    stream = file_stream(spark, os.path.join(landing, "responses"), "*.parquet", max_files_per_trigger=1)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    sales.run_store_snapshots(stream, table, checkpoint)
    got = sales.read_store_snapshots(spark, table)
    assert _multiset(got) == _multiset(parse_store_responses(responses))


def test_stream_daily_revenue_counts_late_lines(spark, scratch, data_dir):
    from shopfloor.plans.cleaning import clean_date_times, clean_products, enrich_products
    from shopfloor.plans.star import with_date_key, product_dim, revenue, sale_instants

    source = f"{data_dir}/sf0.001"
    orders = read_table(spark, source, "orders_table")
    products = enrich_products(clean_products(read_table(spark, source, "product_records")))
    instants = sale_instants(clean_date_times(read_table(spark, source, "date_details")))
    landing = os.path.join(scratch, "landing")
    # Land the newest lines first and the oldest last, so old days receive late lines.
    _land(orders.where(F.col("index") >= 600), landing, 2, "orders")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    folder = os.path.join(landing, "orders")
    sales.run_daily_revenue(file_stream(spark, folder, "*.parquet", 1), products, instants, table, checkpoint)
    _land(orders.where(F.col("index") < 600), landing, 2, "orders")
    sales.run_daily_revenue(file_stream(spark, folder, "*.parquet", 1), products, instants, table, checkpoint)
    got = sales.read_daily_revenue(spark, table)
    lines = (with_date_key(clean_orders(orders)).join(with_date_key(instants).select("date_key", "sale_instant"), "date_key")
             .join(product_dim(products).select("product_code", "product_price"), "product_code"))
    want = lines.groupBy(F.to_date("sale_instant").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"),
        F.sum(revenue(F.col("product_quantity"), F.col("product_price"))).cast("double").alias("revenue"))
    assert _multiset(got) == _multiset(want)


def test_a_run_keeps_only_its_last_snapshots(spark, scratch):
    table = SnapshotTable(f"{scratch}/snapshots")
    earlier = SnapshotTable(table.path)
    earlier.write_batch(spark.range(1), 0)
    for batch in range(1, KEPT_SNAPSHOTS + 3):
        table.write_batch(spark.range(batch), batch)
    assert table.read(spark).count() == KEPT_SNAPSHOTS + 2
    # The snapshot of another run is not this run's to delete.
    assert len(os.listdir(table.path)) == KEPT_SNAPSHOTS + 1
