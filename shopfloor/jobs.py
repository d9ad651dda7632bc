"""Runnable jobs: each takes a Spark session and the folder of landed raw tables.

Every job reads the raw tables it needs from ``source_dir`` and returns a
DataFrame; nothing is collected. Jobs whose purpose is to write (cleaned
tables, the warehouse, streaming totals) write under a fresh folder in the
shared work folder (``spark.checkpoint.dir``) and return the rows read back
from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import session as sess
from shopfloor.functions.dates import parse_mixed_date, time_parts, parse_time
from shopfloor.functions.labels import availability_flag, sales_channel
from shopfloor.functions.phone import normalize_phone, repair_country_code
from shopfloor.functions.uuids import canonical_uuid, is_uuid
from shopfloor.operators.sequence import dense_renumber
from shopfloor.plans import analytics, baskets, card_alerts, cleaning, cube, customers, estimates, forecast, neighbours
from shopfloor.plans import profiling, quarantine, reports, star, timing, warehouse
from shopfloor.streaming import orders_load, sales
from shopfloor.streaming import tables as stream_tables
from shopfloor.sources.card_pages import assemble_card_table as assemble_cards
from shopfloor.sources.store_api import parse_store_responses as parse_responses
from shopfloor.sources.store_api import store_history as history_of_stores
from shopfloor.sources.store_api import store_versions as versions_of_stores
from shopfloor.sources.tables import read_table, table_path
from shopfloor.sources import sinks


# --- raw and clean tables ----------------------------------------------------

def _users(spark, source_dir):
    return read_table(spark, source_dir, "legacy_users")


def _orders(spark, source_dir):
    return cleaning.clean_orders(read_table(spark, source_dir, "orders_table"))


def _cards(spark, source_dir):
    return assemble_cards(read_table(spark, source_dir, "card_pages"))


def _raw_stores(spark, source_dir):
    return parse_responses(read_table(spark, source_dir, "store_responses"))


def _stores(spark, source_dir):
    return cleaning.clean_stores(_raw_stores(spark, source_dir))


def _report_stores(spark, source_dir):
    return cleaning.report_stores(_raw_stores(spark, source_dir))


def _products(spark, source_dir):
    return cleaning.clean_products(read_table(spark, source_dir, "product_records"))


def _enriched(spark, source_dir):
    return cleaning.enrich_products(_products(spark, source_dir))


def _dates(spark, source_dir):
    return cleaning.clean_date_times(read_table(spark, source_dir, "date_details"))


def _instants(spark, source_dir):
    return star.sale_instants(_dates(spark, source_dir))


def _star_lines(spark, source_dir):
    return star.sales_star_lines(_orders(spark, source_dir), _report_stores(spark, source_dir),
                                 _enriched(spark, source_dir), _instants(spark, source_dir))


def _gap_lines(spark, source_dir):
    return star.lines_with_instants(_orders(spark, source_dir), _instants(spark, source_dir))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's table once to a fresh shared folder and read it back."""
    path = sess.fresh_dir(spark, name)
    return sinks.write_table_once(df, path)


# --- column rules on raw rows ------------------------------------------------

def normalize_phone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    users = _users(spark, source_dir)
    country = repair_country_code(F.col("country_code"))
    return users.select("index", country.alias("country"), "phone_number",
                        normalize_phone(F.col("phone_number"), country).alias("phone"))


def weight_to_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.product_weights(read_table(spark, source_dir, "product_records"))


def parse_mixed_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _users(spark, source_dir).select(
        "index", parse_mixed_date(F.col("date_of_birth")).alias("date_of_birth"),
        parse_mixed_date(F.col("join_date")).alias("join_date"))


def parse_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.card_expiry(_cards(spark, source_dir))


def parse_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    dates = read_table(spark, source_dir, "date_details")
    hour, minute, second = time_parts(F.col("timestamp"))
    return dates.select("date_uuid", "timestamp", parse_time(F.col("timestamp")).alias("time_of_day"),
                        hour.alias("hour"), minute.alias("minute"), second.alias("second"))


def card_first_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.card_first_digits(_cards(spark, source_dir))


def lenient_store_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.lenient_store_numbers(_raw_stores(spark, source_dir))


def weight_class_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enriched(spark, source_dir).select("index", "weight", "weight_class")


def availability_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    products = read_table(spark, source_dir, "product_records")
    return products.select("index", "removed", availability_flag(F.col("removed")).alias("still_available"))


def renumber_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    users = _users(spark, source_dir)
    served = users.where(repair_country_code(F.col("country_code")).isin(*cleaning.SERVED_COUNTRIES))
    return dense_renumber(served.select("index"), "index", "new_index")


def sales_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stores(spark, source_dir).select(
        "index", "store_code", "store_type", sales_channel(F.col("store_type")).alias("channel"))


def sale_instants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _instants(spark, source_dir)


def canonical_uuids(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_table(spark, source_dir, "orders_table")
    return orders.select(
        "index", "user_uuid",
        canonical_uuid(F.col("user_uuid")).alias("user_uuid_canonical"),
        is_uuid(F.col("user_uuid")).alias("user_uuid_valid"),
        canonical_uuid(F.col("date_uuid")).alias("date_uuid_canonical"),
        is_uuid(F.col("date_uuid")).alias("date_uuid_valid"))


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.duplicate_rows(read_table(spark, source_dir, "orders_table"), "index")


# --- sources to raw tables ---------------------------------------------------

def assemble_card_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _cards(spark, source_dir), "raw_cards")


def parse_store_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _raw_stores(spark, source_dir), "raw_stores")


def store_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions_of_stores(read_table(spark, source_dir, "store_responses"))


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each store's record, as a written history table."""
    return _written(spark, history_of_stores(read_table(spark, source_dir, "store_responses")), "store_history")


def rejected_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source rows that cleaning drops and the values that made it drop them, as a written table."""
    rejected = quarantine.rejected_source_rows(
        _users(spark, source_dir), _cards(spark, source_dir), _raw_stores(spark, source_dir),
        read_table(spark, source_dir, "product_records"), read_table(spark, source_dir, "date_details"))
    return _written(spark, rejected, "rejected_source_rows")


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """A profile of every text column of the six raw sources."""
    sources = {name: read_table(spark, source_dir, name)
               for name in ("legacy_users", "product_records", "date_details", "orders_table")}
    return profiling.profile_sources(
        {**sources, "card_pages": _cards(spark, source_dir), "store_responses": _raw_stores(spark, source_dir)})


# --- cleaning pipelines --------------------------------------------------------

def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, cleaning.clean_users(_users(spark, source_dir)), "clean_users")


def clean_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, cleaning.clean_cards(_cards(spark, source_dir)), "clean_cards")


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _stores(spark, source_dir), "clean_stores")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _products(spark, source_dir), "clean_products")


def enrich_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _enriched(spark, source_dir), "typed_products")


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _orders(spark, source_dir), "clean_orders")


def clean_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _dates(spark, source_dir), "clean_date_times")


# --- reports -------------------------------------------------------------------

def stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stores_by_country(_report_stores(spark, source_dir))


def top_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_localities(_report_stores(spark, source_dir))


def top_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_sales_months(_orders(spark, source_dir), _enriched(spark, source_dir),
                                    _dates(spark, source_dir))


def web_vs_offline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.web_vs_offline(_orders(spark, source_dir), _report_stores(spark, source_dir))


def store_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_type_share(_orders(spark, source_dir), _report_stores(spark, source_dir),
                                    _enriched(spark, source_dir))


def best_month_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_month_per_year(_orders(spark, source_dir), _enriched(spark, source_dir),
                                       _dates(spark, source_dir))


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.staff_by_country(_report_stores(spark, source_dir))


def country_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_store_sales(_orders(spark, source_dir), _report_stores(spark, source_dir),
                                       _enriched(spark, source_dir))


def time_between_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return timing.time_between_sales(_gap_lines(spark, source_dir))


def mean_gap_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return timing.mean_gap_by_year(_gap_lines(spark, source_dir))


def previous_sale_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return timing.previous_sale_gap(_gap_lines(spark, source_dir))


def sales_star_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, _star_lines(spark, source_dir), "sales_star_lines")


# --- star schema integrity and the warehouse build ----------------------------

def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from shopfloor.sources.tables import RAW_TABLES
    return {name: read_table(spark, source_dir, name) for name in RAW_TABLES}


def _untyped(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return warehouse.untyped_tables(_raw(spark, source_dir), renumber=False)


def type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.type_violations(_untyped(spark, source_dir))


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.null_violations(_untyped(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.primary_key_violations(_untyped(spark, source_dir))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.foreign_key_violations(_untyped(spark, source_dir))


def unmatched_sales_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.unmatched_sales_impact(_untyped(spark, source_dir))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.build_warehouse(spark, _raw(spark, source_dir), sess.fresh_dir(spark, "warehouse"),
                                     fact_buckets=None)


def warehouse_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and run the nine business reports on its written tables, as one table."""
    build_warehouse(spark, source_dir)
    return warehouse.reports_in_one_table(warehouse.business_reports(spark))


def write_table_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean customers as a new table, then show that a second write is refused."""
    target = sess.fresh_dir(spark, "dim_users")
    users = cleaning.clean_users(_users(spark, source_dir))
    sinks.write_table_once(users, target)
    try:
        sinks.write_table_once(users, target)
    except sinks.TableExistsError:
        pass
    else:
        raise RuntimeError(f"second write to {target} was not refused")
    return spark.read.parquet(target)


# --- analytics -------------------------------------------------------------------

def users_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.users_by_country(cleaning.complete_users(_users(spark, source_dir)))


def card_provider_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_provider_counts(cleaning.clean_cards(_cards(spark, source_dir)))


def yearly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.yearly_revenue_growth(_star_lines(spark, source_dir))


def join_year_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.join_year_cohorts(_star_lines(spark, source_dir),
                                       cleaning.complete_users(_users(spark, source_dir)))


def repeat_buyers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_buyers_by_year(_star_lines(spark, source_dir))


def locality_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.locality_revenue(_star_lines(spark, source_dir), _report_stores(spark, source_dir))


def removed_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.removed_product_sales(_star_lines(spark, source_dir), _enriched(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_sales(_star_lines(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hourly_sales_profile(_gap_lines(spark, source_dir))


def web_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.web_share_by_year(_star_lines(spark, source_dir))


def store_opening_decade_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_opening_decade_revenue(_star_lines(spark, source_dir), _report_stores(spark, source_dir))


def revenue_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_country_month(_star_lines(spark, source_dir))


def revenue_by_weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_weight_class(_star_lines(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_category(_star_lines(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_by_revenue(_star_lines(spark, source_dir))


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_revenue(_star_lines(spark, source_dir))


def _card_lines(spark, source_dir):
    return star.sales_star_lines(_orders(spark, source_dir), _report_stores(spark, source_dir),
                                 _enriched(spark, source_dir), _instants(spark, source_dir), extra=("card_number",))


def card_provider_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_provider_sales(_card_lines(spark, source_dir), cleaning.clean_cards(_cards(spark, source_dir)))


def sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_time_period(_orders(spark, source_dir), _enriched(spark, source_dir),
                                          _dates(spark, source_dir))


def store_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_revenue_rank(_star_lines(spark, source_dir))


def revenue_per_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_per_staff(_star_lines(spark, source_dir), _report_stores(spark, source_dir))


def monthly_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_revenue_running_total(_star_lines(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals and buyers for all combinations of country, store type, category and year, as a written table."""
    base = _written(spark, cube.cube_base(_star_lines(spark, source_dir)), "sales_cube_base")
    return _written(spark, cube.sales_cube(base), "sales_cube")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer's scores for recency, frequency and revenue."""
    totals = customers.customer_totals(_star_lines(spark, source_dir))
    return customers.score_customers(_written(spark, totals, "customer_totals"))


def card_travel_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop sales whose card was used in another country at most two hours before."""
    return card_alerts.card_travel_alerts(_card_lines(spark, source_dir))


def store_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's revenue in the last 12 full months, with the forecast made before them."""
    monthly = forecast.monthly_revenue(_star_lines(spark, source_dir))
    return forecast.store_revenue_forecast(_written(spark, monthly, "store_months"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the five others that its buyers typically buy as well."""
    bought = _written(spark, baskets.bought_products(_star_lines(spark, source_dir)), "bought_products")
    return baskets.products_bought_together(bought, _written(spark, baskets.product_buyers(bought), "product_buyers"))


def neighbouring_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each shop, its nearest sister shop and the sales of those at most 250 km away."""
    shops = neighbours.shop_revenue(_star_lines(spark, source_dir), _report_stores(spark, source_dir))
    return neighbours.neighbouring_stores(_written(spark, shops, "shop_revenue"))


# --- estimates and customer linkage ---------------------------------------------

def approx_distinct_buyers_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_buyers_per_store(_orders(spark, source_dir))


def approx_distinct_buyers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_buyers_per_month(_gap_lines(spark, source_dir))


def approx_quantity_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_quantity_percentiles(_orders(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_products(_orders(spark, source_dir))


def linked_customers_by_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.linked_customers_by_card(_orders(spark, source_dir))


# --- streaming -------------------------------------------------------------------

def _stream_of(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return stream_tables.file_stream(spark, table_path(source_dir, table))


def stream_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the store totals stream over the landed sale lines and return the totals table."""
    run = sess.fresh_dir(spark, "stream_store_sales")
    sales.run_store_sales(_stream_of(spark, source_dir, "orders_table"), _report_stores(spark, source_dir),
                          f"{run}/table", f"{run}/checkpoint")
    return sales.read_store_sales(spark, f"{run}/table")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily revenue stream over the landed sale lines and return the daily table."""
    run = sess.fresh_dir(spark, "stream_daily_revenue")
    sales.run_daily_revenue(_stream_of(spark, source_dir, "orders_table"), _enriched(spark, source_dir),
                            _instants(spark, source_dir), f"{run}/table", f"{run}/checkpoint")
    return sales.read_daily_revenue(spark, f"{run}/table")


def stream_store_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed store API responses as a stream and return the store table."""
    run = sess.fresh_dir(spark, "stream_store_snapshots")
    sales.run_store_snapshots(_stream_of(spark, source_dir, "store_responses"),
                              f"{run}/table", f"{run}/checkpoint")
    return sales.read_store_snapshots(spark, f"{run}/table")


def incremental_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed sale-line files into a fact table, restartably, and return the fact table."""
    run = sess.fresh_dir(spark, "orders_load")
    return orders_load.load_orders(spark, table_path(source_dir, "orders_table"), "*.parquet",
                                   f"{run}/fact", f"{run}/checkpoint")
