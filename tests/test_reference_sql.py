"""Each query with reference SQL against DuckDB running that SQL over the same tables.

Both the sf0.01 tables and the small odd tables (nulls, repeated rows, repeated keys) are used.
"""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from shopfloor import jobs
from shopfloor.plans import reference_sql as ref
from shopfloor.sources.tables import RAW_TABLES, table_path

CASES = {
    "stores_by_country": (jobs.stores_by_country, ref.STORES_BY_COUNTRY_SQL),
    "top_localities": (jobs.top_localities, ref.TOP_LOCALITIES_SQL),
    "staff_by_country": (jobs.staff_by_country, ref.STAFF_BY_COUNTRY_SQL),
    "top_sales_months": (jobs.top_sales_months, ref.TOP_SALES_MONTHS_SQL),
    "web_vs_offline": (jobs.web_vs_offline, ref.WEB_VS_OFFLINE_SQL),
    "store_type_share": (jobs.store_type_share, ref.STORE_TYPE_SHARE_SQL),
    "best_month_per_year": (jobs.best_month_per_year, ref.BEST_MONTH_PER_YEAR_SQL),
    "country_store_sales": (jobs.country_store_sales, ref.COUNTRY_STORE_SALES_SQL),
    "time_between_sales": (jobs.time_between_sales, ref.TIME_BETWEEN_SALES_SQL),
    "mean_gap_by_year": (jobs.mean_gap_by_year, ref.MEAN_GAP_BY_YEAR_SQL),
    "sales_by_time_period": (jobs.sales_by_time_period, ref.SALES_BY_TIME_PERIOD_SQL),
    "weight_to_kg": (jobs.weight_to_kg, ref.WEIGHTS_IN_KG_SQL),
    "normalize_phone": (jobs.normalize_phone_job, ref.NORMALIZED_PHONES_SQL),
    "parse_time": (jobs.parse_time_job, ref.PARSED_TIMES_SQL),
    "parse_mixed_date": (jobs.parse_mixed_date_job, ref.MIXED_DATES_SQL),
    "availability_flag": (jobs.availability_flag_job, ref.AVAILABILITY_FLAGS_SQL),
    "renumber_rows": (jobs.renumber_rows, ref.RENUMBERED_USERS_SQL),
    "duplicate_order_lines": (jobs.duplicate_order_lines, ref.DUPLICATE_ORDER_LINES_SQL),
    "clean_orders": (jobs.clean_orders, ref.CLEAN_ORDERS_SQL),
    "clean_date_times": (jobs.clean_date_times, ref.CLEAN_DATE_TIMES_SQL),
    "parse_store_responses": (jobs.parse_store_responses, ref.RAW_STORE_RECORDS_SQL),
    "lenient_store_numbers": (jobs.lenient_store_numbers, ref.LENIENT_STORE_NUMBERS_SQL),
    "clean_stores": (jobs.clean_stores, ref.CLEAN_STORES_SQL),
    "clean_products": (jobs.clean_products, ref.CLEAN_PRODUCTS_SQL),
    "enrich_products": (jobs.enrich_products, ref.ENRICHED_PRODUCTS_SQL),
    "sales_channel": (jobs.sales_channel_job, ref.STORE_CHANNELS_SQL),
    "store_versions": (jobs.store_versions, ref.STORE_VERSIONS_SQL),
    "sales_star_lines": (jobs.sales_star_lines, ref.SALES_STAR_LINES_SQL),
    "daily_sales": (jobs.daily_sales, ref.DAILY_SALES_SQL),
    "revenue_by_weight_class": (jobs.revenue_by_weight_class, ref.REVENUE_BY_WEIGHT_CLASS_SQL),
    "revenue_by_country_month": (jobs.revenue_by_country_month, ref.REVENUE_BY_COUNTRY_MONTH_SQL),
    "revenue_by_category": (jobs.revenue_by_category, ref.REVENUE_BY_CATEGORY_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, ref.TOP_PRODUCTS_BY_REVENUE_SQL),
    "customer_revenue": (jobs.customer_revenue, ref.CUSTOMER_REVENUE_SQL),
    "store_revenue_rank": (jobs.store_revenue_rank, ref.STORE_REVENUE_RANK_SQL),
    "monthly_revenue_running_total": (jobs.monthly_revenue_running_total, ref.MONTHLY_REVENUE_RUNNING_TOTAL_SQL),
    "yearly_revenue_growth": (jobs.yearly_revenue_growth, ref.YEARLY_REVENUE_GROWTH_SQL),
    "web_share_by_year": (jobs.web_share_by_year, ref.WEB_SHARE_BY_YEAR_SQL),
    "repeat_buyers_by_year": (jobs.repeat_buyers_by_year, ref.REPEAT_BUYERS_BY_YEAR_SQL),
    "locality_revenue": (jobs.locality_revenue, ref.LOCALITY_REVENUE_SQL),
    "revenue_per_staff": (jobs.revenue_per_staff, ref.REVENUE_PER_STAFF_SQL),
    "store_opening_decade_revenue": (jobs.store_opening_decade_revenue, ref.STORE_OPENING_DECADE_REVENUE_SQL),
    "removed_product_sales": (jobs.removed_product_sales, ref.REMOVED_PRODUCT_SALES_SQL),
    "hourly_sales_profile": (jobs.hourly_sales_profile, ref.HOURLY_SALES_PROFILE_SQL),
    "sale_instants": (jobs.sale_instants, ref.SALE_INSTANTS_SQL),
    "canonical_uuids": (jobs.canonical_uuids, ref.CANONICAL_UUIDS_SQL),
    "clean_users": (jobs.clean_users, ref.CLEAN_USERS_SQL),
    "users_by_country": (jobs.users_by_country, ref.USERS_BY_COUNTRY_SQL),
    "join_year_cohorts": (jobs.join_year_cohorts, ref.JOIN_YEAR_COHORTS_SQL),
    "weight_class": (jobs.weight_class_job, ref.WEIGHT_CLASSES_SQL),
    "previous_sale_gap": (jobs.previous_sale_gap, ref.PREVIOUS_SALE_GAP_SQL),
}


def normal(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return ("f", None) if math.isnan(value) else ("f", float(f"{value:.9g}"))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    return (type(value).__name__, value)


def normal_rows(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def duck_rows(source_dir, sql):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    job, sql = CASES[name]
    source = f"{data_dir}/{folder}"
    df = job(spark, source)
    expected, columns = duck_rows(source, sql)
    assert df.columns == columns
    assert normal_rows(df.collect()) == normal_rows(expected)
