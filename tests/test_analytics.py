"""Sales breakdowns on five hand-built sale lines with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import analytics, cleaning

NEW_YEARS_EVE = dt.datetime(2020, 12, 31, 22), dt.datetime(2020, 12, 31, 23, 0, 1)
JANUARY, FEBRUARY = dt.datetime(2021, 1, 1, 1, 0, 1), dt.datetime(2021, 2, 1, 1, 0, 1)
# Made-up sale lines, customers, cards, stores and products.
LINES = [
    (NEW_YEARS_EVE[0], "u1", "WEB", "Web Portal", "GB", "A", "toys", 1, "10.00", "c1"),
    (NEW_YEARS_EVE[1], "u1", "DE1", "Local", "DE", "B", "food", 2, "5.00", "c2"),
    (NEW_YEARS_EVE[1], "u1", "DE2", "Outlet", "DE", "A", "toys", 3, "30.00", "unknown"),
    (JANUARY, "u2", "US1", "Local", "US", "B", "food", 6, "15.00", "c1"),
    (FEBRUARY, None, "DE1", "Local", "DE", "A", "toys", 4, "40.00", None),
]
STORES = [
    (0, "WEB", None, 10, None),
    (1, "DE1", "Bonn", 5, dt.date(1999, 5, 1)),
    (2, "DE2", "Bonn", 0, dt.date(1990, 1, 1)),
    (3, "US1", "Reno", None, dt.date(2003, 1, 1)),
    (4, "DE1", "Ulm", 1, None),
]
CARDS = [
    ("c1", "Visa", dt.date(2020, 1, 1)), ("c1", "Amex", dt.date(2020, 1, 2)),
    ("c2", "Visa", dt.date(2019, 6, 1)), ("c2", "Visa", dt.date(2020, 3, 1)),
]


@pytest.fixture(scope="module")
def star(spark):
    return spark.createDataFrame(
        LINES, "sale_instant timestamp_ntz, user_uuid string, store_code string, store_type string, "
               "country_code string, product_code string, category string, product_quantity long, "
               "revenue string, card_number string").withColumn("revenue", F.col("revenue").cast("decimal(22,2)"))


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame(
        STORES, "index long, store_code string, locality string, staff_numbers smallint, opening_date date")


@pytest.fixture(scope="module")
def cards(spark):
    return spark.createDataFrame(CARDS, "card_number string, card_provider string, date_payment_confirmed date")


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(x is not None, x) for x in row[:2]])


def test_revenue_over_time(star):
    assert found(analytics.yearly_revenue_growth(star)) == [
        (2020, 45.0, None, None), (2021, 55.0, 45.0, pytest.approx(22.2222222))]
    assert found(analytics.monthly_revenue_running_total(star)) == [
        (2020, 12, 45.0, 45.0), (2021, 1, 15.0, 15.0), (2021, 2, 40.0, 55.0)]
    assert found(analytics.daily_sales(star)) == [
        (NEW_YEARS_EVE[0].date(), 3, 6, 45.0), (JANUARY.date(), 1, 6, 15.0), (FEBRUARY.date(), 1, 4, 40.0)]
    assert found(analytics.hourly_sales_profile(star)) == [(1, 2, 10, 40.0), (22, 1, 1, 20.0), (23, 2, 5, 40.0)]
    assert found(analytics.web_share_by_year(star)) == [(2020, 1, 2, pytest.approx(22.2222222)), (2021, 0, 2, 0.0)]


def test_revenue_by_store(star, stores):
    assert found(analytics.store_revenue_rank(star)) == [
        ("DE", "DE1", 45.0, 1), ("DE", "DE2", 30.0, 2), ("GB", "WEB", 10.0, 1), ("US", "US1", 15.0, 1)]
    assert found(analytics.locality_revenue(star, stores)) == [(None, 1, 10.0), ("Bonn", 2, 75.0), ("Reno", 1, 15.0)]
    assert found(analytics.store_opening_decade_revenue(star, stores)) == [
        (None, 1, 10.0), (1990, 2, 75.0), (2000, 1, 15.0)]
    assert found(analytics.revenue_per_staff(star, stores)) == [
        ("DE1", 5, 45.0, 9.0), ("DE2", 0, 30.0, None), ("US1", None, 15.0, None), ("WEB", 10, 10.0, 1.0)]


def test_revenue_by_product(spark, star):
    products = spark.createDataFrame([(0, "A", True), (1, "B", False), (2, "A", False)],
                                     "index long, product_code string, still_available boolean")
    assert found(analytics.revenue_by_category(star)) == [("food", 8, 20.0, 20.0), ("toys", 8, 80.0, 80.0)]
    assert found(analytics.top_products_by_revenue(star)) == [(1, "A", 8, 80.0), (2, "B", 8, 20.0)]
    assert found(analytics.removed_product_sales(star, products)) == [("B", 2, 8, 20.0, JANUARY)]


def test_revenue_by_customer(spark, star):
    users = spark.createDataFrame([("U1", dt.date(2019, 5, 1)), ("u1", dt.date(2018, 1, 1)), ("u3", None)],
                                  "user_uuid string, join_date date")
    assert found(analytics.customer_revenue(star)) == [
        ("u1", 3, 6, 45.0, *NEW_YEARS_EVE), ("u2", 1, 6, 15.0, JANUARY, JANUARY)]
    assert found(analytics.repeat_buyers_by_year(star)) == [(2020, 1, 1), (2021, 1, 0)]
    assert found(analytics.join_year_cohorts(star, users)) == [(2018, 2020, 1, 45.0)]


def test_card_providers(star, cards):
    assert found(analytics.card_provider_sales(star, cards)) == [("Amex", 2, 7, 25.0), ("Visa", 1, 2, 5.0)]
    assert found(analytics.card_provider_counts(cards)) == [
        ("Amex", 1, 1, dt.date(2020, 1, 2), dt.date(2020, 1, 2)),
        ("Visa", 3, 2, dt.date(2019, 6, 1), dt.date(2020, 3, 1))]


def test_sale_lines_without_an_expected_leftover_column_are_refused(spark):
    columns = cleaning.ORDER_LEFTOVER_COLUMNS
    complete = spark.range(1).select("id", *[F.lit("x").alias(c) for c in columns])
    assert cleaning.clean_orders(complete).columns == ["id"]
    with pytest.raises(ValueError, match=columns[0]):
        cleaning.clean_orders(complete.drop(columns[0]))
