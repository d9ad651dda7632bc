"""The nine reports on a hand-built five-sale star with known answers."""

import pytest

from shopfloor.plans import reports
from shopfloor.plans.star import sale_instants, lines_with_instants
from shopfloor.plans.timing import time_between_sales

# Made-up stores, products and sales, small enough to work out every report by hand.
STORES = [
    (0, "WEB", "Web Portal", "GB", None, 10),
    (1, "DE1", "Local", "DE", "Bonn", 5),
    (2, "DE2", "Outlet", "DE", "Bonn", None),
    (3, "US1", "Local", "US", "Reno", 7),
]
PRODUCTS = [(0, "A", "10.00"), (1, "B", "2.50")]
SALES = [  # (date_uuid, year, month, day, time, store, product, quantity)
    ("d1", "2020", "12", "31", "22:00:00", "WEB", "A", 1),
    ("d2", "2020", "12", "31", "23:00:01", "DE1", "B", 2),
    ("d3", "2020", "12", "31", "23:00:01", "DE2", "A", 3),
    ("d4", "2021", "1", "1", "01:00:01", "US1", "B", 6),
    ("d5", "2021", "2", "1", "01:00:01", "DE1", "A", 4),
]


@pytest.fixture(scope="module")
def star(spark):
    stores = spark.createDataFrame(
        STORES, "index long, store_code string, store_type string, country_code string, "
                "locality string, staff_numbers smallint")
    products = spark.createDataFrame(PRODUCTS, "index long, product_code string, product_price string") \
        .selectExpr("index", "product_code", "cast(product_price as decimal(12,2)) as product_price")
    orders = spark.createDataFrame(
        [(i, s[0].upper(), s[5], s[6], s[7]) for i, s in enumerate(SALES)],
        "index long, date_uuid string, store_code string, product_code string, product_quantity long")
    dates = spark.createDataFrame(
        [(s[0], s[4], s[2], s[1], s[3], "Evening") for s in SALES],
        "date_uuid string, timestamp string, month string, year string, day string, time_period string")
    return stores, products, orders, dates


def collected(df):
    return [tuple(r) for r in df.collect()]


def test_stores_by_country(star):
    stores, *_ = star
    assert sorted(collected(reports.stores_by_country(stores))) == [("DE", 2), ("GB", 1), ("US", 1)]


def test_top_localities(star):
    stores, *_ = star
    assert collected(reports.top_localities(stores)) == []
    assert collected(reports.top_localities(stores, min_stores=2)) == [("Bonn", 2)]


def test_top_sales_months(star):
    stores, products, orders, dates = star
    assert collected(reports.top_sales_months(orders, products, dates)) == [(45.0, 12.0), (40.0, 2.0), (15.0, 1.0)]


def test_web_vs_offline(star):
    stores, products, orders, dates = star
    assert collected(reports.web_vs_offline(orders, stores)) == [(1, 1, "Web"), (4, 15, "Offline")]


def test_store_type_share(star):
    stores, products, orders, dates = star
    assert collected(reports.store_type_share(orders, stores, products)) == [
        ("Local", 60.0, 60.0), ("Outlet", 30.0, 30.0), ("Web Portal", 10.0, 10.0)]


def test_best_month_per_year(star):
    stores, products, orders, dates = star
    assert collected(reports.best_month_per_year(orders, products, dates)) == [
        (45.0, 12.0, "2020"), (40.0, 2.0, "2021")]
    assert collected(reports.best_month_per_year(orders, products, dates, k=1)) == [(45.0, 12.0, "2020")]


def test_staff_by_country(star):
    stores, *_ = star
    assert collected(reports.staff_by_country(stores)) == [(10, "GB"), (7, "US"), (5, "DE")]


def test_country_store_sales(star):
    stores, products, orders, dates = star
    assert collected(reports.country_store_sales(orders, stores, products)) == [
        (30.0, "Outlet", "DE"), (45.0, "Local", "DE")]


def test_time_between_sales(star):
    stores, products, orders, dates = star
    lines = lines_with_instants(orders, sale_instants(dates))
    assert collected(time_between_sales(lines)) == [
        ("2021", "hours: 13  minutes: 0  seconds: 0  milliseconds: 0"),
        ("2020", "hours: 0  minutes: 30  seconds: 1  milliseconds: 500")]
