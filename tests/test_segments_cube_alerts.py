"""Customer scores, the sales cube, card alerts and forecasts against plain Python over made-up sales."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from shopfloor.operators import sequence
from shopfloor.plans.card_alerts import card_travel_alerts
from shopfloor.plans.cube import DIMENSIONS, cube_base, sales_cube
from shopfloor.plans.customers import customer_totals, score_customers
from shopfloor.plans.forecast import monthly_revenue, store_revenue_forecast

SCHEMA = ("index bigint, sale_instant timestamp_ntz, user_uuid string, store_code string, store_type string, "
          "country_code string, category string, product_quantity bigint, revenue decimal(22,2), card_number string")


@pytest.fixture(scope="module")
def sales():
    """Lines of few customers and cards, with nulls, repeats and a card that has a third of all lines."""
    draw = random.Random(8)
    rows = []
    for i in range(600):
        when = dt.datetime(2019, 12, 31, 12) + dt.timedelta(minutes=30 * draw.randrange(100))
        quantity = draw.choice([None, 1, 2, 3])
        rows.append((i, when, draw.choice([None, *"abcdefgh"]), draw.choice("ST"), draw.choice(["Web Portal", "Local", None]),
                     draw.choice(["DE", "GB", "US"]), draw.choice(["toys", "food"]), quantity,
                     None if quantity is None else Decimal(quantity) / 4, draw.choice(["1", "1", "2", "3", "4", None])))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def lines(spark, sales):
    return spark.createDataFrame(sales, SCHEMA).repartition(5)


@pytest.mark.parametrize("bucket_rows", [1_000_000, 2])
def test_scores_count_strictly_smaller_values(spark, sales, lines, monkeypatch, bucket_rows):
    monkeypatch.setattr(sequence, "ROWS_PER_BUCKET", bucket_rows)
    own = defaultdict(list)
    for row in sales:
        if row[2]:
            own[row[2]].append(row)
    values = {u: (max(x[1] for x in r), len({x[1] for x in r}), sum(x[8] or 0 for x in r)) for u, r in own.items()}
    expected = {(u, v[0], v[1], float(v[2]), *[1 + 5 * sum(o[i] < v[i] for o in values.values()) // len(values) for i in range(3)])
                for u, v in values.items()}
    assert {tuple(x) for x in score_customers(customer_totals(lines)).collect()} == expected


def test_equal_customers_share_the_lowest_score_and_none_give_no_rows(spark, lines):
    same = spark.createDataFrame([(u, dt.datetime(2020, 1, 1), 1, Decimal(0)) for u in "abcdefg"],
                                 "user_uuid string, last_sale timestamp_ntz, purchases bigint, revenue decimal(22,2)")
    assert {tuple(x[4:]) for x in score_customers(same).collect()} == {(1, 1, 1)}
    assert score_customers(same.limit(0)).count() == 0


def test_cube_has_every_level_with_exact_buyers(sales, lines):
    groups = defaultdict(list)
    for row in sales:
        values = dict(zip(DIMENSIONS, (row[5], row[4], row[6], row[1].year), strict=True))
        for size in range(5):
            for kept in combinations(DIMENSIONS, size):
                groups[(",".join(kept) or "all", *[values[d] if d in kept else None for d in DIMENSIONS])].append(row)

    def total(values):
        known = [x for x in values if x is not None]
        return sum(known) if known else None

    expected = {}
    for key, rows in groups.items():
        revenue = total(x[8] for x in rows)
        expected[key] = (len(rows), total(x[7] for x in rows), None if revenue is None else float(revenue),
                         len({x[2] for x in rows} - {None}))
    found = sales_cube(cube_base(lines)).collect()
    assert {tuple(x[:5]): tuple(x[5:]) for x in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("hours", [0, 1, 5])
def test_alerts_equal_comparing_all_pairs(sales, lines, hours):
    shops = [x for x in sales if x[9] and x[4] != "Web Portal"]
    expected = []
    for row in shops:
        others = [x[1] for x in shops if x[9] == row[9] and x[5] != row[5]
                  and dt.timedelta(0) <= row[1] - x[1] <= dt.timedelta(hours=hours)]
        if others:
            expected.append((row[0], row[9], row[1], row[5], max(others)))
    assert sorted(tuple(x) for x in card_travel_alerts(lines, hours).collect()) == sorted(expected)


def test_forecast_ignores_later_lines_and_beats_last_year(spark):
    """Made-up monthly sales around a steady level: an average forecasts better than last year's month."""
    def rows(later):
        past = random.Random(4)
        return [(i, dt.datetime(2015 + i // 12, i % 12 + 1, 5), None, store, None, "GB", "toys", 1,
                 Decimal(100 + past.randrange(-60, 60)) + (later if i >= 59 else 0), None)
                for store in "AB" for i in range(72)]

    frame = spark.createDataFrame(rows(0), SCHEMA)
    found = {(x.store_code, x.month_start): x for x in store_revenue_forecast(monthly_revenue(frame)).collect()}
    changed = store_revenue_forecast(monthly_revenue(spark.createDataFrame(rows(500), SCHEMA))).collect()
    assert {(x.store_code, x.month_start): x.forecast for x in changed} == {k: x.forecast for k, x in found.items()}
    assert len(found) == 24 and min(m for _, m in found) == dt.date(2019, 12, 1)
    revenue = {(x[3], x[1].date().replace(day=1)): float(x[8]) for x in rows(0)}
    assert all(x.actual == revenue[key] for key, x in found.items())
    last_year = sum((x.actual - revenue[s, m.replace(year=m.year - 1)]) ** 2 for (s, m), x in found.items())
    assert sum((x.actual - x.forecast) ** 2 for x in found.values()) <= last_year
