"""Common buyers and distances against plain Python over made-up sales and shops."""

import math
import random
from decimal import Decimal

import pytest

from shopfloor.plans import neighbours


# Made-up shops: at the date line, at and near a pole, at one place, on the far side, and without a usable place.
PLACES = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 90.0, 10.0), ("d", 89.5, -170.0), ("e", 51.5, -0.1), ("f", 51.5, -0.1),
          ("g", 51.5, -0.1), ("h", 52.5, 1.0), ("i", -51.5, 179.8), ("j", 48.9, 2.3)]
UNPLACED = [("k", 91.0, 0.0, "Local"), ("l", None, 0.0, "Local"), ("m", 51.5, -0.1, "Web Portal"), (None, 51.5, -0.1, "Local")]


@pytest.mark.parametrize("km", [0, 100, 250, 25_000])
def test_neighbours_equal_comparing_all_shops(spark, km):
    stores = [(i, *place) for i, place in enumerate([*((*p, None) for p in PLACES), *UNPLACED])]
    stores.append((99, "a", 51.5, -0.1, "Local"))  # a later record of a known code does not count
    table = spark.createDataFrame(stores, "index bigint, store_code string, latitude double, longitude double, store_type string")
    sold = [(code, Decimal(i) / 4) for i, code in enumerate("abcdefghiklm")] + [("a", None), ("e", Decimal("0.10"))]
    lines = spark.createDataFrame(sold, "store_code string, revenue decimal(22,2)")
    revenue = {code: sum((r for c, r in sold if c == code and r), Decimal(0)) for code, _, _ in PLACES}

    def apart(one, two):
        (_, a, b), (_, c, d) = one, two
        a, b, c, d = map(math.radians, (a, b, c, d))
        half = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
        return round(2 * 6371 * math.asin(math.sqrt(half)), 3)

    expected = {}
    for place in PLACES:
        others = sorted((apart(place, o), o[0]) for o in PLACES if o is not place)
        near = [code for distance, code in others if distance <= km]
        expected[place[0]] = (others[0][1], others[0][0], len(near), float(revenue[place[0]]), float(sum(revenue[c] for c in near)))
    found = neighbours.neighbouring_stores(neighbours.shop_revenue(lines, table).checkpoint(), km).collect()
    assert {x[0]: tuple(x[1:]) for x in found} == expected and len(found) == len(PLACES)


def test_a_single_shop_has_no_neighbour(spark):
    shop = spark.createDataFrame([("a", 1.0, 0.0, 0.0, Decimal(2))], "store_code string, x double, y double, z double, revenue decimal(22,2)")
    assert [tuple(x) for x in neighbours.neighbouring_stores(shop).collect()] == [("a", None, None, 0, 2.0, 0.0)]
