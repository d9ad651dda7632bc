"""Sketch error bounds and connected components against exact brute force."""

import math
import random
from collections import Counter

from shopfloor.operators.components import connected_components
from shopfloor.operators.sketches import approx_distinct, approx_percentiles, heavy_hitters
from pyspark.sql import functions as F


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    rng = random.Random(1)
    keys = ["hot"] * 4000 + ["warm"] * 150 + ["edge"] * 95 + [None] * 100
    keys += [f"k{rng.randrange(3000)}" for _ in range(5655)]
    df = spark.createDataFrame([(k,) for k in keys], "product_code string").repartition(6)
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    got = {r["product_code"]: r["lines_estimate"] for r in heavy_hitters(df, "product_code", 0.01).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if key in got:
            assert count >= 0.009 * n
            assert abs(got[key] - count) <= 0.001 * n
    assert None not in got


def test_approx_distinct_within_bounds(spark):
    rows = [(g, f"u{i % (g * 37 + 3)}") for g in range(1, 6) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, u string")
    got = {r["g"]: r["est"] for r in approx_distinct(df, ["g"], F.col("u"), "est").collect()}
    for g in range(1, 6):
        exact = min(g * 37 + 3, 2000)
        assert abs(got[g] - exact) <= max(0.05 * exact, 2)


def test_approx_percentiles_rank_bounds(spark):
    values = [random.Random(2).randint(1, 13) for _ in range(3000)]
    df = spark.createDataFrame([("s", v) for v in values], "s string, q long")
    row = approx_percentiles(df, ["s"], "q", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    ordered = sorted(values)
    n = len(values)
    for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(p * n)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row[name]]
        assert any(abs(r - target) <= tol for r in ranks)


def _union_find(nodes, edges):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    nodes = [f"n{i:04d}" for i in range(600)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(350)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(100, 160)]
    edges += chain + [(nodes[0], nodes[0])]
    node_df = spark.createDataFrame([(x,) for x in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(node_df, "node", edge_df, "a", "b").collect()}
    assert got == _union_find(nodes, edges)
