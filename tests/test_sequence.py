"""Globally ordered operators against their single-window brute-force forms."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.operators.sequence import dense_renumber, previous_distinct, repeat_rows
from shopfloor.plans.timing import mean_gap_by_year, previous_sale_gap, time_between_sales


def test_dense_renumber_matches_global_row_number(spark):
    rng = random.Random(7)
    keys = rng.sample(range(-5_000, 1_000_000), 3_000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(7)
    for buckets in (1, 3, 16):
        got = {r["k"]: r["n"] for r in dense_renumber(df, "k", "n", buckets=buckets).collect()}
        want = {k: i for i, k in enumerate(sorted(keys))}
        assert got == want


def test_dense_renumber_with_clumped_keys(spark):
    keys = list(range(100)) + [10**12 + i for i in range(5)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r["n"] for r in dense_renumber(df, "k", "n", buckets=8).orderBy("k").collect()]
    assert got == list(range(len(keys)))


def test_previous_distinct_matches_global_lag(spark):
    rng = random.Random(3)
    base = dt.datetime(1999, 12, 30)
    times = sorted({base + dt.timedelta(seconds=rng.randrange(0, 4 * 86_400)) for _ in range(2_000)})
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").repartition(5)
    got = {r["t"]: r["p"] for r in previous_distinct(df, "t", "p").collect()}
    want = {t: (times[i - 1] if i else None) for i, t in enumerate(times)}
    assert got == want


def test_repeat_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 0), ("d", 23)], "k string, n long")
    got = repeat_rows(df, "n", chunk=4).groupBy("k").count()
    assert {r["k"]: r["count"] for r in got.collect()} == {"a": 5, "b": 1, "d": 23}


def _lines(spark, instants):
    return spark.createDataFrame(
        [(str(t.year), t, 1) for t in instants], "year string, sale_instant timestamp_ntz, product_quantity long")


def _brute_gaps(instants):
    ordered = sorted(instants)
    return [(t, ordered[i - 1] if i else None,
             int((t - ordered[i - 1]).total_seconds()) if i else None) for i, t in enumerate(ordered)]


def test_previous_sale_gap_matches_global_lag_with_repeats(spark):
    rng = random.Random(11)
    base = dt.datetime(2019, 12, 31, 20)
    instants = [base + dt.timedelta(seconds=rng.randrange(0, 20_000)) for _ in range(500)]
    instants += instants[:50] + [instants[0]] * 30
    got = sorted((tuple(r) for r in previous_sale_gap(_lines(spark, instants)).collect()),
                 key=lambda r: (r[0], r[1] is not None, r[1] or r[0], r[2] or 0))
    want = sorted(_brute_gaps(instants), key=lambda r: (r[0], r[1] is not None, r[1] or r[0], r[2] or 0))
    assert got == want


def test_year_means_equal_per_line_gaps(spark):
    rng = random.Random(5)
    instants = [dt.datetime(2018, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 3 * 365 * 86_400))
                for _ in range(800)]
    instants += instants[:40]
    lines = _lines(spark, instants)
    got = {r["year"]: (r["lines"], r["gaps"], r["mean_gap_seconds"]) for r in mean_gap_by_year(lines).collect()}
    per_year = {}
    for t, _, gap in _brute_gaps(instants):
        n, g, s = per_year.get(str(t.year), (0, 0, 0))
        per_year[str(t.year)] = (n + 1, g + (gap is not None), s + (gap or 0))
    for year, (n, g, s) in per_year.items():
        assert got[year][:2] == (n, g)
        assert abs(got[year][2] - s / g) < 1e-6


def test_time_between_sales_five_sale_example(spark):
    instants = [dt.datetime(2020, 12, 31, 22), dt.datetime(2020, 12, 31, 23, 0, 1),
                dt.datetime(2020, 12, 31, 23, 0, 1), dt.datetime(2021, 1, 1, 1, 0, 1),
                dt.datetime(2021, 2, 1, 1, 0, 1)]
    got = [tuple(r) for r in time_between_sales(_lines(spark, instants)).collect()]
    assert got == [("2021", "hours: 13  minutes: 0  seconds: 0  milliseconds: 0"),
                   ("2020", "hours: 0  minutes: 30  seconds: 1  milliseconds: 500")]


def test_renumbering_does_not_depend_on_partitioning(spark):
    keys = list(range(0, 5_000, 3))
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    one = dense_renumber(df.coalesce(1), "k", "n").orderBy("k").collect()
    many = dense_renumber(df.repartition(13), "k", "n").orderBy("k").collect()
    assert one == many
    window = dense_renumber(df, "k", "n").withColumn("w", F.row_number().over(Window.orderBy("k")) - 1)
    assert window.where(F.col("w") != F.col("n")).count() == 0


def test_dense_renumber_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "k long")
    assert dense_renumber(empty, "k", "n").count() == 0
    one = spark.createDataFrame([(42,)], "k long")
    assert [tuple(r) for r in dense_renumber(one, "k", "n").collect()] == [(42, 0)]
