"""Approximate aggregates with stated error bounds.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  whose per-group state is a fixed few kilobytes however many rows a group has.
* Percentiles use Spark's Greenwald-Khanna sketch (``percentile_approx``).
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which
  tracks a fixed number of keys in each task, so no full count per key is
  ever shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (about 16,000 registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# The most keys that Spark's frequent-items sketch can track.
MOST_TRACKED = 1_000_000


def approx_distinct(df: DataFrame, group_cols: list, value: F.Column, name: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_percentiles(df: DataFrame, group_cols: list, value: str, percentages: list[float],
                       names: list[str], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    sketch = F.percentile_approx(value, percentages, accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(value).alias("n"), sketch.alias("_p"))
    return agg.select(*group_cols, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float, error: float | None = None) -> DataFrame:
    """Keys holding at least ``share`` of all rows (null keys count, are never reported).

    Every key with at least share x N rows is returned and none with fewer
    than (share - error) x N; each estimate is at most error x N off the true
    count. ``error`` defaults to a tenth of ``share`` (at most 0.001).
    """
    if error is None:
        error = min(0.001, share / 10)
    tracked = min(MOST_TRACKED, max(10_000, math.ceil(8 / error)))
    most = math.ceil(1 / (share - error))
    top = df.select(F.col(key).cast("string").alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(k, {most + 1}, {tracked})").alias("top"))
    return (top.select("n", F.explode("top").alias("t"))
            .where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.lit(share - error / 2) * F.col("n")))
            .select(F.col("t.item").alias(key), F.col("t.count").cast("double").alias("lines_estimate")))
