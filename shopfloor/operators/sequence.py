"""Globally ordered operations that still run in parallel.

Spark plans a window with an ORDER BY but no PARTITION BY on a single
partition, which does not survive a large table. The operators here get the
same answers from partitioned work plus small, size-bounded side tables:

* ``dense_renumber`` numbers rows 0..n-1 in a global order using buckets
  of about a million rows, a per-bucket count (one row per bucket) and
  running offsets.
* ``previous_distinct`` gives each distinct timestamp the one before it, by
  lagging within calendar days and carrying each day's last value forward.
* ``repeat_rows`` turns counted rows back into rows, splitting very large
  counts into chunks that are spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import fresh_dir

ROWS_PER_BUCKET = 1_000_000
SAMPLE_PER_BUCKET = 200
REPEAT_CHUNK = 1 << 16


def _bucketize(df: DataFrame, order_col: str, inner_splits: list[float]) -> DataFrame:
    """``df`` with ``_bucket`` from Spark ML's Bucketizer (a binary search in the JVM)."""
    # Bucketizer needs one inner split at least; any value keeps the buckets in order.
    splits = [-math.inf, *(sorted(set(inner_splits)) or [0.0]), math.inf]
    keyed = df.withColumn("_order_value", F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol="_bucket")
    return bucketizer.transform(keyed).drop("_order_value")


def quantile_bucket(df: DataFrame, order_col: str, buckets: int, rows: int) -> DataFrame:
    """``df`` with ``_bucket``: a number that never decreases with ``order_col`` and splits rows evenly.

    Bounds are quantiles of a sample of about 200 rows per bucket (one pass
    that keeps only the sample; ``buckets - 1`` numbers reach the driver).
    """
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / max(rows, 1))
    sample = df.select(order_col).sample(withReplacement=False, fraction=fraction, seed=17)
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = sample.approxQuantile(order_col, probabilities, 0.25 / buckets)
    return _bucketize(df, order_col, [float(b) for b in bounds])


def dense_renumber(df: DataFrame, order_col: str, out_col: str,
                   buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = 0..n-1 in ascending ``order_col`` order, with no gaps or repeats.

    Rows are cut into buckets of the order column, about a million rows
    each. One small table (one row per bucket) holds each bucket's row count
    and running offset and is broadcast; within a bucket a partitioned
    ``row_number`` finishes the numbering. The order column must not be null.

    The rows are written to the shared work folder first, so that what made them
    runs once; counting them, sampling the buckets' bounds and numbering read the
    written table. There are two buckets at least, so every size has the same plan: a
    hash join on the bucket and a window partitioned by it.
    """
    spark = df.sparkSession
    written = fresh_dir(spark, "numbering")
    df.write.parquet(written)
    df = spark.read.parquet(written)
    rows = df.count()
    keyed = quantile_bucket(df, order_col, max(2, buckets or math.ceil(rows / ROWS_PER_BUCKET)), rows)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    # offsets holds one row for each million rows of the input, so it is small enough to broadcast.
    within = Window.partitionBy("_bucket").orderBy(F.col(order_col))
    numbered = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        out_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
    return numbered.drop("_bucket", "_offset")


def previous_distinct(distinct_times: DataFrame, ts_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest value of ``ts_col`` below each row's, over all rows.

    Input rows must be distinct in ``ts_col``. Rows are lagged within their
    calendar day (a day holds at most 86,400 distinct second-resolution
    instants); each day's first row takes the last value of the latest earlier
    day from a table with one row per calendar day.
    """
    day = F.to_date(F.col(ts_col))
    keyed = distinct_times.withColumn("_day", day)
    in_day = keyed.withColumn(
        "_prev_in_day", F.lag(ts_col).over(Window.partitionBy("_day").orderBy(ts_col)))
    day_last = keyed.groupBy("_day").agg(F.max(ts_col).alias("_day_last"))
    # One row per calendar day with data (at most 366 a year), so it is small enough to
    # lag in one partition and to broadcast.
    day_carry = day_last.select(
        "_day", F.lag("_day_last").over(Window.orderBy("_day")).alias("_carry"))
    joined = in_day.join(F.broadcast(day_carry), "_day")
    return joined.withColumn(out_col, F.coalesce(F.col("_prev_in_day"), F.col("_carry"))).drop(
        "_day", "_prev_in_day", "_carry")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK, position: str | None = None) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish).

    ``position`` names a column that numbers a row's copies from 0.

    Counts are cut into pieces of at most ``chunk``, which are spread over tasks
    before they are expanded, so a key holding a third of all rows does not
    land in one task.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    pieces = df.where(n >= 1).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))).alias("_piece"))
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_piece") * chunk)
    return (pieces.repartition(*cols, "_piece")
            .select(*cols, "_piece", F.explode(F.sequence(F.lit(0), (size - 1).cast("int"))).alias("_rep"))
            .select(*cols, *([(F.col("_piece") * chunk + F.col("_rep")).alias(position)] if position else [])))


def share_bounds(df: DataFrame, value_col: str, parts: int) -> list:
    """The values at which a row's share of strictly smaller rows reaches 1/parts, 2/parts and so on, exactly.

    A share that no value reaches has no bound. Values may be numbers or zone-less timestamps, not null. Equal values
    are counted first; their running totals come from buckets of the value, with one row for each bucket on top.
    """
    rows = df.count()
    value = F.col(value_col)
    is_time = df.schema[value_col].dataType.typeName() == "timestamp_ntz"
    number = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), value) if is_time else value
    counts = df.groupBy(value.alias("_value"), number.cast("double").alias("_number")).agg(F.count(F.lit(1)).alias("_n"))
    keyed = quantile_bucket(counts, "_number", max(2, math.ceil(rows / ROWS_PER_BUCKET)), rows)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_bucket").agg(F.sum("_n").alias("_rows")).select(
        "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))
    ranked = keyed.join(F.broadcast(offsets), "_bucket").select("_value", smaller.alias("_smaller"))
    bounds = ranked.agg(*[F.min(F.when(F.col("_smaller") * parts >= part * rows, F.col("_value"))).alias(str(part))
                          for part in range(1, parts)]).first()
    return [bound for bound in bounds if bound is not None]
