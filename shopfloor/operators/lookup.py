"""Dimension lookups that tolerate repeated keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, key: str | Column, order_col: str,
                      key_name: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    A dimension key held by several rows (a product listed twice, a store
    answered twice) must not multiply the fact lines it joins. ``min_by`` is a
    partial aggregate, so a hot key is reduced inside each task before the
    shuffle. With a Column key, ``key_name`` names the key column in the result,
    alongside all original columns.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    name = key if isinstance(key, str) else key_name
    others = [c for c in df.columns if c != name]
    reduced = df.groupBy(key_col.alias(name)).agg(
        F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return reduced.select(name, *[F.col(f"_row.{c}").alias(c) for c in others])
