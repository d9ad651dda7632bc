"""A profile of every text column of the raw sources, to see before cleaning what it has to deal with."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_texts(df: DataFrame, source_name: str, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, distinct values, shortest and longest length, and the most frequent value.

    All columns are profiled in one pass: each row gives its value in every column, and equal values are counted in
    each task before they are shuffled, so a value that most rows hold costs a row for each task. Lengths are in
    characters; of equally frequent values, the first in code-point order is reported.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                          for c in columns])).alias("cell"))
    values = cells.groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    # An empty table has no cells, but a row for each of its columns all the same.
    every = df.sparkSession.createDataFrame([(c, None, 0) for c in columns], "column_name string, value string, n bigint")
    is_text = F.col("value").isNotNull()
    top = F.min(F.when(is_text, F.struct((-F.col("n")).alias("minus_n"), "value")))
    profile = values.unionByName(every).groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(~is_text, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"), F.min(F.length("value")).alias("shortest"),
        F.max(F.length("value")).alias("longest"), top.alias("top"))
    return profile.select(F.lit(source_name).alias("source_name"), "column_name", "n_rows", "null_rows", "distinct_values",
                          "shortest", "longest", F.col("top.value").alias("top_value"),
                          F.coalesce(-F.col("top.minus_n"), F.lit(0)).alias("top_rows"))


def profile_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """The profiles of all text columns of the named tables; page and document names of the card table are left out."""
    return reduce(DataFrame.unionByName, [
        profile_texts(df, name, [c for c, kind in df.dtypes if kind == "string" and c != "doc_id"])
        for name, df in sources.items()])
