"""Warehouse writes.

A warehouse table is created once: writing to a target that already exists
fails and leaves the existing table untouched, as a table create in the
source database would. Parquet keeps the row label ``index`` as an ordinary
column with every column name and type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class TableExistsError(RuntimeError):
    """The target table of a create-once write already exists."""


def write_table_once(df: DataFrame, path: str) -> DataFrame:
    """Create a Parquet table at ``path``; fail if it exists. Returns the rows read back."""
    try:
        df.write.mode("errorifexists").parquet(path)
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
            raise TableExistsError(path) from exc
        raise
    return df.sparkSession.read.parquet(path)


def write_bucketed_table(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Create a catalog table at ``path`` bucketed and sorted on ``key``; fail if it exists.

    Two tables bucketed the same way on their join key are joined (and
    aggregated on that key) without a shuffle. Rows are first hash-partitioned
    on the key into ``buckets`` partitions, the same hash the bucketing uses,
    so each bucket is written as one file. Rows without a key are spread over all
    partitions by their other columns and written as further files of one bucket,
    which joins skip by the files' statistics. Returns the table.
    """
    spread = F.coalesce(F.col(key), F.xxhash64(*df.columns).cast(df.schema[key].dataType))
    try:
        (df.repartition(buckets, spread).write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
         .option("path", path).saveAsTable(table))
    except AnalysisException as exc:
        if "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc):
            raise TableExistsError(path) from exc
        raise
    return df.sparkSession.table(table)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create a database table through JDBC; Spark's default save mode fails if it exists."""
    df.write.jdbc(url, table, mode="error", properties=properties or {})
