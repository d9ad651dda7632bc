"""Reading the landed raw tables.

Each raw source lands as one Parquet table named after it inside a source
folder. Reads are lazy and let Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables as they land from the legacy database, the card-details document,
# the store API, the product export and the date-details export.
RAW_TABLES = ("orders_table", "date_details", "legacy_users", "card_pages",
              "store_responses", "product_records")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed raw table."""
    return spark.read.parquet(table_path(source_dir, name))
