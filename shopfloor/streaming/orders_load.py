"""Incremental, restartable loading of sale lines into the fact table.

Sale-line files land in a folder in batches of any size. A Structured
Streaming query reads new files, applies the sale-line cleaning and appends
to the fact table through Spark's file sink. The query's checkpoint records
which files each batch took, and the sink's commit log records which batch
outputs are complete; a stop at any point (between or during batches) is
resumed from the checkpoint, and files of a batch that did not commit are
ignored by readers, so each landed line is loaded exactly once. Lines that
the source repeats stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans.cleaning import clean_orders
from shopfloor.streaming.tables import file_stream, run_until_caught_up


def start_orders_load(spark: SparkSession, landing_dir: str, file_glob: str, fact_dir: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the load query; it processes what has landed and stops (available-now)."""
    lines = clean_orders(file_stream(spark, landing_dir, file_glob, max_files_per_trigger))
    writer = (lines.writeStream.queryName("orders_load")
              .format("parquet")
              .option("path", fact_dir)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def load_orders(spark: SparkSession, landing_dir: str, file_glob: str, fact_dir: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every landed file not yet loaded, then return the fact table."""
    run_until_caught_up(start_orders_load(spark, landing_dir, file_glob, fact_dir, checkpoint,
                                          max_files_per_trigger))
    return read_fact(spark, fact_dir)


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The fact table as committed: the sink's log excludes output of uncommitted batches."""
    return spark.read.parquet(fact_dir)
