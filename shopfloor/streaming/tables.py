"""Tables maintained by streaming queries, and the file stream sources that feed them.

A ``SnapshotTable`` receives the full result of a stateful streaming
aggregation after every micro-batch (complete output mode) and writes it to
a new folder named after the batch id and the attempt. A batch replayed
after a stop is written again to its own folder with the same content; readers
take a finished folder of the newest batch, so the table never shows a
partial or doubled batch. A run deletes its own older snapshots but for the
last few, which slow readers may still hold. The running state
itself lives in the query's checkpoint, so a restart resumes from the last
committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

VERSION_PREFIX = "version="
KEPT_SNAPSHOTS = 5


class SnapshotTable:
    """A folder of numbered full snapshots written by a streaming query."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: write this batch's snapshot to a folder of its own."""
        version = self.version_path(batch_id)
        df.write.mode("errorifexists").parquet(version)
        self._written.append(version)
        while len(self._written) > KEPT_SNAPSHOTS:
            self._delete(df.sparkSession, self._written.pop(0))

    def _delete(self, spark: SparkSession, version: str) -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def latest_version(self, spark: SparkSession) -> str | None:
        """Path of the newest snapshot whose write finished, or None."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        finished = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(VERSION_PREFIX) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                finished.append(name)
        if not finished:
            return None
        newest = max(name.split("-")[0] for name in finished)
        return f"{self.path}/{min(n for n in finished if n.split('-')[0] == newest)}"

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The newest snapshot; an empty DataFrame of ``schema`` before the first batch."""
        latest = self.latest_version(spark)
        if latest is None:
            if schema is None:
                raise FileNotFoundError(f"no finished snapshot under {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(latest)


def file_stream(spark: SparkSession, path: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a table: one file, or a folder's files matching ``file_glob``.

    The schema is taken from the files already there, so the stream keeps a
    fixed schema; new files landing in the folder are picked up in order of
    arrival, at most ``max_files_per_trigger`` per micro-batch.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a plain path for a folder, but a pattern may also match a single file.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
