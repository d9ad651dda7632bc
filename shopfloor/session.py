"""Session helpers: building a session and finding the shared work folder.

Jobs that must write (cleaned tables, warehouse tables, streaming state) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so written tables and checkpoints
survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.shopfloor.warehouse.dir"


def build_session(app_name: str = "shopfloor", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts at runtime, and its
    skew-join handling splits the hot store and product keys of the sale lines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is set.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    local-mode session without one gets a fresh folder under the system
    temporary directory, which is only acceptable because everything runs in
    one process.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shopfloor-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the warehouse setting, else the checkpoint folder."""
    warehouse = spark.conf.get(WAREHOUSE_CONF, None)
    if warehouse:
        return warehouse.rstrip("/")
    return ensure_checkpoint_dir(spark) + "/shopfloor"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run of one job."""
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/{purpose}-{app}-{uuid.uuid4().hex[:12]}"
