"""Spark session settings and shared storage locations.

Every job in this package is a lazy DataFrame plan. The few places that must
materialise data (a size check before a broadcast, a model fit, a written
table) store it under the cluster's shared checkpoint folder, which is read
from the session (``spark.checkpoint.dir``) and never invented on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that make the plans in this package behave well at scale:
# adaptive execution re-plans joins and coalesces partitions at runtime,
# splits skewed shuffle partitions (one hot day or region may hold a third
# of all rows), and timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Largest row count a derived side table may have and still be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str | None = None, app_name: str = "sensor_analytics",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a folder in the warehouse. A cluster must
    name one, since a folder of one machine would not reach the others.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root for written result tables: ``spark.sensor_analytics.output_dir``
    when set, else a folder inside the shared checkpoint folder."""
    root = spark.conf.get("spark.sensor_analytics.output_dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/sensor_analytics"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A result location below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location for intermediate tables of one run."""
    return f"{checkpoint_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """A scan with fewer splits than cores, dealt out so that all cores share
    the work on its rows. Scans with enough splits are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so
    that it is computed once and outlives the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared folder.

    Used for small derived tables (per-day statistics, box cells, model
    inputs reused by several jobs) so that lost executors never force a
    recomputation from the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a derived side table and broadcast it only when its row
    count is proven to be at most ``max_rows``; otherwise the caller's join
    stays a shuffle join, which adaptive execution splits when skewed."""
    stored = materialize(df)
    n = stored.count()
    return F.broadcast(stored) if n <= max_rows else stored
