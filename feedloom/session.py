"""Session helpers: the shared work folder, tables written between steps and
suggested settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings a job of this library works best with. AQE coalesces small
# shuffles and splits skewed join partitions (one user may hold a large share
# of all ratings); UTC keeps day boundaries stable.
SUGGESTED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Ids of posts taken by a stream are kept on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and checkpoints.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder, since there
    driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, watch: list[Column] | None = None) -> DataFrame | tuple[DataFrame, dict]:
    """Write ``df`` as Parquet below the session's shared checkpoint folder
    and return it read back, which cuts the lineage: when executors are lost,
    later steps read files instead of computing everything anew. With
    ``watch``, aggregates taken during the write are returned beside it.

    Shuffle files of the write are freed as soon as it ends, since nothing
    but the written table is read afterwards.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    seen = Observation() if watch else None
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        (df.observe(seen, *watch) if watch else df).write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    return (table, seen.get) if watch else table
