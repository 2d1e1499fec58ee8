"""Session helpers: shared working folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting that names a shared folder for the files a job writes
# (snapshots, exports, streaming tables). When it is unset the job falls back
# to the cluster's checkpoint folder and then to the SQL warehouse.
WORK_DIR_CONF = "spark.dealflow.workDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``; when the session names none, a folder
    under the SQL warehouse is registered for this session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run, for the files of ``job``."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/dealflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its plan.

    Used inside iterative jobs so that plans stay small and a lost executor
    only recomputes from the last cut.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app: str = "dealflow"
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    The master and the number of shuffle partitions stay as the cluster or
    ``spark-submit`` sets them, unless they are given.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming deduplication keeps every key seen; RocksDB keeps that state off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
