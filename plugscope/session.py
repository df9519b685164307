"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate tables, stream checkpoints or results
    write below it.  It must be set by the cluster (or by a test).
    """
    value = _configured_dir(spark)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/plugscope/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder with the SparkContext for ``checkpoint()``."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def cluster_settings(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Session settings the jobs are designed for on a large cluster.

    * Adaptive execution sizes shuffles at run time (coalescing small
      partitions, splitting skewed join partitions) from a generous initial
      partition count (about three per core).
    * Input splits of 256 MiB keep scan tasks few but not huge.
    * Streaming state (exact de-duplication for charging sessions, windowed
      counts) lives in RocksDB, so it can exceed executor memory.
    """
    shuffle = max(200, 3 * executors * cores_per_executor)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def local_session(cores: int = 8, checkpoint_dir: str | None = None,
                  app: str = "plugscope") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_dir(spark):
        # Only where the session names no shared folder (local tests).
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    return (spark.conf.get(CHECKPOINT_CONF, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
            or spark.sparkContext.getCheckpointDir())
