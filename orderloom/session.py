"""Session helpers: a local session for tests and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every orderloom job relies on: UTC timestamps and adaptive execution
# (runtime broadcast of small sides, partition coalescing and skew-join splits).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "orderloom") -> SparkSession:
    """A local session configured like a cluster job, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let a few tasks per core look up the files of a long list of paths.

    Spark's default is a task for every path, up to 10,000, which takes longer
    than reading small files. A value that the session already has stays.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def allow_small_shuffle_tasks(spark: SparkSession) -> None:
    """Let shuffles start with many small parts, which Spark joins to tasks of a fixed size.

    With few parts a task's share, and the memory to sort it, grows with the
    data. A value that the session already has stays.
    """
    if spark.conf.get(SHUFFLE_PARTS, None) is None:
        spark.conf.set(SHUFFLE_PARTS, "400")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs must not fall back to a folder
    that only one machine can see.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return str(value).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared scratch folder."""
    return f"{checkpoint_dir(spark)}/orderloom-{purpose}-{uuid.uuid4().hex}"
