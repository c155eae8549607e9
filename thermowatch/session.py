"""Session settings and shared locations.

The library works with any ``SparkSession``; ``build_session`` is a
convenience for scripts and tests with the settings the jobs assume (UTC
session time zone, adaptive execution with skew-join splitting).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "thermowatch",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(
    input_bytes: int, partition_bytes: int = 128 * 1024 * 1024, minimum: int = 200
) -> int:
    """Shuffle partitions for a job reading ``input_bytes`` of compressed input.

    Adaptive execution merges small shuffle partitions but never adds any, so
    the starting number must suit the largest shuffle: about one partition
    per ``partition_bytes`` of input (parsed rows are larger than compressed
    Parquet, so this errs towards more). 100 TB gives about 800,000; set
    ``spark.sql.shuffle.partitions`` to the result before building the job.
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory
    when it was set through ``SparkContext.setCheckpointDir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their output, state and checkpoints"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/thermowatch/{job_name}/{uuid.uuid4().hex}"
