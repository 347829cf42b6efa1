"""Session settings the jobs rely on, and the shared folder they write into.

The library never creates a session: callers pass their own.  ``SCALE_CONF``
lists the settings the plans were designed for (adaptive execution with skew
splitting and partition coalescing); ``apply_scale_conf`` sets the ones a
running session allows to change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from the real sizes
# seen at run time: it turns a sort-merge join into a broadcast when a side
# turns out small, splits a skewed partition of a hot key across tasks, and
# merges small shuffle partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Spark removes the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Entries that only take effect when the session starts (pass them to the
# session builder or spark-submit).
STARTUP_ONLY = (
    "spark.sql.streaming.stateStore.providerClass",
    "spark.cleaner.referenceTracking.cleanCheckpoints",
)


def apply_scale_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable entries of ``SCALE_CONF`` on a session."""
    for k, v in SCALE_CONF.items():
        if k not in STARTUP_ONLY:
            spark.conf.set(k, v)


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def size_shuffle_partitions(spark: SparkSession, largest_shuffle_bytes: int,
                            target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Set the shuffle partition count so the largest shuffle splits into
    partitions of about ``target_bytes``; adaptive execution then merges the
    partitions of smaller shuffles.  Returns the count that was set.

    At 100 TB of visits, for example, a full shuffle of the visit table needs
    about 800,000 partitions of 128 MB to stay within executor memory
    without spilling.
    """
    n = max(1, -(-largest_shuffle_bytes // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
    return n


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; every executor must be able to reach
    it, so a machine-local folder is never chosen here.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "for checkpoints and intermediate tables"
        )
    return d.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/batchrules/{purpose}/{uuid.uuid4().hex}"
