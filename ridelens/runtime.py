"""Where jobs keep the tables they write.

Jobs write only into a fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage.  A
folder is never reused, so no job overwrites or deletes anything it did not
create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the configured folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/ridelens-runs/{job}-{uuid.uuid4().hex}"


# Settings these jobs are designed around on a large cluster.
RECOMMENDED_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions, and turn joins into broadcasts once a side's size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming state (seen hashes, session windows) lives in RocksDB on local
    # disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint files of finished jobs are removed once no DataFrame needs them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_recommended(builder):
    """Return ``builder`` (a ``SparkSession.Builder``) with the recommended settings."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
