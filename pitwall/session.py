"""Spark session defaults and the shared work folder.

The library never hard-wires cluster settings; `build_session` only fills
in defaults that matter for these jobs (adaptive execution with skew-join
splitting, UTC session time, no web UI, streaming state on disk) when the caller has not set them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "pitwall", **conf: str) -> SparkSession:
    """A session with the defaults above where the deployment has not set them.

    Keyword settings always apply (tests and single-machine runs pass their
    shuffle partition count this way); cluster-wide settings from the
    deployment's configuration are never overridden by the defaults.
    """
    from pyspark import SparkConf, SparkContext

    SparkContext._ensure_initialized()
    deployed = SparkConf()
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULTS.items():
        if not deployed.contains(k):
            builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set by the deployment (a folder every executor
    can reach).  Only a local-mode session without it gets a fresh private
    folder, so tests and single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="pitwall-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for steps whose tasks must stay small: Spark merges no partitions of a given number."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sizing_for(input_bytes: int, target_partition_bytes: int = 256 * 1024 ** 2,
               min_partitions: int = 8) -> dict[str, str]:
    """Settings that keep shuffle partitions near `target_partition_bytes` for an input of this size.

    The fact load's shuffle moves roughly the raw fact once, so the initial
    partition count is input / target (adaptive execution then coalesces
    small ones and splits skewed ones); scans read splits of the same size.
    """
    parts = max(min_partitions, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
