"""Session helpers: the scratch folder for checkpoints and streaming state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_local_roots: dict = {}


# Settings for running the reports on a large cluster: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# join partitions (one article carries a large share of all fact rows);
# shuffle partitions start high and are coalesced to the advisory size;
# file splits are sized so a task reads a few hundred megabytes; file
# writes replace only the partitions they touch.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(builder: SparkSession.Builder, conf: dict | None = None) -> SparkSession.Builder:
    """Apply ``CLUSTER_CONF`` (or ``conf``) to a session builder."""
    for key, value in (conf or CLUSTER_CONF).items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, stream state and written tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    A local session without that setting, as in tests, gets a fresh local
    folder, once per session; on a cluster its absence is an error, since
    executors would each write to their own disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = _local_roots.get(id(sc))
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="chartledger-")
        _local_roots[id(sc)] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path for one run of a job, inside the shared folder, not yet created."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
