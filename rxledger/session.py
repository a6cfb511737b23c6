"""Session settings and the shared work folder.

Jobs that cut lineage or keep state write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder. Only a local session without that setting gets a private
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings the jobs are designed for: adaptive execution (runtime broadcast,
# partition coalescing towards 256 MB, skew-join splitting), UTC session time,
# and the RocksDB state store, which keeps large stream-join state off the JVM
# heap. Leave spark.sql.shuffle.partitions to the cluster (a few times its
# cores); adaptive execution coalesces small partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # batch jobs need no web server; pass {"spark.ui.enabled": "true"} to get one
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rxledger", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings. ``master`` is for local runs;
    on a cluster leave it unset so the launcher's master applies."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a new private folder, which is
    then registered as its checkpoint folder; a cluster session raises,
    because a machine-local folder is not visible to its executors.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running stateful jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxledger-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder path under the checkpoint root for one
    run of a job (outputs, stream checkpoints, state tables)."""
    return os.path.join(checkpoint_root(spark), "rxledger", f"{purpose}-{uuid.uuid4().hex[:12]}")
