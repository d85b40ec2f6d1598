"""Session settings and the shared work folder.

Stored tables, stream checkpoints and lineage checkpoints all live below the folder the
cluster names in ``spark.checkpoint.dir`` -- a shared file system that survives the loss
of any executor.  On a cluster a session without that setting is an error; only a
single-machine ``local[...]`` session (tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Wall-clock timestamps are TIMESTAMP_NTZ; dates derived from them must not shift.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins and partition counts from measured shuffle sizes: small join sides
    # become broadcasts only once their real size is known, hot keys are split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams that remember every row keep their state on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job here relies on."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  Only a single-machine ``local[...]`` session
    without it gets a fresh private folder, since there every task shares one disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ordermart/{purpose}-{uuid.uuid4().hex[:12]}"
