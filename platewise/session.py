"""Recommended Spark settings for running the jobs.

The jobs run on any session; these settings are what they are tuned for:
adaptive execution (runtime partition coalescing by size, broadcast conversion
of small join sides and skewed-partition splitting), streaming state in RocksDB,
UTC session time, and Arrow transfer for the few pandas boundaries.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join partition even when that adds an exchange afterwards:
    # one key may hold a large share of the orders or events.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive execution size partitions by bytes rather than keep the
    # configured count: set spark.sql.shuffle.partitions high on a cluster (a few
    # thousand for tens of terabytes) and small stages are coalesced at runtime.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (the event ids a stream has seen) lives in RocksDB on local
    # disk with checkpointed changelogs, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "platewise", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied, plus caller overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    jobs that keep state fail loudly when neither is set rather than fall back
    to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stateful jobs")
    return folder.rstrip("/")
