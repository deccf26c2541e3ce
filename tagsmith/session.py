"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for epoch conversions, adaptive
# execution for skew and partition coalescing, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalescing sizes partitions by shuffled bytes; several stages here
    # (running sets, scoring) emit far more than they read, so small shuffles
    # keep more tasks. Large inputs are far above this floor either way.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tagsmith",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``checkpoint_dir`` is a lasting folder that driver and executors share;
    batch jobs run without one.

    On a cluster, pass no master and let spark-submit decide; shuffle
    partitions should then be sized so each holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Restarted streams must find their checkpoints again, so a missing setting
    is an error, not a reason to make up a new folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("streams need a lasting folder: pass checkpoint_dir to build_session or set spark.checkpoint.dir")
    return folder


def checkpoint_location(spark: SparkSession, query_name: str) -> str:
    """Per-query streaming checkpoint folder under the shared checkpoint dir."""
    return os.path.join(ensure_checkpoint_dir(spark), "streams", query_name)
