"""Session options every job relies on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL options that make results independent of the host and of the defaults of
# the Spark version: UTC session time, microsecond Parquet timestamps, dynamic
# partition overwrite (a rerun replaces only its own days) and adaptive
# execution with skew handling for hot vessels and hot anchorages, and a
# run-time broadcast only for join sides measured under 64 MB. Stream state
# lives in RocksDB, so the seen ids of a deduplicating stream are kept on disk
# rather than in executor memory.
JOB_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_OPTIONS` to an existing session and return it."""
    for key, value in JOB_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job options applied.

    On a cluster leave ``master`` unset so spark-submit decides; the shuffle
    partition count should then be sized so one partition of the largest
    shuffle fits comfortably in executor memory (roughly 128-256 MB each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, saved models and lineage-cutting tables go here so they
    survive the loss of any executor. A missing setting is an error: a
    machine-local temporary folder is not visible to other executors.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir()
    return directory.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run's outputs."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
