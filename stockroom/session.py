"""Session settings and the shared working folder.

Jobs cut long lineages by writing intermediate tables, and publish their
results as snapshots. Both go under the folder the cluster names in
``spark.checkpoint.dir``; only when that is unset does a job fall back to
a folder under the SQL warehouse directory, which on a cluster is shared
storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: adaptive execution for runtime
# re-planning and skew handling, ANSI typing, and zone-free timestamps.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stockroom", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder for one run, under the shared checkpoint folder.

    The folder is named by the caller or by a random id, so concurrent runs
    never share one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_stockroom_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return _join(root, "stockroom", name or uuid.uuid4().hex)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
