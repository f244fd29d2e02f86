"""A SparkSession configured for the archive reports on a cluster.

Adaptive execution sizes shuffles at run time (coalescing small partitions,
splitting skewed join partitions), so the operators set no partition counts.
Set ``spark.sql.shuffle.partitions`` for the deployment (about the largest
shuffle's bytes / 256 MB); adaptive execution coalesces smaller shuffles.
Streaming aggregations keep running totals per key forever (no watermark can
drop a late file's rows without changing the answer), so their state lives
in RocksDB rather than on the JVM heap.  Values given in ``overrides`` win;
the state store provider must not change for an existing checkpoint.  A
session that is already running is returned as it is, its settings untouched.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "postlens", overrides: dict[str, str] | None = None) -> SparkSession:
    """The active session unchanged, or a new one with the defaults above."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**DEFAULTS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
