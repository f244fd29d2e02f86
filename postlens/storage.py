"""Where jobs write: folders under a shared root named by the session.

The root is ``postlens.store.dir`` when set, else the cluster's shared
``spark.checkpoint.dir``.  Every run writes to a fresh, uniquely named
folder, so a rerun never reads and overwrites the same path and nothing is
ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "postlens.store.dir"


def store_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep their tables."""
    root = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of ``name``."""
    return f"{store_root(spark)}/postlens/{name}-{uuid.uuid4().hex}"
