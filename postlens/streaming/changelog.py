"""A changelog table for the output of an update-mode streaming aggregation.

Each micro-batch appends the rows whose aggregate changed, tagged with its
``batch_id`` (a partition column, after any extra partition columns).  Every
row carries the key's full running value, so the current result is the row
of the latest batch per key.  A batch replayed after a failure appends the
same values again for the same batch id, which leaves that result unchanged;
nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(changes: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Appends one micro-batch's changed rows; a replay of the batch is harmless."""
    (changes.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy(*partition_by, "batch_id").parquet(path))


def snapshot_path(path: str) -> str:
    """Folder of the compacted snapshots of the changelog at ``path``."""
    return path.rstrip("/") + "_compacted"


def _newest_snapshot(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame | None, int]:
    try:
        snaps = spark.read.schema(f"{schema}, batch_id bigint, through bigint").parquet(snapshot_path(path))
    except AnalysisException:
        return None, -1
    through = snaps.agg(F.max("through")).first()[0]
    if through is None:
        return None, -1
    return snaps.where(F.col("through") == through).drop("through"), through


def _rows(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows of the newest snapshot plus every batch after it (up to ``upto``)."""
    snapshot, through = _newest_snapshot(spark, path, schema)
    batches = spark.read.schema(f"{schema}, batch_id bigint").parquet(path).where(F.col("batch_id") > through)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    return batches if snapshot is None else snapshot.unionByName(batches)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key of a changelog written by ``write_changes``.

    ``schema`` is the DDL of the changed rows (without ``batch_id``).  Only the
    newest snapshot (see ``compact``) and the batches after it are read.
    """
    return _latest(_rows(spark, path, schema), keys).drop("batch_id")


def compact(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> int:
    """Stores the latest row per key, through the newest batch written so
    far, as a new snapshot beside the changelog and returns that batch id.

    Later reads start from the snapshot, so their cost no longer grows with
    the number of batches.  Nothing is deleted; batches after the snapshot
    (including ones a running stream appends meanwhile) are still read.
    """
    upto = spark.read.schema(f"{schema}, batch_id bigint").parquet(path).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    latest = _latest(_rows(spark, path, schema, upto), keys)
    (latest.withColumn("through", F.lit(upto).cast("bigint"))
     .write.mode("append").partitionBy("through").parquet(snapshot_path(path)))
    return upto
