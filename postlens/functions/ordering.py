"""Ranking helpers.

``top_k`` is for results bounded by a parameter: Spark plans
``orderBy().limit(k)`` as a per-partition top-k merged on one task
(``TakeOrderedAndProject``), which reads at most k rows of each partition.

``number_rows`` numbers a result of any size without moving it to one task:
a range-partitioned sort, a per-partition row counter taken from
``monotonically_increasing_id`` and a broadcast table of partition offsets
(one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of ``df`` in ``order`` with ``name`` = 1..k.

    ``order`` must be a total order on the rows so the cut is deterministic.
    Each task keeps its own k best rows and one task merges them.
    """
    if k < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def number_bounded(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` numbered 1..n in ``order`` with one window over all rows.

    Only for frames whose size is bounded by a parameter (the output of a
    top-k, a fixed code table): the window runs on a single task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank",
                k: int | None = None) -> DataFrame:
    """Rows numbered 1..n within each group of ``keys``; only the first k kept
    when k is given (Spark then limits each group before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast("bigint"))
    return ranked if k is None else ranked.where(F.col(name) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order``, computed without a single-task window.

    The sorted rows are checkpointed (to the session's checkpoint folder) so
    the partition each row lands in is fixed before the offsets are counted;
    a recomputed range sort could sample different bounds.
    """
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    fixed = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = (fixed.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.col("_offset") + local + 1).cast("bigint")))
    return numbered.drop("_part", "_offset", "_row_id")


def rank_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rows numbered 1..n within each group of ``keys`` in ``order``, for
    groups of any size.

    Unlike a window partitioned by the keys, a hot group is not sorted on one
    task: the rows are numbered globally in (keys, order) by ``number_rows``,
    which range-partitions and so splits a large group across tasks, and each
    row's rank is its position minus its group's first position.
    """
    numbered = number_rows(df, [F.col(k).asc() for k in keys] + list(order), "_pos")
    starts = numbered.groupBy(*keys).agg(F.min("_pos").alias("_start"))
    starts = starts.withColumnsRenamed({k: f"_g_{k}" for k in keys})
    joined = numbered.join(starts, [numbered[k].eqNullSafe(starts[f"_g_{k}"]) for k in keys])
    ranked = joined.withColumn(name, (F.col("_pos") - F.col("_start") + 1).cast("bigint"))
    return ranked.drop("_pos", "_start", *[f"_g_{k}" for k in keys])
