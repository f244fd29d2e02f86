"""Folding new results into stored ones.

Only bag union occurs, always followed by one re-aggregation on the key, so
merging costs a single shuffle however many inputs are folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.users import concat_tag_lists


def merge_counts(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """(key, times): counts of several frames added per key (a missing side counts 0)."""
    union = frames[0].select(key, "times")
    for frame in frames[1:]:
        union = union.unionByName(frame.select(key, "times"))
    return union.groupBy(key).agg(F.sum("times").cast("bigint").alias("times"))


def merge_tag_lists(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """(handle, hashtags): tag lists of several frames concatenated per handle and sorted."""
    union = frames[0].select("handle", "hashtags")
    for frame in frames[1:]:
        union = union.unionByName(frame.select("handle", "hashtags"))
    return concat_tag_lists(union, distinct)


def upsert_result(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Keyed upsert: a key in ``updates`` takes its new values; other keys,
    columns only ``existing`` has, and values that are null in ``updates``
    keep what is stored."""
    shared = [c for c in updates.columns if c != key and c in existing.columns]
    only_old = [c for c in existing.columns if c != key and c not in updates.columns]
    only_new = [c for c in updates.columns if c != key and c not in existing.columns]
    old = existing.select(key, *[F.col(c).alias(f"_old_{c}") for c in shared + only_old])
    new = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in shared + only_new])
    joined = old.join(new, key, "full")
    picked = [F.coalesce(f"_new_{c}", f"_old_{c}").alias(c) for c in shared]
    return joined.select(key, *picked, *[F.col(f"_old_{c}").alias(c) for c in only_old],
                         *[F.col(f"_new_{c}").alias(c) for c in only_new])
