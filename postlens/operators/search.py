"""Regular-expression search over stored results.

Patterns use Java regular-expression syntax and are unanchored unless they
anchor themselves ('ven' matches 'seven').  Tag and triplet searches
lower-case the term first, as stored tags are lower-case; note this also
turns classes such as \\D into \\d.  Handle searches are case-sensitive and
reject an empty term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.ordering import number_bounded, number_rows


def _require(pattern: str) -> None:
    if pattern is None or pattern == "":
        raise ValueError("an empty search pattern is not allowed")


def search_hashtags(profiles: DataFrame, pattern: str) -> DataFrame:
    """(position, hashtag, times, users): every profile whose tag matches the
    lower-cased pattern, numbered in tag order."""
    hits = profiles.where(F.col("hashtag").rlike(pattern.lower()))
    return number_rows(hits, [F.col("hashtag").asc()]).select("position", "hashtag", "times", "users")


def search_user_hashtags(lists: DataFrame, pattern: str) -> DataFrame:
    """(position, handle, hashtags): handles matching the case-sensitive
    pattern, numbered in handle order."""
    _require(pattern)
    hits = lists.where(F.col("handle").rlike(pattern))
    return number_rows(hits, [F.col("handle").asc()]).select("position", "handle", "hashtags")


def search_user_counts(counts: DataFrame, pattern: str) -> DataFrame:
    """(position, handle, times): handles matching the case-sensitive pattern,
    most active first."""
    _require(pattern)
    hits = counts.where(F.col("handle").rlike(pattern))
    order = [F.col("times").desc(), F.col("handle").asc()]
    return number_rows(hits, order).select("position", "handle", "times")


def search_triplets(top: DataFrame, pattern: str, limit: int = 21) -> DataFrame:
    """(position, triplet, times, users): the first ``limit`` top triplets in
    key order whose comma-joined text matches the lower-cased pattern (a
    match may span commas); not the most frequent ones."""
    hits = top.where(F.col("triplet").rlike(pattern.lower()))
    first = hits.orderBy("triplet").limit(limit)
    return number_bounded(first, [F.col("triplet").asc()]).select("position", "triplet", "times", "users")
