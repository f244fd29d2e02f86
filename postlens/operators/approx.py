"""Approximate answers in bounded memory.

* ``approx_hashtag_reach``: distinct authors per tag from HyperLogLog
  sketches, which merge across tasks in bounded memory instead of gathering
  author lists of popular tags.
* ``approx_top_hashtags``: heavy hitters found with a frequent-items sketch
  (``approx_top_k``) and then counted exactly for those candidates only.
* ``author_sketches`` keeps such a sketch for each tag and day, from which
  ``reach_by_day`` answers for any span of days without the posts.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import first_null_cut, lower_all
from postlens.operators.hashtags import explode_hashtags, hashtag_authors

#: Most items that approx_top_k tracks.
LARGEST_SKETCH = 1_000_000


def approx_hashtag_reach(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(hashtag, reach): estimated distinct screen names per tag.

    Each tag keeps a HyperLogLog sketch of 2^lg_config_k slots (relative
    error about 1.04 / 2^(lg_config_k / 2), 0.8% at the default), but a
    sketch stays a short list while its tag has few authors, so the long tail
    of rare tags costs little memory; sketches merge across tasks.
    """
    sketch = F.hll_sketch_agg("screen_name", lg_config_k)
    return (hashtag_authors(posts).groupBy("hashtag")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("reach")))


def author_sketches(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(day, hashtag, authors): a sketch of the screen names that used each tag on each day.

    Each day with any named post has a row without a tag besides, which tells
    later readers that the day was counted.  Posts without a day are left out.
    """
    named = posts.where("day is not null and screen_name is not null")
    tags = named.select("day", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(
        lower_all(first_null_cut(F.col("hashtags"))), F.array().cast("array<string>")))).alias("hashtag"), "screen_name")
    return tags.groupBy("day", "hashtag").agg(
        F.hll_sketch_agg(F.when(F.col("hashtag").isNotNull(), F.col("screen_name")), lg_config_k).alias("authors"))


def reach_by_day(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                 span: int = 7) -> DataFrame:
    """(day, hashtag, reach): estimated authors of each tag in the ``span`` days that end with each day.

    Covers every calendar day of first..last, by default all from the first
    stored day to the last one.
    """
    if span < 1 or (first and last and first > last):
        raise ValueError(f"no days in {first}..{last} with a span of {span}")
    if last:
        sketches = sketches.where(F.col("day") <= F.lit(last))
    if first:
        sketches = sketches.where(F.col("day") > F.lit(first - dt.timedelta(days=span)))
    end = F.lit(last) if last else sketches.agg(F.max("day")).scalar()
    days = F.sequence(F.greatest("day", F.lit(first)), F.least(F.date_add("day", span - 1), end))
    spread = sketches.where("hashtag is not null").select(F.explode(days).alias("day"), "hashtag", "authors")
    return spread.groupBy("day", "hashtag").agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("reach"))


def approx_top_hashtags(posts: DataFrame, share: float = 0.001) -> DataFrame:
    """(hashtag, times): every tag holding at least ``share`` of all tag
    occurrences, with its count.

    Pass one merges per-task frequent-items sketches and keeps the best
    estimates, counting all occurrences on the way.  The sketch has 32 / share
    slots, which keeps its error under a quarter of the threshold, and so few
    tags reach half the threshold that 4 / share candidates hold them all.
    Pass two counts the candidates exactly and applies the threshold to the
    exact counts.  A share too small for Spark's largest sketch is an error.
    """
    if not 32 / LARGEST_SKETCH <= share <= 1:
        raise ValueError(f"share must lie in [{32 / LARGEST_SKETCH}, 1], got {share}")
    candidates, tracked = math.ceil(4 / share), math.ceil(32 / share)
    tags = explode_hashtags(posts).select("hashtag")
    sketch = tags.agg(F.expr(f"approx_top_k(hashtag, {candidates}, {tracked})").alias("top"),
                      F.count(F.lit(1)).alias("total"))
    heavy = sketch.select(F.explode("top").alias("e"), "total").select(F.col("e.item").alias("hashtag"), "total")
    counts = tags.join(heavy, "hashtag").groupBy("hashtag", "total").agg(F.count(F.lit(1)).alias("times"))
    return (counts.where(F.col("times") >= F.col("total") * F.lit(share))
            .select("hashtag", F.col("times").cast("double").alias("times")))
