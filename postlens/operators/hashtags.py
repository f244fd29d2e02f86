"""Hashtag operators: occurrences, authors, counts, rankings.

Tags come from the post's hashtag entities, never its text.  A tag is
lower-cased; repeats within a post count; at the first tag without text the
list ends (earlier tags are kept, later ones lost).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import first_null_cut, lower_all
from postlens.functions.ordering import rank_within, top_k

def by_count() -> list:
    """Most occurrences first, ties by hashtag ascending (code point order)."""
    return [F.col("times").desc(), F.col("hashtag").asc()]


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """(day, hashtag): one row per tag occurrence; no author needed."""
    return (posts
            .select("day", F.explode(first_null_cut(F.col("hashtags"))).alias("hashtag"))
            .select("day", F.lower("hashtag").alias("hashtag")))


def hashtag_authors(posts: DataFrame) -> DataFrame:
    """(hashtag, screen_name): one row per tag occurrence of a post with a screen name."""
    return (posts.where(F.col("screen_name").isNotNull())
            .select(F.explode(first_null_cut(F.col("hashtags"))).alias("hashtag"), "screen_name")
            .select(F.lower("hashtag").alias("hashtag"), "screen_name"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """(hashtag, times): occurrences per tag over posts that have a screen name.

    Map-side partial aggregation means a hot tag sends one row per task
    through the shuffle, not one per occurrence.
    """
    return hashtag_authors(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("times"))


def hashtag_users(posts: DataFrame) -> DataFrame:
    """(hashtag, users): distinct screen names per tag, sorted by code point.

    Pairs are de-duplicated on (hashtag, screen_name) first, which spreads a
    popular tag over many tasks; only its distinct authors are then gathered.
    For popular tags at scale prefer ``approx_hashtag_reach`` or the long form
    ``hashtag_authors``.
    """
    pairs = hashtag_authors(posts).distinct()
    return pairs.groupBy("hashtag").agg(F.array_sort(F.collect_list("screen_name")).alias("users"))


def hashtag_profiles(posts: DataFrame) -> DataFrame:
    """(hashtag, times, users): counts and distinct authors joined by tag.

    Both sides come from the same rows, so they are computed together rather
    than joined: occurrences are counted per (hashtag, author), which spreads
    a popular tag over many tasks, then summed per tag while its distinct
    authors are gathered.
    """
    per_author = hashtag_authors(posts).groupBy("hashtag", "screen_name").agg(F.count(F.lit(1)).alias("n"))
    return per_author.groupBy("hashtag").agg(
        F.sum("n").alias("times"),
        F.array_sort(F.collect_list("screen_name")).alias("users"),
    )


def join_profiles(counts: DataFrame, authors: DataFrame) -> DataFrame:
    """(hashtag, times, users) of separately computed or stored (hashtag,
    times) and (hashtag, users): a full join, null where a side lacks the tag."""
    return counts.join(authors, "hashtag", "full").select("hashtag", "times", "users")


def tag_occurrence_counts(posts: DataFrame) -> DataFrame:
    """(hashtag, times) over all posts, authored or not."""
    return explode_hashtags(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("times"))


def top_hashtags(posts: DataFrame, k: int = 10000) -> DataFrame:
    """(rank, hashtag, times): the k most used tags over the whole input.

    Ties are broken by hashtag ascending, so the cut is deterministic.
    """
    ranked = top_k(tag_occurrence_counts(posts), by_count(), k)
    return ranked.select("rank", "hashtag", "times")


def top_hashtags_by_day(posts: DataFrame, k: int = 1000) -> DataFrame:
    """(day, rank, hashtag, times): the k most used tags of each day.

    Posts of files without a day form one group with a null day.  Spark
    limits each day's candidates to k before the shuffle on day
    (WindowGroupLimit), up to the k that Spark's setting for it allows, so a
    day's final ranking sees at most k rows per task.
    """
    counts = explode_hashtags(posts).groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("times"))
    return rank_days(counts, k)


def trending_hashtags(posts: DataFrame, k: int = 100) -> DataFrame:
    """(day, rank, hashtag, times, previous, rise): for each day, the k tags whose use rose most since the day before.

    Only tags that rose have rows.  A day has none unless there are posts of the
    calendar day before, with or without tags.  Each count stands for its own
    day and, as ``previous``, for the next, so that one grouping compares them.
    """
    counts = (explode_hashtags(posts.where(F.col("day").isNotNull())).groupBy("day", "hashtag")
              .agg(F.count(F.lit(1)).alias("times")))
    nothing = F.lit(0).cast("bigint")
    both = counts.select("day", "hashtag", "times", nothing.alias("previous")).unionByName(
        counts.select(F.date_add("day", 1).alias("day"), "hashtag", nothing.alias("times"), F.col("times").alias("previous")))
    rises = (both.groupBy("day", "hashtag").agg(F.sum("times").alias("times"), F.sum("previous").alias("previous"))
             .withColumn("rise", F.col("times") - F.col("previous")).where("rise > 0"))
    compared = posts.select(F.date_add("day", 1).alias("day")).distinct()
    order = [F.col("rise").desc(), F.col("hashtag").asc()]
    return rank_within(rises.join(compared, "day", "left_semi"), ["day"], order, "rank", k).select(
        "day", "rank", "hashtag", "times", "previous", "rise")


def tags_once(posts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the array ``tags`` of each post: its lower-cased tags, each once."""
    return posts.select(*columns, F.array_distinct(lower_all(first_null_cut(F.col("hashtags")))).alias("tags"))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """(low, high, together): how many posts carry both of two tags, low <= high; a tag with itself gives its posts."""
    first = tags_once(posts).select("tags", F.explode("tags").alias("low"))
    return (first.select("low", F.explode(F.filter("tags", lambda t: t >= F.col("low"))).alias("high"))
            .groupBy("low", "high").agg(F.count(F.lit(1)).alias("together")))


def both_ways(pairs: DataFrame, *columns: str) -> DataFrame:
    """(hashtag, related) and ``columns`` of each pair of different tags, in either order."""
    ways = F.explode(F.array(F.struct(F.col("low").alias("hashtag"), F.col("high").alias("related")),
                             F.struct(F.col("high").alias("hashtag"), F.col("low").alias("related"))))
    return pairs.where("low != high").select(ways.alias("way"), *columns).select("way.*", *columns)


def related_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """(hashtag, rank, related, together, posts, share): the k tags most often used in the same posts as each tag.

    A tag counts once for each post.  Pairs are counted in one direction, with
    the tag alone as a pair with itself, and spread by both tags.  Of a popular
    tag's pairs, each task passes on its k best only.
    """
    pairs = tag_pairs(posts)
    ranked = rank_within(both_ways(pairs, "together"), ["hashtag"],
                         [F.col("together").desc(), F.col("related").asc()], "rank", k)
    alone = pairs.where("low = high").select(F.col("low").alias("hashtag"), F.col("together").alias("posts"))
    return ranked.join(alone, "hashtag").select("hashtag", "rank", "related", "together", "posts",
                                                (F.col("together") / F.col("posts")).alias("share"))


def regional_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """(country, rank, hashtag, times, expected, excess): the k tags that posts from a country use most beyond the rest.

    A tag counts once for each post that names a country.  ``expected`` is what
    the country would use of the tag if it had the tag's share of all uses.
    Excesses are compared as whole numbers, multiplied by all uses.
    """
    uses = (tags_once(posts.where(F.col("country").isNotNull()), F.lower("country").alias("country"))
            .select("country", F.explode("tags").alias("hashtag"))
            .groupBy("country", "hashtag").agg(F.count(F.lit(1)).alias("times")))
    by_country = uses.groupBy("country").agg(F.sum("times").cast("decimal(18,0)").alias("local"))
    by_tag = uses.groupBy("hashtag").agg(F.sum("times").cast("decimal(18,0)").alias("everywhere"))
    total = by_country.agg(F.sum("local").cast("decimal(18,0)")).scalar()
    share = F.col("local") * F.col("everywhere")
    scaled = (uses.join(by_country, "country").join(by_tag, "hashtag").withColumn("total", total)
              .withColumn("share", share)
              .withColumn("above", F.col("times").cast("decimal(18,0)") * F.col("total") - F.col("share")))
    ranked = rank_within(scaled.where("above > 0"), ["country"], [F.col("above").desc(), F.col("hashtag").asc()], "rank", k)
    return ranked.select("country", "rank", "hashtag", "times",
                         *((F.col(part).cast("double") / F.col("total").cast("double")).alias(name)
                           for part, name in (("share", "expected"), ("above", "excess"))))


def rank_days(counts: DataFrame, k: int) -> DataFrame:
    """(day, rank, hashtag, times): the first k of each day of (day, hashtag, times)."""
    return rank_within(counts, ["day"], by_count(), "rank", k).select("day", "rank", "hashtag", "times")


def rank_slice(ranked: DataFrame, start: int = 1, end: int = 10, day: dt.date | None = None) -> DataFrame:
    """Ranks start..end inclusive of a stored ranking, of one day when the
    ranking has a day column and a day is given.  Only existing rows return;
    on a table partitioned by day the day filter prunes partitions."""
    if start > end:
        raise ValueError(f"empty slice: start {start} is after end {end}")
    rows = ranked.where(F.col("rank").between(start, end))
    if day is not None:
        rows = rows.where(F.col("day") == F.lit(day))
    return rows
