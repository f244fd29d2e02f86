"""User activity: posts and tags per author.

Users are counted per numeric id within a day and labelled '@' + the screen
name of their latest post that day; across days they are grouped by that
handle.  So a rename inside a day keeps the last name, a rename between days
splits the user, and two ids sharing a name merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import is_clean_tag_list, lower_all

def latest() -> Column:
    """Input order: a greater (seq_file, seq_line) is a later post."""
    return F.struct("seq_file", "seq_line")


def post_authors(posts: DataFrame) -> DataFrame:
    """(day, seq_file, seq_line, user_id, screen_name): posts with a numeric id and a name."""
    return (posts.where(F.col("user_id").isNotNull() & F.col("screen_name").isNotNull())
            .select("day", "seq_file", "seq_line", "user_id", "screen_name"))


def post_tag_sets(posts: DataFrame) -> DataFrame:
    """As ``post_authors`` with the post's distinct lower-cased tags in order of
    first appearance; posts with no tag or a tag without text are dropped."""
    clean = (F.col("user_id").isNotNull() & F.col("screen_name").isNotNull()
             & is_clean_tag_list(F.col("hashtags")) & (F.size("hashtags") > 0))
    return (posts.where(clean)
            .select("day", "seq_file", "seq_line", "user_id", "screen_name",
                    F.array_distinct(lower_all(F.col("hashtags"))).alias("hashtags")))


def daily_user_counts(posts: DataFrame) -> DataFrame:
    """(day, user_id, handle, times): posts per id and day with the latest handle.

    Posts are first counted per name and file, with numbers as the only
    values, so that they combine without a sort; the latest name is then
    picked from those few rows.
    """
    named = (post_authors(posts).groupBy("day", "user_id", "screen_name", "seq_file")
             .agg(F.count(F.lit(1)).alias("times"), F.max("seq_line").alias("seq_line")))
    return (named.groupBy("day", "user_id")
            .agg(F.sum("times").alias("times"), F.max_by("screen_name", latest()).alias("_name"))
            .select("day", "user_id", F.concat(F.lit("@"), "_name").alias("handle"), "times"))


def running_user_counts(posts: DataFrame) -> DataFrame:
    """As ``daily_user_counts``, in the single aggregation that an update-mode stream allows."""
    return (post_authors(posts)
            .groupBy("day", "user_id")
            .agg(F.count(F.lit(1)).alias("times"), F.max_by("screen_name", latest()).alias("_name"))
            .select("day", "user_id", F.concat(F.lit("@"), "_name").alias("handle"), "times"))


def user_counts(posts: DataFrame) -> DataFrame:
    """(handle, times): per-day per-id counts summed by handle."""
    return sum_by_handle(daily_user_counts(posts))


def sum_by_handle(daily: DataFrame) -> DataFrame:
    """(handle, times) of a (day, user_id, handle, times) frame."""
    return daily.groupBy("handle").agg(F.sum("times").cast("bigint").alias("times"))


def daily_user_hashtags(posts: DataFrame) -> DataFrame:
    """(day, user_id, handle, hashtags): distinct tags per id and day, sorted,
    labelled with the handle of that day's latest tagged post.

    Tags are exploded before grouping so the partial aggregate de-duplicates
    them per task; a group never holds more than its distinct tags.
    """
    tags = post_tag_sets(posts).select("day", "user_id", "screen_name", "seq_file", "seq_line",
                                       F.explode("hashtags").alias("tag"))
    return (tags.groupBy("day", "user_id")
            .agg(F.array_sort(F.collect_set("tag")).alias("hashtags"),
                 F.max_by("screen_name", latest()).alias("_name"))
            .select("day", "user_id", F.concat(F.lit("@"), "_name").alias("handle"), "hashtags"))


def user_hashtags(posts: DataFrame, distinct: bool = False) -> DataFrame:
    """(handle, hashtags): the per-day tag sets of each handle concatenated and
    sorted, so a tag repeats once per day (and id) it was used; ``distinct``
    gives a true set instead."""
    return concat_tag_lists(daily_user_hashtags(posts).select("handle", "hashtags"), distinct)


def concat_tag_lists(lists: DataFrame, distinct: bool = False) -> DataFrame:
    """(handle, hashtags) with all lists of a handle joined and sorted."""
    joined = F.flatten(F.collect_list("hashtags"))
    if distinct:
        joined = F.array_distinct(joined)
    return lists.groupBy("handle").agg(F.array_sort(joined).alias("hashtags"))
