"""Topics: hashtags grouped by the posts that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.hashtags import both_ways, tag_pairs


def hashtag_topics(posts: DataFrame) -> DataFrame:
    """(hashtag, topic, nearest, overlap, posts): every tag with its nearest tag and the topic that such links make.

    ``overlap`` of two tags is the share of posts with both among those with
    either.  ``nearest`` is the tag with the largest one, ties by name.  A topic
    is named by its tag with most posts.  A tag that never stands beside
    another is a topic of its own.
    """
    pairs = tag_pairs(posts).checkpoint()
    used = pairs.where("low = high").select(F.col("low").alias("hashtag"), F.col("together").alias("posts"))
    either = (pairs.where("low != high").join(used.select(F.col("hashtag").alias("low"), F.col("posts").alias("a")), "low")
              .join(used.select(F.col("hashtag").alias("high"), F.col("posts").alias("b")), "high")
              .withColumn("overlap", F.col("together") / (F.col("a") + F.col("b") - F.col("together"))))
    best = both_ways(either, "overlap").groupBy("hashtag").agg(
        F.min(F.struct((-F.col("overlap")).alias("less"), "related")).alias("best"))
    tags = used.join(best, "hashtag", "left").select(
        "hashtag", "posts", F.col("best.related").alias("nearest"), (-F.col("best.less")).alias("overlap")).checkpoint()
    rooted = tags.join(roots(tags), "hashtag")
    names = rooted.groupBy("root").agg(
        F.min(F.struct((-F.col("posts")).alias("less"), "hashtag")).getField("hashtag").alias("topic"))
    return rooted.join(names, "root").select("hashtag", "topic", "nearest", "overlap", "posts")


def roots(tags: DataFrame) -> DataFrame:
    """(hashtag, root): one tag for each set of tags that hang together by their ``nearest``.

    Overlaps never fall along a chain of nearest tags, and ties go by name, so
    each chain ends in two tags that are nearest to each other.  The lesser of
    them is the root.  Every step doubles how far a tag looks up its chain; tags
    that see their root take no further part.
    """
    links = tags.select("hashtag", F.coalesce("nearest", "hashtag").alias("up"))
    back = links.select(F.col("hashtag").alias("up"), F.col("up").alias("next"))
    is_root = (F.col("next") == F.col("hashtag")) & (F.col("hashtag") <= F.col("up"))
    links = links.join(back, "up").select(
        "hashtag", F.when(is_root, F.col("hashtag")).otherwise(F.col("up")).alias("up")).checkpoint()
    found = links.where("hashtag = up")
    open_links = links.where("hashtag != up")
    while not open_links.isEmpty():
        ends = found.select(F.col("hashtag").alias("up"), F.col("up").alias("next"), F.lit(True).alias("done"))
        middle = open_links.select(F.col("hashtag").alias("up"), F.col("up").alias("next"), F.lit(False).alias("done"))
        step = open_links.join(ends.unionByName(middle), "up").select("hashtag", F.col("next").alias("up"), "done").checkpoint()
        found = found.unionByName(step.where("done").drop("done"))
        open_links = step.where("not done").drop("done")
    return found.withColumnRenamed("up", "root")
