"""Authors whose new hashtags others took up after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.ordering import top_k
from postlens.operators.hashtags import tags_once


def trend_starters(posts: DataFrame, k: int = 1000) -> DataFrame:
    """(rank, user_id, handle, tags, followers, best_tag): the k authors whose new tags most others first used later.

    ``posts`` needs ``created_at`` besides.  Tags of the earliest day are left
    out, as they may be older.  Followers are counted hour by hour: those of
    later hours from totals, those of the same hour by rank, so that the authors
    of a popular tag are spread over tasks.
    """
    dated = posts.where(F.col("day").isNotNull())
    old = (tags_once(dated.where(F.col("day") == dated.agg(F.min("day")).scalar()))
           .select(F.explode("tags").alias("hashtag")).distinct())
    uses = (tags_once(dated.where("user_id is not null and created_at is not null"), "user_id", "created_at")
            .select("user_id", "created_at", F.explode("tags").alias("hashtag"))
            .groupBy("hashtag", "user_id").agg(F.min("created_at").alias("first"))
            .withColumn("hour", F.date_trunc("hour", "first")))
    later = Window.partitionBy("hashtag").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = (uses.groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("n")).join(old, "hashtag", "left_anti")
             .select("hashtag", "hour", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later")))
    within = Window.partitionBy("hashtag", "hour").orderBy(F.col("first").desc())
    followed = (uses.withColumn("same_hour", F.rank().over(within) - 1).join(hours, ["hashtag", "hour"])
                .select("user_id", "hashtag", (F.col("later") + F.col("same_hour")).alias("followers"))
                .where("followers > 0"))
    best = F.min(F.struct((-F.col("followers")).alias("less"), "hashtag")).getField("hashtag")
    authors = followed.groupBy("user_id").agg(F.count(F.lit(1)).alias("tags"), F.sum("followers").alias("followers"),
                                              best.alias("best_tag"))
    top = top_k(authors, [F.col("followers").desc(), F.col("user_id").asc()], k)
    names = (dated.where("screen_name is not null").join(top.select("user_id"), "user_id", "left_semi").groupBy("user_id")
             .agg(F.max_by("screen_name", F.struct("day", "seq_line", "seq_file")).alias("name")))
    return top.join(names, "user_id", "left").select(
        "rank", "user_id", F.concat(F.lit("@"), "name").alias("handle"), "tags", "followers", "best_tag")
