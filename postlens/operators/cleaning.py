"""Posts without copies and without those that their authors deleted, and the names that accounts used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.ordering import rank_within
from postlens.sources.archive import POSTS_COLUMNS, read_posts

CLEAN_COLUMNS = ["day", "seq_file", "seq_line", "post_id", *POSTS_COLUMNS[3:]]
BLOCK_LINES = 100_000


def is_notice() -> Column:
    """Whether a row of the decoded archive is a deletion notice rather than a post."""
    return F.col("delete").isNotNull()


def deleted_ids(tweets: DataFrame) -> DataFrame:
    """(post_id): ids of the posts that any deletion notice names."""
    return tweets.where(is_notice()).select(F.col("delete.status.id_str").alias("post_id")).where(
        "post_id is not null").distinct()


def clean_posts(tweets: DataFrame, *others: str) -> DataFrame:
    """Canonical posts with their ``post_id``, each id once, and none that a notice names.

    Of a post's copies the one archived first stays: by day, files without a
    day last, then by file and line.  A post without an id only loses exact
    repeats of its row.  Each task passes on one copy of a post at most.
    ``others`` names columns of ``tweets`` to keep besides.
    """
    rows = read_posts(tweets.where(~is_notice()), "id_str", *others).withColumnRenamed("id_str", "post_id")
    order = [F.col("day").asc_nulls_last(), F.col("seq_file"), F.col("seq_line")]
    named = rows.where("post_id is not null").join(deleted_ids(tweets), "post_id", "left_anti")
    once = rank_within(named, ["post_id"], order, "_copy", 1)
    # Rows without an id are told apart by their place, so that they don't meet in one group.
    nameless = rank_within(rows.where("post_id is null"), ["seq_file", "seq_line"], order, "_copy", 1)
    return once.select(*CLEAN_COLUMNS, *others).unionByName(nameless.select(*CLEAN_COLUMNS, *others))


def dropped_rows(tweets: DataFrame, kept: int) -> dict[str, int]:
    """How many rows ``clean_posts`` left out as notices, deleted posts and copies, if it kept ``kept``."""
    total, notices = tweets.agg(F.count(F.lit(1)), F.count_if(is_notice())).first()
    posts = tweets.where(~is_notice() & F.col("id_str").isNotNull()).select(F.col("id_str").alias("post_id"))
    deleted = posts.join(deleted_ids(tweets), "post_id", "left_semi").count()
    return {"notice": notices, "deleted": deleted, "copy": total - notices - deleted - kept}


def account_history(posts: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(user_id, position, handle, first_day, last_day, posts): stretches of posts under one handle, for each account.

    Posts go by day and line and need a day, an id and a name.  Stretches are
    found within blocks of ``block_lines`` lines of a file first, so that the
    posts of a busy account are spread over tasks; blocks are then joined.
    """
    named = posts.where("day is not null and user_id is not null and screen_name is not null").select(
        "user_id", "day", "seq_line", F.col("screen_name").alias("name"),
        F.floor(F.col("seq_line") / block_lines).alias("block"))
    block = Window.partitionBy("user_id", "day", "block").orderBy("seq_line")
    within = (_stretches(named, block).groupBy("user_id", "day", "block", "stretch", "name")
              .agg(F.min("seq_line").alias("seq_line"), F.count(F.lit(1)).alias("posts")))
    joined = _stretches(within, Window.partitionBy("user_id").orderBy("day", "seq_line"))
    return joined.groupBy("user_id", "stretch", "name").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("posts").alias("posts")).select(
        "user_id", F.col("stretch").alias("position"), F.concat(F.lit("@"), "name").alias("handle"), "first_day",
        "last_day", "posts")


def _stretches(rows: DataFrame, order) -> DataFrame:
    """Adds ``stretch``, the number of the longest run of rows with one name that the row lies in."""
    new = F.coalesce(F.col("name") != F.lag("name").over(order), F.lit(True))
    marked = rows.withColumn("_new", new.cast("bigint"))
    return marked.withColumn("stretch", F.sum("_new").over(order)).drop("_new")
