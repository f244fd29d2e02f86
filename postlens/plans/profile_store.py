"""A lasting store of hashtag profiles, kept as text cells and changed by separate loads.

The store starts from cells that an earlier system exported.  Each load sets one
column for the tags it found; all other cells keep their text.  A load that is
repeated changes nothing, and loads of different columns may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import hashtags
from postlens.plans.archive_queries import posts
from postlens.plans.hashtag_queries import HASHTAG_COUNTS_SQL, HASHTAG_USERS_SQL
from postlens.sources import archive, cells, tables
from postlens.storage import fresh_location

HASHTAG_PROFILE_STORE_JOB_SQL = f"""WITH counts AS ({HASHTAG_COUNTS_SQL}), users AS ({HASHTAG_USERS_SQL}), new AS (
  SELECT hashtag AS row_key, 'hashtags:times' AS column_name, CAST(times AS VARCHAR) AS value FROM counts
  UNION ALL
  SELECT hashtag, 'hashtags:users', CAST(to_json(users) AS VARCHAR) FROM users
), stored AS (
  SELECT row_key, column_name, arg_max(value, version) AS value
  FROM result_cells WHERE table_name = 'hashtag_profiles' GROUP BY ALL
)
SELECT * FROM new
UNION ALL
SELECT * FROM stored ANTI JOIN new USING (row_key, column_name)"""

TABLE = "hashtag_profiles"
TIMES, USERS = "hashtags:times", "hashtags:users"


def open_store(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Fills the store at ``path`` with the exported cells, unless it is there already."""
    if not tables.is_stored(spark, path):
        exported = cells.read_result(archive.read_table(spark, tables_dir, "result_cells"), TABLE)
        tables.write_parts(exported, path, "column_name", ["column_name"], sort_by=["row_key"])


def load_column(values: DataFrame, column: str, path: str) -> DataFrame:
    """Sets one column of the store from (row_key, value) and returns these values as stored.

    The values are stored by themselves first, so they are computed once; then
    the column is written anew, with its old cells of other keys.
    """
    spark = values.sparkSession
    new = tables.write_table(values.select("row_key", "value"), f"{path}/loads/{column.replace(':', '_')}", ["row_key"])
    old = tables.read_current(spark, path).where(F.col("column_name") == column).join(new, "row_key", "left_anti")
    merged = new.withColumn("column_name", F.lit(column)).unionByName(old)
    tables.write_parts(merged.select("row_key", "column_name", "value"), path, "column_name", ["column_name"], ["row_key"])
    return new


def load_counts(archive_posts: DataFrame, path: str) -> DataFrame:
    """Sets the occurrences of each tag; returns (hashtag, times) as stored."""
    counts = hashtags.hashtag_counts(archive_posts)
    stored = load_column(counts.select(F.col("hashtag").alias("row_key"), F.col("times").cast("string").alias("value")),
                         TIMES, path)
    return stored.select(F.col("row_key").alias("hashtag"), F.col("value").cast("bigint").alias("times"))


def load_users(archive_posts: DataFrame, path: str) -> DataFrame:
    """Sets the authors of each tag, as a JSON array; returns (hashtag, users) as stored."""
    authors = hashtags.hashtag_users(archive_posts)
    stored = load_column(authors.select(F.col("hashtag").alias("row_key"), F.to_json("users").alias("value")), USERS, path)
    return stored.select(F.col("row_key").alias("hashtag"), F.from_json("value", "array<string>").alias("users"))


LOADS = {"counts": load_counts, "users": load_users}


def load(spark: SparkSession, tables_dir: str, path: str, name: str) -> DataFrame:
    """One run of a load, ``counts`` or ``users``, on the store at ``path``; returns what it set."""
    open_store(spark, tables_dir, path)
    return LOADS[name](posts(spark, tables_dir), path)


def hashtag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag counts of authored posts, loaded into a profile store of their own."""
    return load(spark, tables_dir, fresh_location(spark, TABLE), "counts")


def hashtag_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per tag, loaded into a profile store of their own."""
    return load(spark, tables_dir, fresh_location(spark, TABLE), "users")


def hashtag_profile_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cells of one profile store after both loads."""
    path = fresh_location(spark, TABLE)
    for name in LOADS:
        load(spark, tables_dir, path, name)
    return tables.read_current(spark, path).select("row_key", "column_name", "value")
