"""User activity reports: posts and tags per author and handle, and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import search, users
from postlens.plans.archive_queries import posts
from postlens.plans.duckdb_sql import CLEAN, TAG_DAILY, USER_DAILY, base

POST_AUTHORS_SQL = f"""WITH {base()}
SELECT day, source_file AS seq_file, line_no AS seq_line, user_id, screen_name
FROM base WHERE user_id IS NOT NULL AND screen_name IS NOT NULL"""

POST_TAG_SETS_SQL = f"""WITH {base()}, {CLEAN}, firsts AS (
  SELECT rid, hashtag, min(i) AS i FROM clean WHERE user_id IS NOT NULL GROUP BY rid, hashtag
)
SELECT p.day, p.source_file AS seq_file, p.line_no AS seq_line, p.user_id, p.screen_name,
       list(f.hashtag ORDER BY f.i) AS hashtags
FROM clean_posts p JOIN firsts f USING (rid)
WHERE p.user_id IS NOT NULL
GROUP BY p.rid, p.day, p.source_file, p.line_no, p.user_id, p.screen_name"""

DAILY_USER_COUNTS_SQL = f"WITH {base()}, {USER_DAILY} SELECT day, user_id, handle, times FROM user_daily"

_USER_COUNTS = f"""WITH {base()}, {USER_DAILY}, user_totals AS (
  SELECT handle, sum(times)::BIGINT AS times FROM user_daily GROUP BY handle
)"""

USER_COUNTS_SQL = f"{_USER_COUNTS} SELECT handle, times FROM user_totals"

SEARCH_USER_COUNTS_SQL = f"""{_USER_COUNTS}
SELECT row_number() OVER (ORDER BY times DESC, handle) AS position, handle, times
FROM user_totals WHERE regexp_matches(handle, 'bo')"""

DAILY_USER_HASHTAGS_SQL = f"WITH {base()}, {TAG_DAILY} SELECT day, user_id, handle, hashtags FROM tag_daily"

_USER_HASHTAGS = f"""WITH {base()}, {TAG_DAILY}, user_tags AS (
  SELECT handle, list_sort(flatten(list(hashtags))) AS hashtags FROM tag_daily GROUP BY handle
)"""

USER_HASHTAGS_SQL = f"{_USER_HASHTAGS} SELECT handle, hashtags FROM user_tags"

USER_HASHTAG_SETS_SQL = f"SELECT handle, list_sort(list_distinct(hashtags)) AS hashtags FROM ({USER_HASHTAGS_SQL})"

SEARCH_USER_HASHTAGS_SQL = f"""{_USER_HASHTAGS}
SELECT row_number() OVER (ORDER BY handle) AS position, handle, hashtags
FROM user_tags WHERE regexp_matches(handle, '^@[A-Z]')"""


def post_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with a numeric author id and a screen name."""
    return users.post_authors(posts(spark, tables_dir))


def post_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authored posts with a clean tag list and their distinct tags."""
    return users.post_tag_sets(posts(spark, tables_dir))


def daily_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author id and day with the day's latest handle."""
    return users.daily_user_counts(posts(spark, tables_dir))


def user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per handle."""
    return users.user_counts(posts(spark, tables_dir))


def daily_user_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tags per author id and day."""
    return users.daily_user_hashtags(posts(spark, tables_dir))


def user_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags per handle, once per day of use."""
    return users.user_hashtags(posts(spark, tables_dir))


def user_hashtag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different tags of each handle, each once."""
    return users.user_hashtags(posts(spark, tables_dir), distinct=True)


def search_user_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag lists of handles whose name starts with an upper-case ASCII letter."""
    return search.search_user_hashtags(users.user_hashtags(posts(spark, tables_dir)), "^@[A-Z]")


def search_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts of handles containing 'bo', most active first."""
    return search.search_user_counts(users.user_counts(posts(spark, tables_dir)), "bo")
