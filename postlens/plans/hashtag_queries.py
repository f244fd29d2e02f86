"""Hashtag reports: occurrences, authors, profiles, rankings, search, estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import approx, hashtags, search
from postlens.plans.archive_queries import posts
from postlens.plans.duckdb_sql import TAGS, base
from postlens.sources import archive

_TAGS = f"WITH {base()}, {TAGS}"

EXPLODE_HASHTAGS_SQL = f"{_TAGS} SELECT day, hashtag FROM tags"

HASHTAG_AUTHORS_SQL = f"{_TAGS} SELECT hashtag, screen_name FROM tags WHERE screen_name IS NOT NULL"

HASHTAG_COUNTS_SQL = f"""{_TAGS}
SELECT hashtag, count(*) AS times FROM tags WHERE screen_name IS NOT NULL GROUP BY hashtag"""

HASHTAG_USERS_SQL = f"""{_TAGS}
SELECT hashtag, list_sort(list(DISTINCT screen_name)) AS users FROM tags
WHERE screen_name IS NOT NULL GROUP BY hashtag"""

_PROFILES = f"""{_TAGS}, counts AS (
  SELECT hashtag, count(*) AS times FROM tags WHERE screen_name IS NOT NULL GROUP BY hashtag
), authors AS (
  SELECT hashtag, list_sort(list(DISTINCT screen_name)) AS users FROM tags
  WHERE screen_name IS NOT NULL GROUP BY hashtag
), profiles AS (
  SELECT coalesce(c.hashtag, a.hashtag) AS hashtag, c.times, a.users
  FROM counts c FULL JOIN authors a ON c.hashtag = a.hashtag
)"""

HASHTAG_PROFILES_SQL = f"{_PROFILES} SELECT hashtag, times, users FROM profiles"

SEARCH_HASHTAGS_SQL = f"""{_PROFILES}
SELECT row_number() OVER (ORDER BY hashtag) AS position, hashtag, times, users
FROM profiles WHERE regexp_matches(hashtag, 'ven')"""

TOP_HASHTAGS_SQL = f"""{_TAGS}, counts AS (SELECT hashtag, count(*) AS times FROM tags GROUP BY hashtag)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY times DESC, hashtag) AS rank, hashtag, times FROM counts
) WHERE rank <= 10000"""


def _by_day_sql(k: int) -> str:
    return f"""{_TAGS}, counts AS (SELECT day, hashtag, count(*) AS times FROM tags GROUP BY day, hashtag)
SELECT day, rank, hashtag, times FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY times DESC, hashtag) AS rank, hashtag, times
  FROM counts
) WHERE rank <= {k}"""


TOP_HASHTAGS_BY_DAY_SQL = _by_day_sql(1000)

DAILY_TOP_TEN_HASHTAGS_SQL = _by_day_sql(10)

RANK_SLICE_SQL = f"""SELECT * FROM ({_by_day_sql(1000)}) WHERE day = DATE '2020-03-03' AND rank BETWEEN 5 AND 9"""

RANK_SLICE_ALL_TIME_SQL = f"""SELECT * FROM ({TOP_HASHTAGS_SQL}) WHERE rank BETWEEN 5 AND 9"""


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence with its day."""
    return hashtags.explode_hashtags(posts(spark, tables_dir))


def hashtag_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence of an authored post, with the author."""
    return hashtags.hashtag_authors(posts(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per tag over authored posts."""
    return hashtags.hashtag_counts(posts(spark, tables_dir))


def hashtag_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per tag."""
    return hashtags.hashtag_users(posts(spark, tables_dir))


def hashtag_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and distinct authors per tag."""
    return hashtags.hashtag_profiles(posts(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10,000 most used tags over the whole archive."""
    return hashtags.top_hashtags(posts(spark, tables_dir), k=10000)


def top_hashtags_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 most used tags of each day."""
    return hashtags.top_hashtags_by_day(posts(spark, tables_dir), k=1000)


def daily_top_ten_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used tags of each day."""
    return hashtags.top_hashtags_by_day(posts(spark, tables_dir), k=10)


RANK_SLICE_DAY = dt.date(2020, 3, 3)


def rank_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks 5..9 of the 3 March 2020 ranking."""
    tweets = archive.read_table(spark, tables_dir, "tweets")
    ranked = hashtags.top_hashtags_by_day(archive.read_day_range(tweets, RANK_SLICE_DAY, RANK_SLICE_DAY), k=1000)
    return hashtags.rank_slice(ranked, 5, 9, RANK_SLICE_DAY)


def rank_slice_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks 5..9 of the all-time ranking (top 10,000 tags)."""
    return hashtags.rank_slice(hashtags.top_hashtags(posts(spark, tables_dir), k=10000), 5, 9)


def search_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag profiles whose tag matches 'VEN' (lower-cased to 'ven')."""
    return search.search_hashtags(hashtags.hashtag_profiles(posts(spark, tables_dir)), "VEN")


def approx_hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per tag."""
    return approx.approx_hashtag_reach(posts(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags holding at least 0.1% of all occurrences."""
    return approx.approx_top_hashtags(posts(spark, tables_dir), share=0.001)
