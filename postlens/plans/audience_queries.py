"""Audience reports: posts by language and country, shares and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.ordering import number_bounded
from postlens.operators import audience
from postlens.plans.archive_queries import posts
from postlens.plans.duckdb_sql import COUNTRY_POSTS, LANG_POSTS, base

POST_LANGUAGES_SQL = f"WITH {base()}, {LANG_POSTS} SELECT day, language FROM lang_posts"

POST_COUNTRIES_SQL = f"WITH {base()}, {COUNTRY_POSTS} SELECT day, country FROM country_posts"

_LANG_SHARES = f"""WITH {base()}, {LANG_POSTS}, counts AS (
  SELECT language, count(*) AS times FROM lang_posts GROUP BY language
), shares AS (
  SELECT language, times, (times / (SELECT sum(times) FROM counts)) * 100 AS share,
         (SELECT sum(times) FROM counts)::BIGINT AS total
  FROM counts
)"""

_COUNTRY_SHARES = f"""WITH {base()}, {COUNTRY_POSTS}, counts AS (
  SELECT country, count(*) AS times FROM country_posts GROUP BY country
), shares AS (
  SELECT country, times, (times / (SELECT sum(times) FROM counts)) * 100 AS share,
         (SELECT sum(times) FROM counts)::BIGINT AS total
  FROM counts
)"""

LANGUAGE_COUNTS_SQL = f"""{_LANG_SHARES}
SELECT row_number() OVER (ORDER BY times DESC, language) AS position, language, times FROM counts"""

COUNTRY_COUNTS_SQL = f"""{_COUNTRY_SHARES}
SELECT row_number() OVER (ORDER BY times DESC, country) AS position, country, times FROM counts"""

LANGUAGE_SHARES_SQL = f"{_LANG_SHARES} SELECT language, times, share, total FROM shares"

COUNTRY_SHARES_SQL = f"{_COUNTRY_SHARES} SELECT country, times, share, total FROM shares"

MIN_SHARE_LANGUAGES_SQL = f"{_LANG_SHARES} SELECT * FROM shares WHERE floor(share) >= floor(5.9)"

MIN_SHARE_COUNTRIES_SQL = f"{_COUNTRY_SHARES} SELECT * FROM shares WHERE floor(share) >= floor(2.5)"

TOP_LANGUAGES_SQL = f"""{_LANG_SHARES}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY times DESC, language) AS rank, language, times, share, total FROM shares
) WHERE rank <= 3 AND (SELECT count(*) FROM shares) >= 3"""

TOP_COUNTRIES_SQL = f"""{_COUNTRY_SHARES}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY times DESC, country) AS rank, country, times, share, total FROM shares
) WHERE rank <= 5 AND (SELECT count(*) FROM shares) >= 5"""


def post_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language name of each post with a recognised code."""
    return audience.post_languages(posts(spark, tables_dir))


def post_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lower-cased country of each located post."""
    return audience.post_countries(posts(spark, tables_dir))


def language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per recognised language, most frequent first.

    At most one row per code of the language table, so the numbering window
    is bounded by the table size.
    """
    counts = audience.language_counts(posts(spark, tables_dir))
    return number_bounded(counts, audience.by_count("language")).select("position", "language", "times")


def country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per lower-cased country, most frequent first."""
    return audience.served_by_count(audience.country_counts(posts(spark, tables_dir)), "country")


def language_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language with its share of recognised-language posts."""
    return audience.language_shares(posts(spark, tables_dir))


def country_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per country with its share of located posts."""
    return audience.country_shares(posts(spark, tables_dir))


def min_share_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages whose truncated share reaches 5 (threshold 5.9 truncated)."""
    return audience.min_share(audience.language_shares(posts(spark, tables_dir)), 5.9)


def min_share_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose truncated share reaches 2 (threshold 2.5 truncated)."""
    return audience.min_share(audience.country_shares(posts(spark, tables_dir)), 2.5)


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent languages with shares of the full total."""
    return audience.top_shares(audience.language_shares(posts(spark, tables_dir)), "language", 3, bounded=True)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent countries with shares of the full total."""
    return audience.top_shares(audience.country_shares(posts(spark, tables_dir)), "country", 5)
