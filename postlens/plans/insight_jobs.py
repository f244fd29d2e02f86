"""Jobs that look for patterns in the archive's clean posts: regions, topics, reach and trend starters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import approx, audience, cleaning, hashtags, starters, topics
from postlens.plans.archive_jobs import CLEAN_POSTS
from postlens.plans.archive_queries import posts, tweets
from postlens.plans.duckdb_sql import TAGS, java_lower
from postlens.sources import tables
from postlens.storage import fresh_location


def country_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts by country, those that name no place counted in their author's usual country, stored by country."""
    found = audience.country_audience(cleaning.clean_posts(tweets(spark, tables_dir)))
    return tables.write_table(found, fresh_location(spark, "country_audience"), sort_by=["country"])


def regional_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags that posts from each country use most beyond the tag's share everywhere, stored by country."""
    found = hashtags.regional_hashtags(cleaning.clean_posts(tweets(spark, tables_dir)))
    return tables.write_table(found, fresh_location(spark, "regional_hashtags"), sort_by=["country", "rank"])


def hashtag_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hashtags grouped into topics by the posts they share, stored by hashtag."""
    found = topics.hashtag_topics(cleaning.clean_posts(tweets(spark, tables_dir)))
    return tables.write_table(found, fresh_location(spark, "hashtag_topics"), sort_by=["hashtag"])


def trend_starters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 authors whose new hashtags most others took up after them, stored by author.

    The clean posts are stored first, as the ranking reads them several times.
    """
    path = fresh_location(spark, "trend_starters")
    clean = cleaning.clean_posts(tweets(spark, tables_dir), "created_at").select(
        "day", "seq_file", "seq_line", "user_id", "screen_name", "created_at", "hashtags")
    found = starters.trend_starters(tables.write_table(clean, f"{path}/posts"))
    return tables.write_table(found, f"{path}/ranking", sort_by=["user_id"])


def store_sketches(archive_posts: DataFrame, path: str) -> DataFrame:
    """Stores a sketch of each hashtag's authors for each day, in place of those days' earlier ones."""
    return tables.write_by_day(approx.author_sketches(archive_posts), path, sort_by=["hashtag"])


def weekly_reach(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Estimated authors of each hashtag in the week up to each day of first..last, from the store of sketches alone."""
    return approx.reach_by_day(tables.read_current(spark, path), first, last)


def hashtag_weekly_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many authors used each hashtag in the week up to each day of the archive, from stored daily sketches."""
    path = fresh_location(spark, "author_sketches")
    store_sketches(posts(spark, tables_dir), path)
    return weekly_reach(spark, path)


COUNTRY_AUDIENCE_JOB_SQL = f"""WITH {CLEAN_POSTS}, placed AS (
  SELECT user_id, {java_lower('country')} AS country FROM clean_rows
), usual AS (
  SELECT user_id, country FROM placed WHERE user_id IS NOT NULL AND country IS NOT NULL GROUP BY user_id, country
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country) = 1
), counted AS (
  SELECT coalesce(p.country, u.country) AS country, p.country IS NOT NULL AS located
  FROM placed p LEFT JOIN usual u USING (user_id)
)
SELECT country, count(*) FILTER (located) AS located, count(*) FILTER (NOT located) AS assigned, count(*) AS times,
       count(*) / (SELECT count(*) FROM placed) * 100 AS share
FROM counted GROUP BY country"""

CLEAN_TAGS = f"""{CLEAN_POSTS}, {TAGS}, uses AS (
  SELECT DISTINCT rid, t.hashtag, c.day, c.user_id, {java_lower('c.country')} AS country
  FROM tags t JOIN clean_rows c USING (rid)
)"""

REGIONAL_HASHTAGS_JOB_SQL = f"""WITH {CLEAN_TAGS}, here AS (
  SELECT country, hashtag, count(*) AS times FROM uses WHERE country IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT *, sum(times) OVER (PARTITION BY country) * sum(times) OVER (PARTITION BY hashtag) AS share,
         sum(times) OVER () AS everything
  FROM here
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY times * everything - share DESC, hashtag) AS rank,
       hashtag, times, share / everything AS expected, (times * everything - share) / everything AS excess
FROM compared WHERE times * everything > share QUALIFY rank <= 10"""

HASHTAG_TOPICS_JOB_SQL = f"""WITH RECURSIVE {CLEAN_TAGS}, used AS (
  SELECT hashtag, count(*) AS posts FROM uses GROUP BY hashtag
), pairs AS (
  SELECT a.hashtag, b.hashtag AS other, count(*) AS n
  FROM uses a JOIN uses b ON a.rid = b.rid AND a.hashtag <> b.hashtag GROUP BY ALL
), near AS (
  SELECT p.hashtag, p.other AS nearest, n / (a.posts + b.posts - n) AS overlap
  FROM pairs p JOIN used a ON a.hashtag = p.hashtag JOIN used b ON b.hashtag = p.other
  QUALIFY row_number() OVER (PARTITION BY p.hashtag ORDER BY overlap DESC, p.other) = 1
), links AS (
  SELECT hashtag AS a, nearest AS b FROM near UNION SELECT nearest, hashtag FROM near
), reached AS (
  SELECT hashtag, hashtag AS member FROM used UNION SELECT r.hashtag, l.b FROM reached r JOIN links l ON l.a = r.member
)
SELECT r.hashtag, first(r.member ORDER BY m.posts DESC, r.member) AS topic, any_value(n.nearest) AS nearest,
       any_value(n.overlap) AS overlap, any_value(u.posts) AS posts
FROM reached r JOIN used m ON m.hashtag = r.member JOIN used u ON u.hashtag = r.hashtag
LEFT JOIN near n ON n.hashtag = r.hashtag GROUP BY r.hashtag"""

TREND_STARTERS_JOB_SQL = f"""WITH {CLEAN_TAGS}, times AS (
  SELECT row_number() OVER () AS rid, created_at FROM tweets
), firsts AS (
  SELECT hashtag, user_id, min(created_at) AS began FROM uses JOIN times USING (rid)
  WHERE day IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND hashtag NOT IN (
    SELECT hashtag FROM uses WHERE day = (SELECT min(day) FROM clean_rows))
  GROUP BY ALL
), followed AS (
  SELECT user_id, hashtag, count(*) OVER (PARTITION BY hashtag) - count(*) OVER (PARTITION BY hashtag ORDER BY began) AS n
  FROM firsts
), authors AS (
  SELECT user_id, count(*) AS tags, sum(n)::BIGINT AS followers, first(hashtag ORDER BY n DESC, hashtag) AS best_tag
  FROM followed WHERE n > 0 GROUP BY user_id
), names AS (
  SELECT user_id, '@' || last(screen_name ORDER BY day, line_no) AS handle FROM clean_rows
  WHERE day IS NOT NULL AND screen_name IS NOT NULL GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY followers DESC, user_id) AS rank, user_id, handle, tags, followers, best_tag
FROM authors LEFT JOIN names USING (user_id) QUALIFY rank <= 1000"""
