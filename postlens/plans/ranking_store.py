"""The stored daily hashtag ranking: writing it, serving slices of it, and the tags on the rise."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import hashtags
from postlens.plans.archive_queries import posts, tweets
from postlens.plans.duckdb_sql import TAGS, base, id_of, latest_cells
from postlens.sources import archive, cells, tables
from postlens.storage import fresh_location

WRITE_RANKING_SQL = f"""WITH {latest_cells('daily_rankings')}, stored AS (
  SELECT TRY_CAST(regexp_extract(row_key, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]+)$', 1) AS DATE) AS day,
         TRY_CAST(regexp_extract(row_key, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-([0-9]+)$', 2) AS BIGINT) + 1 AS rank,
         max(value) FILTER (WHERE column_name = 'hashtags:hashtag') AS hashtag,
         {id_of("max(value) FILTER (WHERE column_name = 'hashtags:times')")} AS times
  FROM cells GROUP BY row_key
), {base("source_file IN (" + ", ".join(f"'tweet_{d:02d}_03_2020.nljson'" for d in range(1, 11)) + ")")},
{TAGS}, counts AS (
  SELECT day, hashtag, count(*) AS times FROM tags GROUP BY day, hashtag
), new AS (
  SELECT * FROM (
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY times DESC, hashtag) AS rank, hashtag, times
    FROM counts
  ) WHERE rank <= 1000
)
SELECT day, rank, hashtag, times FROM new
UNION ALL
SELECT day, rank, hashtag, times FROM stored
WHERE day IS NOT NULL AND rank IS NOT NULL AND day NOT IN (SELECT DISTINCT day FROM new)"""

SERVE_STORED_RANKING_SQL = f"""SELECT * FROM ({WRITE_RANKING_SQL})
WHERE day BETWEEN DATE '2020-03-08' AND DATE '2020-03-13' AND rank BETWEEN 11 AND 500"""

FIRST_NEW, LAST_NEW = dt.date(2020, 3, 1), dt.date(2020, 3, 10)


def store_top_hashtags_by_day(days: DataFrame, path: str, k: int = 1000) -> DataFrame:
    """Writes each day's top k tags, replacing those days only; returns the whole stored ranking."""
    return tables.write_by_day(hashtags.top_hashtags_by_day(days, k), path, sort_by=["rank"])


def import_ranking(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Starts a ranking store from the exported cells of an earlier one, unless it is there already."""
    if not tables.is_stored(spark, path):
        stored = cells.stored_ranking(archive.read_table(spark, tables_dir, "result_cells"))
        tables.write_by_day(stored.select("day", "rank", "hashtag", "times"), path)


def rank_days(spark: SparkSession, tables_dir: str, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Ranks the archive's days first..last into the store at ``path``, which starts from the exported ranking."""
    import_ranking(spark, tables_dir, path)
    return store_top_hashtags_by_day(archive.read_day_range(tweets(spark, tables_dir), first, last), path)


def write_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ranking store after the rankings of 1-10 March 2020 were written over the exported ones."""
    return rank_days(spark, tables_dir, fresh_location(spark, "daily_rankings"), FIRST_NEW, LAST_NEW)


def serve_ranking(spark: SparkSession, path: str, day: dt.date, start: int = 1, end: int = 10) -> DataFrame:
    """Stored ranks start..end of one day, from the store alone; no rows for a day that isn't stored."""
    return hashtags.rank_slice(tables.read_current(spark, path), start, end, day)


def serve_stored_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks 11 to 500 of each day from 8 to 13 March 2020, asked for one by one from the stored ranking."""
    path = fresh_location(spark, "daily_rankings")
    rank_days(spark, tables_dir, path, FIRST_NEW, LAST_NEW)
    answers = [serve_ranking(spark, path, dt.date(2020, 3, day), 11, 500) for day in range(8, 14)]
    return reduce(DataFrame.unionByName, answers)


def store_trending(archive_posts: DataFrame, path: str, first: dt.date | None = None, last: dt.date | None = None,
                   k: int = 100) -> DataFrame:
    """Stores the k tags on the rise for each day, of first..last if given; returns the stored table."""
    if first and last:  # the first day is compared with the one before
        archive_posts = archive.days_between(archive_posts, first - dt.timedelta(days=1), last)
    rising = hashtags.trending_hashtags(archive_posts, k)
    return tables.write_by_day(archive.days_between(rising, first, last) if first and last else rising, path, ["rank"])


def trending_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the 100 tags whose use grew most since the day before, stored by day."""
    return store_trending(posts(spark, tables_dir), fresh_location(spark, "trending"))


TRENDING_HASHTAGS_JOB_SQL = f"""WITH {base()}, {TAGS}, counts AS (
  SELECT day, hashtag, count(*) AS times FROM tags WHERE day IS NOT NULL GROUP BY ALL
), rises AS (
  SELECT c.day, c.hashtag, c.times, coalesce(p.times, 0) AS previous, c.times - coalesce(p.times, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.hashtag = c.hashtag AND p.day = c.day - 1
  WHERE c.day - 1 IN (SELECT day FROM base WHERE day IS NOT NULL)
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag) AS rank, hashtag, times, previous, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 100"""
