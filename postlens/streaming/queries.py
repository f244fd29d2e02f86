"""The streaming reports over a folder of tables.

Each function streams one table file of ``tables_dir`` (matched by a glob,
as a file stream needs a folder or pattern) through its streaming job with a
fresh checkpoint and output folder under the session's store, runs it until
the available input is processed, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import hashtag_queries, jobs as batch_jobs, user_queries
from postlens.plans.duckdb_sql import LANG_POSTS, TAGS, base
from postlens.storage import fresh_location
from postlens.streaming import jobs

# The final answer of each stream equals a batch answer over the same rows.
STREAMING_HASHTAG_COUNTS_SQL = f"""WITH {base()}, {TAGS}
SELECT hashtag, count(*) AS times FROM tags GROUP BY hashtag"""

STREAMING_LANGUAGE_COUNTS_SQL = f"""WITH {base()}, {LANG_POSTS}
SELECT language, count(*) AS times FROM lang_posts GROUP BY language"""

STREAMING_USER_COUNTS_SQL = user_queries.USER_COUNTS_SQL

STREAMING_TOP_HASHTAGS_BY_DAY_SQL = hashtag_queries.TOP_HASHTAGS_BY_DAY_SQL

STREAMING_HOURLY_HASHTAGS_SQL = f"""WITH {base()}, {TAGS}
SELECT epoch_ms(0)::DATE + (hours // 24)::INT AS day, (hours % 24)::INT AS hour, hashtag, count(DISTINCT id_str) AS posts
FROM tags JOIN (SELECT row_number() OVER () AS rid, id_str, epoch_us(created_at) // 3600000000 AS hours FROM tweets)
     USING (rid)
WHERE hours IS NOT NULL AND id_str IS NOT NULL GROUP BY ALL"""

STREAMING_INGEST_JOB_SQL = batch_jobs.INGEST_DAILY_ARCHIVE_JOB_SQL


def table_files(tables_dir: str, name: str) -> str:
    """Glob matching exactly the Parquet file of one table."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _places(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_location(spark, name)
    return f"{root}/checkpoint", f"{root}/out"


def streaming_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running occurrences per tag over the archive read as a stream."""
    checkpoint, out = _places(spark, "stream_hashtag_counts")
    return jobs.hashtag_counts_stream(spark, table_files(tables_dir, "tweets"), checkpoint, out)


def streaming_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running posts per recognised language over the archive read as a stream."""
    checkpoint, out = _places(spark, "stream_language_counts")
    return jobs.language_counts_stream(spark, table_files(tables_dir, "tweets"), checkpoint, out)


def streaming_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per handle kept current as files arrive."""
    checkpoint, out = _places(spark, "stream_user_counts")
    return jobs.user_counts_stream(spark, table_files(tables_dir, "tweets"), checkpoint, out)


def streaming_top_hashtags_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day top 1,000 tags kept current as files arrive."""
    checkpoint, out = _places(spark, "stream_top_hashtags_by_day")
    return jobs.top_hashtags_by_day_stream(spark, table_files(tables_dir, "tweets"), checkpoint, out, k=1000)


def streaming_hourly_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different posts with each tag by the hour in which they were written, kept current as files arrive."""
    checkpoint, out = _places(spark, "stream_hourly_hashtags")
    return jobs.hourly_hashtags_stream(spark, table_files(tables_dir, "tweets"), checkpoint, out)


def streaming_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines ingested as a stream into the typed post table."""
    checkpoint, out = _places(spark, "stream_ingest")
    return jobs.ingest_stream(spark, table_files(tables_dir, "tweet_lines"), checkpoint, out)
