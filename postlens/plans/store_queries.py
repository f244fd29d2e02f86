"""Reports over stored results: cell scans, payload decoding, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import audience, merge, payloads, search, users
from postlens.plans.archive_queries import posts
from postlens.plans.duckdb_sql import COUNTRY_POSTS, LANG_POSTS, TAG_DAILY, base, id_of, latest_cells
from postlens.sources import archive, cells

READ_RESULT_SQL = f"""WITH {latest_cells('user_counts')}
SELECT row_key, column_name, value FROM cells
WHERE starts_with(row_key, '@a') AND starts_with(column_name, 'stats:')"""

FROM_CELLS_SQL = f"""WITH {latest_cells('hashtag_profiles')}
SELECT row_key, max(value) FILTER (WHERE column_name = 'hashtags:times') AS times,
       max(value) FILTER (WHERE column_name = 'hashtags:users') AS users
FROM cells GROUP BY row_key"""

TO_CELLS_SQL = f"""WITH {base()}, {LANG_POSTS}, counts AS (
  SELECT language, count(*) AS times FROM lang_posts GROUP BY language
)
SELECT language AS row_key, 'langs:lang' AS column_name, language AS value FROM counts
UNION ALL
SELECT language, 'langs:times', CAST(times AS VARCHAR) FROM counts"""

SEARCH_STORED_HASHTAGS_SQL = f"""WITH {latest_cells('hashtag_profiles')}, wide AS (
  SELECT row_key AS hashtag, max(value) FILTER (WHERE column_name = 'hashtags:times') AS times_text,
         max(value) FILTER (WHERE column_name = 'hashtags:users') AS users_text
  FROM cells GROUP BY row_key
)
SELECT row_number() OVER (ORDER BY hashtag) AS position, hashtag, {id_of('times_text')} AS times,
       CASE WHEN json_valid(users_text) AND json_type(users_text) = 'ARRAY'
                 AND len(list_filter(json_type(users_text, '$[*]'), lambda t: t <> 'VARCHAR')) = 0
            THEN json_transform(users_text, '["VARCHAR"]') END AS users
FROM wide WHERE regexp_matches(hashtag, 'ven')"""

DECODE_TRIPLET_PAYLOADS_SQL = f"""WITH {latest_cells('triplets')}, payloads AS (
  SELECT row_key, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
    THEN json_transform(value, '{{"users": "MAP(VARCHAR, BIGINT)", "times": "BIGINT"}}') END AS p
  FROM cells WHERE column_name = 'users:infos'
)
SELECT row_key AS triplet, p.times AS times, p.users AS users FROM payloads"""

DECODE_INFLUENCER_PAYLOADS_SQL = f"""WITH {latest_cells('influencers')}, payloads AS (
  SELECT row_key, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
    THEN json_transform(value, '{{"hashtags": "VARCHAR", "times": "BIGINT"}}') END AS p
  FROM cells WHERE column_name = 'users:infos'
)
SELECT row_key AS screen_name, p.hashtags AS triplet, p.times AS times FROM payloads"""

MERGE_COUNTS_SQL = f"""WITH {latest_cells('country_counts')}, {base()}, {COUNTRY_POSTS}, stored AS (
  SELECT row_key AS country, {id_of('value')} AS times FROM cells WHERE column_name = 'countries:times'
), new AS (
  SELECT country, count(*) AS times FROM country_posts GROUP BY country
)
SELECT country, sum(times)::BIGINT AS times FROM (
  SELECT * FROM stored WHERE times IS NOT NULL UNION ALL SELECT * FROM new
) GROUP BY country"""

MERGE_TAG_LISTS_SQL = f"""WITH {latest_cells('user_hashtags')}, {base()}, {TAG_DAILY}, stored AS (
  SELECT row_key AS handle, json_transform(value, '["VARCHAR"]') AS hashtags FROM cells
  WHERE column_name = 'stats:hashtags' AND json_valid(value) AND json_type(value) = 'ARRAY'
    AND len(list_filter(json_type(value, '$[*]'), lambda t: t <> 'VARCHAR')) = 0
), new AS (
  SELECT handle, list_sort(flatten(list(hashtags))) AS hashtags FROM tag_daily GROUP BY handle
)
SELECT handle, list_sort(flatten(list(hashtags))) AS hashtags FROM (
  SELECT * FROM stored UNION ALL SELECT * FROM new
) GROUP BY handle"""


def result_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported cells of earlier results."""
    return archive.read_table(spark, tables_dir, "result_cells")


def read_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of family 'stats' of the user_counts table whose key starts with '@a'."""
    return cells.read_result(result_cells(spark, tables_dir), "user_counts", key_prefix="@a", family="stats")


HASHTAG_PROFILE_COLUMNS = {"hashtags:times": "times", "hashtags:users": "users"}


def from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hashtag profiles regrouped into one text record per tag."""
    return cells.from_cells(result_cells(spark, tables_dir), "hashtag_profiles", HASHTAG_PROFILE_COLUMNS)


def to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language counts as 'langs' cells."""
    counts = audience.language_counts(posts(spark, tables_dir))
    return cells.to_cells(counts, "language", "langs", {"language": "lang", "times": "times"})


def _payload_cells(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    latest = cells.read_result(result_cells(spark, tables_dir), table, columns=["users:infos"])
    return latest.select(F.col("row_key").alias("key"), F.col("value").alias("payload"))


def decode_triplet_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored triplet payloads as typed columns."""
    return payloads.decode_triplet_payloads(_payload_cells(spark, tables_dir, "triplets"))


def decode_influencer_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored influencer payloads as typed columns."""
    return payloads.decode_influencer_payloads(_payload_cells(spark, tables_dir, "influencers"))


def search_stored_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hashtag profiles whose tag matches 'VEN' (lower-cased to 'ven'),
    read from the exported cells rather than recomputed from posts."""
    return search.search_hashtags(cells.stored_profiles(result_cells(spark, tables_dir)), "VEN")


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New country counts added to the stored ones.

    The new posts enter the union uncounted (one row each, combined map-side),
    so stored and new rows meet in a single aggregation.
    """
    stored = cells.stored_counts(result_cells(spark, tables_dir), "country_counts", "countries:times", "country")
    new = audience.post_countries(posts(spark, tables_dir)).select("country", F.lit(1).cast("bigint").alias("times"))
    return merge.merge_counts([stored, new], "country")


def merge_tag_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New per-handle tag lists concatenated onto the stored ones.

    The per-day lists are merged with the stored lists in one concatenation
    by handle, which is what summing them by handle first would give.
    """
    stored = cells.stored_tag_lists(result_cells(spark, tables_dir))
    new = users.daily_user_hashtags(posts(spark, tables_dir)).select("handle", "hashtags")
    return merge.merge_tag_lists([stored, new])
