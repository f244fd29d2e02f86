"""Batch jobs that compute a result and store it.

Each job has a core function taking DataFrames and an output folder, and a
``(spark, tables_dir)`` form that reads the tables, writes under a fresh
folder of the session's store (``postlens.storage``) and returns what it
stored.  Writers run the only actions; a failed write raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.columns import day_file_name, trimmed_count
from postlens.functions.ordering import top_k
from postlens.operators import audience, hashtags, merge, triplets, users
from postlens.plans import hashtag_queries, ranking_store, triplet_queries
from postlens.plans.duckdb_sql import (COUNTRY_POSTS, LANG_POSTS, OBJECT_LINES, TAG_DAILY, TAGS, USER_DAILY,
                                          base, day_of, id_of, java_lower, latest_cells)
from postlens.sources import archive, cells, sequence_file, tables
from postlens.storage import fresh_location

_MARCH = "source_file IN (" + ", ".join(f"'tweet_{d:02d}_03_2020.nljson'" for d in range(1, 22)) + ")"

TOP_HASHTAGS_BY_DAY_JOB_SQL = hashtag_queries.TOP_HASHTAGS_BY_DAY_SQL
TRIPLETS_JOB_SQL = triplet_queries.TOP_TRIPLETS_SQL

USER_TWEET_COUNTS_JOB_SQL = f"""WITH {base(_MARCH)}, {USER_DAILY}
SELECT handle, sum(times)::BIGINT AS times FROM user_daily GROUP BY handle"""

USER_HASHTAGS_JOB_SQL = f"""WITH {base(_MARCH)}, {TAG_DAILY}
SELECT handle, list_sort(flatten(list(hashtags))) AS hashtags FROM tag_daily GROUP BY handle"""

LANGUAGE_COUNTS_JOB_SQL = f"""WITH {base(_MARCH)}, {LANG_POSTS}
SELECT language, count(*) AS times FROM lang_posts GROUP BY language"""

COUNTRY_COUNTS_JOB_SQL = f"""WITH {base(_MARCH)}, {COUNTRY_POSTS}
SELECT country, count(*) AS times FROM country_posts GROUP BY country"""

INGEST_DAILY_ARCHIVE_JOB_SQL = f"""WITH {OBJECT_LINES}, fields AS (
  SELECT source_file, line_no, js, json_extract(js, '$.entities.hashtags[*]') AS tag_items,
         json_type(js, '$.entities.hashtags') AS tag_type
  FROM object_lines
)
SELECT {day_of('source_file')} AS day, source_file, line_no,
       {id_of("json_extract_string(js, '$.user.id_str')")} AS user_id,
       json_extract_string(js, '$.user.screen_name') AS screen_name,
       json_extract_string(js, '$.lang') AS lang,
       json_extract_string(js, '$.place.country') AS country,
       CASE WHEN tag_type = 'ARRAY' AND len(list_filter(tag_items, lambda e: json_type(e) <> 'OBJECT')) = 0
            THEN list_transform(tag_items, lambda e: json_extract_string(e, '$.text')) END AS hashtags
FROM fields"""

TOP_HASHTAGS_JOB_SQL = f"""WITH {base()}, {TAGS}, lines AS ({INGEST_DAILY_ARCHIVE_JOB_SQL}), line_tags AS (
  SELECT unnest(CASE WHEN len(list_filter(hashtags, lambda t: t IS NULL)) = 0 THEN hashtags
                ELSE hashtags[1:list_min(list_filter(range(1, len(hashtags) + 1), lambda i: hashtags[i] IS NULL)) - 1]
                END) AS tag
  FROM lines
), counts AS (
  SELECT hashtag, count(*) AS times
  FROM (SELECT hashtag FROM tags UNION ALL SELECT {java_lower('tag')} FROM line_tags) GROUP BY hashtag
)
SELECT row_number() OVER (ORDER BY times DESC, hashtag) AS rank, hashtag, times FROM counts QUALIFY rank <= 10000"""

RAW_LINE_QUARANTINE_SQL = f"""WITH {OBJECT_LINES}
SELECT source_file, line_no, value FROM tweet_lines
EXCEPT ALL
SELECT source_file, line_no, value FROM object_lines"""

DAILY_INCREMENT_JOB_SQL = f"""WITH {latest_cells('language_counts')}, {base("source_file = 'tweet_21_03_2020.nljson'")},
{LANG_POSTS}, stored AS (
  SELECT row_key AS language, {id_of('value')} AS times FROM cells WHERE column_name = 'langs:times'
), new AS (
  SELECT language, count(*) AS times FROM lang_posts GROUP BY language
)
SELECT language, sum(times)::BIGINT AS times FROM (
  SELECT * FROM stored WHERE times IS NOT NULL UNION ALL SELECT * FROM new
) GROUP BY language"""

UPSERT_RESULT_SQL = f"""WITH {latest_cells('user_counts')}, {base()}, {USER_DAILY}, stored AS (
  SELECT row_key, max(value) FILTER (WHERE column_name = 'stats:user') AS user,
         {id_of("max(value) FILTER (WHERE column_name = 'stats:times')")} AS times
  FROM cells GROUP BY row_key
), new AS (
  SELECT handle AS row_key, regexp_replace(handle, '^@', '') AS user, sum(times)::BIGINT AS times
  FROM user_daily GROUP BY handle
)
SELECT coalesce(n.row_key, s.row_key) AS row_key,
       CASE WHEN n.row_key IS NOT NULL THEN n.user ELSE s.user END AS user,
       CASE WHEN n.row_key IS NOT NULL THEN n.times ELSE s.times END AS times
FROM stored s FULL JOIN new n ON s.row_key = n.row_key"""

SEQUENCE_FILE_ROUND_TRIP_SQL = f"""WITH {base()}, {COUNTRY_POSTS}
SELECT country AS key, CAST(count(*) AS VARCHAR) AS value FROM country_posts GROUP BY country"""

MARCH_FIRST = dt.date(2020, 3, 1)
MARCH_21 = dt.date(2020, 3, 21)


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.read_table(spark, tables_dir, "tweets")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.read_table(spark, tables_dir, "result_cells")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.read_table(spark, tables_dir, "tweet_lines")


# ---------------------------------------------------------------- rankings

def store_top_hashtags(posts: DataFrame, path: str, k: int = 10000) -> DataFrame:
    """Replaces the stored all-time ranking with the k most used tags."""
    return tables.write_table(hashtags.top_hashtags(posts, k), path, sort_by=["rank"])


def top_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time top 10,000 tags of the whole archive, decoded posts and raw lines, stored."""
    posts = archive.read_posts(_tweets(spark, tables_dir)).unionByName(
        archive.posts_from_lines(_lines(spark, tables_dir)))
    return store_top_hashtags(posts, fresh_location(spark, "top_hashtags"))


def top_hashtags_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day top 1,000 tags, stored partitioned by day."""
    posts = archive.read_posts(_tweets(spark, tables_dir))
    return ranking_store.store_top_hashtags_by_day(posts, fresh_location(spark, "top_hashtags_by_day"))


# ------------------------------------------------------- multi-day reports

def march_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical posts of the files for 1-21 March 2020."""
    return archive.read_day_range(_tweets(spark, tables_dir), MARCH_FIRST, MARCH_21)


def user_tweet_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per handle over 1-21 March 2020, stored keyed by handle."""
    counts = users.user_counts(march_posts(spark, tables_dir))
    return tables.write_table(counts, fresh_location(spark, "user_counts"), sort_by=["handle"])


def user_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags per handle over 1-21 March 2020, stored keyed by handle."""
    lists = users.user_hashtags(march_posts(spark, tables_dir))
    return tables.write_table(lists, fresh_location(spark, "user_hashtags"), sort_by=["handle"])


def language_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language over 1-21 March 2020, stored keyed by language."""
    counts = audience.language_counts(march_posts(spark, tables_dir))
    return tables.write_table(counts, fresh_location(spark, "language_counts"), sort_by=["language"])


def country_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per country over 1-21 March 2020, stored keyed by country."""
    counts = audience.country_counts(march_posts(spark, tables_dir))
    return tables.write_table(counts, fresh_location(spark, "country_counts"), sort_by=["country"])


# ---------------------------------------------------------------- triplets

def store_triplets(posts: DataFrame, path: str, k: int = 1000, k_pairs: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Stores the top k triplets and one influencer row per author of the top
    k_pairs of their (triplet, author) pairs.

    The pairs are checkpointed, so the triplet expansion for them runs once.
    """
    ranking, pairs = triplets.top_triplet_pairs(posts, k)
    pairs = pairs.checkpoint()
    order = [F.col("times").desc(), F.col("triplet").asc(), F.col("screen_name").asc()]
    ranked = top_k(pairs, order, k_pairs).select("rank", "triplet", "screen_name", "times")
    stored = tables.write_tables({"triplets": triplets.with_author_maps(ranking, pairs),
                                  "influencers": triplets.influencers(ranked)}, path,
                                 {"triplets": ["triplet"], "influencers": ["screen_name"]})
    return stored["triplets"], stored["influencers"]


def triplets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 1,000 triplets with author maps, plus the influencer table."""
    posts = archive.read_posts(_tweets(spark, tables_dir))
    top, _ = store_triplets(posts, fresh_location(spark, "triplets"))
    return top


# ------------------------------------------------------------------ ingest

def ingest_lines(lines: DataFrame, path: str) -> DataFrame:
    """Decodes raw lines into the typed post table partitioned by day.

    A rerun of a file replaces that file's posts only, those of a day's file
    thus that day, even if none of its lines is a post any more.
    """
    return tables.write_parts(archive.decode_lines(lines), path, "source_file", ["day", "source_file"],
                              replaced=lines.select("source_file"))


def ingest_daily_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive lines as a typed post table partitioned by day."""
    return ingest_lines(_lines(spark, tables_dir), fresh_location(spark, "posts"))


def quarantine_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Stores the lines the parser drops in ``path/lines`` and the number of
    dropped lines per file in ``path/report``; returns both tables."""
    stored = tables.write_table(archive.raw_line_quarantine(lines), f"{path}/lines", sort_by=["source_file"])
    counts = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("dropped"))
    report = tables.write_table(counts, f"{path}/report", sort_by=["source_file"])
    return stored, report


def raw_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines that are not JSON objects, set aside in a quarantine table."""
    stored, _ = quarantine_lines(_lines(spark, tables_dir), fresh_location(spark, "quarantine"))
    return stored


# ------------------------------------------------------- incremental merge

def fold_day(day_counts: DataFrame, baseline: DataFrame, store: str, day: dt.date, key: str) -> DataFrame:
    """Folds one day's (key, times) counts into stored totals, idempotently.

    ``store/daily`` keeps each folded day's counts as a day partition, the
    record of which days are folded in; folding a day again stores a newer
    version of that day, which replaces it, even if it has no counts now.  The
    totals are ``baseline`` plus every folded day, stored in ``store/totals``
    and returned.
    """
    dated = day_counts.select(key, "times", F.lit(day).alias("day"))
    this_day = day_counts.sparkSession.range(1).select(F.lit(day).alias("day"))
    folded = tables.write_parts(dated, f"{store}/daily", "day", ["day"], replaced=this_day)
    totals = merge.merge_counts([baseline.select(key, "times"), folded.select(key, "times")], key)
    return tables.write_table(totals, f"{store}/totals", sort_by=[key])


def fold_day_language_counts(tweets: DataFrame, result_cells: DataFrame, store: str, day: dt.date) -> DataFrame:
    """Folds the language counts of the file for ``day`` into the exported
    language totals (see ``fold_day``)."""
    posts = archive.read_posts(tweets.where(F.col("source_file") == day_file_name(day)))
    baseline = cells.stored_counts(result_cells, "language_counts", "langs:times", "language")
    return fold_day(audience.language_counts(posts), baseline, store, day, "language")


INCREMENT_DAY = dt.date(2020, 3, 21)


def daily_increment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language totals after folding 21 March 2020 into the exported ones."""
    store = fresh_location(spark, "language_totals")
    return fold_day_language_counts(_tweets(spark, tables_dir), _cells(spark, tables_dir), store, INCREMENT_DAY)


# ---------------------------------------------------------- keyed upsert

USER_COUNT_COLUMNS = {"stats:user": "user", "stats:times": "times"}


def upsert_user_counts(posts: DataFrame, result_cells: DataFrame, path: str) -> DataFrame:
    """New per-handle counts upserted into the stored user counts, written to
    a new folder; the input store is left unchanged."""
    wide = cells.from_cells(result_cells, "user_counts", USER_COUNT_COLUMNS)
    existing = wide.select("row_key", "user", trimmed_count(F.col("times")).alias("times"))
    counts = users.user_counts(posts)
    updates = counts.select(F.col("handle").alias("row_key"),
                            F.regexp_replace("handle", "^@", "").alias("user"), "times")
    return tables.write_table(merge.upsert_result(existing, updates, "row_key"), path, sort_by=["row_key"])


def upsert_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored user counts after upserting the archive's per-handle counts."""
    posts = archive.read_posts(_tweets(spark, tables_dir))
    return upsert_user_counts(posts, _cells(spark, tables_dir), fresh_location(spark, "user_counts"))


def sequence_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country counts exported as a Text/Text SequenceFile and read back."""
    counts = audience.country_counts(archive.read_posts(_tweets(spark, tables_dir)))
    path = fresh_location(spark, "country_counts_seq")
    sequence_file.write_sequence_file(counts, "country", "times", path)
    return sequence_file.read_sequence_file(spark, path)
