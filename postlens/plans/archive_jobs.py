"""Jobs that tidy the archive and publish all results of the site from one pass over it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import audience, cleaning, hashtags, triplets, users
from postlens.plans.archive_queries import lines, posts, tweets
from postlens.plans.duckdb_sql import TAGS, base
from postlens.plans.jobs import ingest_lines, quarantine_lines
from postlens.sources import archive, tables
from postlens.storage import fresh_location

CLEAN_POSTS = f"""{base()}, notices AS (
  SELECT DISTINCT "delete".status.id_str AS post_id FROM tweets WHERE "delete" IS NOT NULL
), rows AS (
  SELECT b.*, t.id_str AS post_id
  FROM base b JOIN (SELECT row_number() OVER () AS rid, id_str, "delete" AS notice FROM tweets) t USING (rid)
  WHERE t.notice IS NULL AND (t.id_str IS NULL OR t.id_str NOT IN (SELECT post_id FROM notices WHERE post_id IS NOT NULL))
), clean_rows AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY post_id, CASE WHEN post_id IS NULL THEN source_file || line_no END
                             ORDER BY day NULLS LAST, source_file, line_no) = 1
)"""

CLEAN_ARCHIVE_JOB_SQL = f"""WITH {CLEAN_POSTS}
SELECT day, source_file AS seq_file, line_no AS seq_line, post_id, user_id, screen_name, lang, country,
       list_transform(h, lambda x: x.text) AS hashtags
FROM clean_rows"""

ACCOUNT_HISTORY_JOB_SQL = f"""WITH {CLEAN_POSTS}, named AS (
  SELECT user_id, day, line_no, screen_name, lag(screen_name) OVER w AS before FROM clean_rows
  WHERE day IS NOT NULL AND user_id IS NOT NULL AND screen_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY day, line_no)
), stretches AS (
  SELECT *, sum((before IS DISTINCT FROM screen_name)::INT) OVER (PARTITION BY user_id ORDER BY day, line_no) AS position
  FROM named
)
SELECT user_id, position::BIGINT AS position, '@' || screen_name AS handle, min(day) AS first_day, max(day) AS last_day,
       count(*) AS posts
FROM stretches GROUP BY ALL"""

RELATED_HASHTAGS_JOB_SQL = f"""WITH {base()}, {TAGS}, once AS (
  SELECT DISTINCT rid, hashtag FROM tags
), used AS (
  SELECT hashtag, count(*) AS posts FROM once GROUP BY hashtag
), pairs AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS together
  FROM once a JOIN once b ON a.rid = b.rid AND a.hashtag <> b.hashtag GROUP BY ALL
)
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY together DESC, related) AS rank, related, together,
       posts, together / posts AS share
FROM pairs JOIN used USING (hashtag) QUALIFY rank <= 10"""

# ----------------------------------------------------------- clean archive


def store_clean_posts(decoded: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Stores the clean posts by day in ``path/posts`` and the number of dropped rows by reason in ``path/dropped``."""
    stored = tables.write_by_day(cleaning.clean_posts(decoded), f"{path}/posts", ["seq_file", "seq_line"])
    dropped = cleaning.dropped_rows(decoded, stored.count())
    report = decoded.sparkSession.createDataFrame(list(dropped.items()), "reason string, rows bigint")
    return stored, tables.write_table(report, f"{path}/dropped")


def clean_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post once, and none that its author deleted, stored by day."""
    return store_clean_posts(tweets(spark, tables_dir), fresh_location(spark, "clean_posts"))[0]


def account_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The handles that each account used, and when, stored by account."""
    history = cleaning.account_history(cleaning.clean_posts(tweets(spark, tables_dir)))
    return tables.write_table(history, fresh_location(spark, "account_history"), sort_by=["user_id", "position"])


def related_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tags most often used in the same posts as each tag, stored by tag."""
    related = hashtags.related_hashtags(posts(spark, tables_dir))
    return tables.write_table(related, fresh_location(spark, "related_hashtags"), sort_by=["hashtag", "rank"])


# ------------------------------------------------------------- all results

def site_results(archive_posts: DataFrame, k_triplets: int = 1000) -> dict[str, DataFrame]:
    """The nine result tables that the site reads, by name."""
    pairs = triplets.top_triplet_users(archive_posts, k_triplets)
    return {
        "hashtag_profiles": hashtags.hashtag_profiles(archive_posts),
        "user_counts": users.user_counts(archive_posts),
        "user_hashtags": users.user_hashtags(archive_posts),
        "language_counts": audience.language_counts(archive_posts),
        "country_counts": audience.country_counts(archive_posts),
        "all_time_ranking": hashtags.top_hashtags(archive_posts),
        "daily_rankings": hashtags.top_hashtags_by_day(archive_posts),
        "triplets": triplets.top_triplets(archive_posts, k_triplets),
        "influencers": triplets.influencers(pairs),
    }


SORTED_BY = {"hashtag_profiles": ["hashtag"], "user_counts": ["handle"], "user_hashtags": ["handle"],
             "language_counts": ["language"], "country_counts": ["country"], "all_time_ranking": ["rank"],
             "daily_rankings": ["day", "rank"], "triplets": ["triplet"], "influencers": ["screen_name"]}


def refresh_results(raw_lines: DataFrame, path: str) -> dict[str, DataFrame]:
    """Rebuilds all results from raw lines and publishes them together in ``path/results``.

    Lines that aren't JSON objects are set aside in ``path/quarantine``; the
    others are decoded once, into ``path/posts``.  Until the last result is
    written, readers of ``path/results`` see the earlier nine tables.
    """
    quarantine_lines(raw_lines, f"{path}/quarantine")
    typed = tables.write_table(archive.decode_lines(raw_lines), f"{path}/posts")
    return tables.write_tables(site_results(archive.canonical_posts(typed)), f"{path}/results", SORTED_BY)


def result_keys(results: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, times): one row for each row of the stored results."""
    def rank_key(before: str):
        return F.concat(F.lit(before), F.col("rank") - 1)

    keys = {"all_time_ranking": rank_key("row"),
            "daily_rankings": F.coalesce(F.concat(F.col("day").cast("string"), rank_key("-")), rank_key("row-"))}
    times = {"user_hashtags": F.size("hashtags").cast("bigint")}
    return reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("table_name"), keys.get(name, F.col(SORTED_BY[name][0])).alias("row_key"),
                  times.get(name, F.col("times")).alias("times")) for name, df in results.items()))


def refresh_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine results of the raw archive, published together, as one list of keys and counts."""
    return result_keys(refresh_results(lines(spark, tables_dir), fresh_location(spark, "site")))
