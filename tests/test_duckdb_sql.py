"""Each report equals its DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from postlens.plans import (archive_jobs, archive_queries, audience_queries, hashtag_queries, insight_jobs, jobs,
                            profile_store, ranking_store, store_queries, triplet_queries, user_queries)
from postlens.streaming import queries as streaming_queries
from tests.compare import assert_same

CASES = {
    "read_posts": (archive_queries.read_posts, archive_queries.READ_POSTS_SQL),
    "read_day_range": (archive_queries.read_day_range, archive_queries.READ_DAY_RANGE_SQL),
    "day_from_path": (archive_queries.day_from_path, archive_queries.DAY_FROM_PATH_SQL),
    "parse_posts": (archive_queries.parse_posts, archive_queries.PARSE_POSTS_SQL),
    "explode_hashtags": (hashtag_queries.explode_hashtags, hashtag_queries.EXPLODE_HASHTAGS_SQL),
    "hashtag_authors": (hashtag_queries.hashtag_authors, hashtag_queries.HASHTAG_AUTHORS_SQL),
    "hashtag_counts": (hashtag_queries.hashtag_counts, hashtag_queries.HASHTAG_COUNTS_SQL),
    "hashtag_users": (hashtag_queries.hashtag_users, hashtag_queries.HASHTAG_USERS_SQL),
    "hashtag_profiles": (hashtag_queries.hashtag_profiles, hashtag_queries.HASHTAG_PROFILES_SQL),
    "search_hashtags": (hashtag_queries.search_hashtags, hashtag_queries.SEARCH_HASHTAGS_SQL),
    "top_hashtags": (hashtag_queries.top_hashtags, hashtag_queries.TOP_HASHTAGS_SQL),
    "top_hashtags_by_day": (hashtag_queries.top_hashtags_by_day, hashtag_queries.TOP_HASHTAGS_BY_DAY_SQL),
    "daily_top_ten_hashtags": (hashtag_queries.daily_top_ten_hashtags, hashtag_queries.DAILY_TOP_TEN_HASHTAGS_SQL),
    "rank_slice": (hashtag_queries.rank_slice, hashtag_queries.RANK_SLICE_SQL),
    "rank_slice_all_time": (hashtag_queries.rank_slice_all_time, hashtag_queries.RANK_SLICE_ALL_TIME_SQL),
    "post_authors": (user_queries.post_authors, user_queries.POST_AUTHORS_SQL),
    "post_tag_sets": (user_queries.post_tag_sets, user_queries.POST_TAG_SETS_SQL),
    "daily_user_counts": (user_queries.daily_user_counts, user_queries.DAILY_USER_COUNTS_SQL),
    "user_counts": (user_queries.user_counts, user_queries.USER_COUNTS_SQL),
    "search_user_counts": (user_queries.search_user_counts, user_queries.SEARCH_USER_COUNTS_SQL),
    "daily_user_hashtags": (user_queries.daily_user_hashtags, user_queries.DAILY_USER_HASHTAGS_SQL),
    "user_hashtags": (user_queries.user_hashtags, user_queries.USER_HASHTAGS_SQL),
    "search_user_hashtags": (user_queries.search_user_hashtags, user_queries.SEARCH_USER_HASHTAGS_SQL),
    "post_languages": (audience_queries.post_languages, audience_queries.POST_LANGUAGES_SQL),
    "post_countries": (audience_queries.post_countries, audience_queries.POST_COUNTRIES_SQL),
    "language_counts": (audience_queries.language_counts, audience_queries.LANGUAGE_COUNTS_SQL),
    "country_counts": (audience_queries.country_counts, audience_queries.COUNTRY_COUNTS_SQL),
    "language_shares": (audience_queries.language_shares, audience_queries.LANGUAGE_SHARES_SQL),
    "country_shares": (audience_queries.country_shares, audience_queries.COUNTRY_SHARES_SQL),
    "min_share_languages": (audience_queries.min_share_languages, audience_queries.MIN_SHARE_LANGUAGES_SQL),
    "min_share_countries": (audience_queries.min_share_countries, audience_queries.MIN_SHARE_COUNTRIES_SQL),
    "top_languages": (audience_queries.top_languages, audience_queries.TOP_LANGUAGES_SQL),
    "top_countries": (audience_queries.top_countries, audience_queries.TOP_COUNTRIES_SQL),
    "explode_triplets": (triplet_queries.explode_triplets, triplet_queries.EXPLODE_TRIPLETS_SQL),
    "triplet_counts": (triplet_queries.triplet_counts, triplet_queries.TRIPLET_COUNTS_SQL),
    "triplet_user_counts": (triplet_queries.triplet_user_counts, triplet_queries.TRIPLET_USER_COUNTS_SQL),
    "top_triplets": (triplet_queries.top_triplets, triplet_queries.TOP_TRIPLETS_SQL),
    "top_triplet_users": (triplet_queries.top_triplet_users, triplet_queries.TOP_TRIPLET_USERS_SQL),
    "influencers": (triplet_queries.influencers, triplet_queries.INFLUENCERS_SQL),
    "triplet_contributors": (triplet_queries.triplet_contributors, triplet_queries.TRIPLET_CONTRIBUTORS_SQL),
    "search_triplets": (triplet_queries.search_triplets, triplet_queries.SEARCH_TRIPLETS_SQL),
    "read_result": (store_queries.read_result, store_queries.READ_RESULT_SQL),
    "from_cells": (store_queries.from_cells, store_queries.FROM_CELLS_SQL),
    "to_cells": (store_queries.to_cells, store_queries.TO_CELLS_SQL),
    "decode_triplet_payloads": (store_queries.decode_triplet_payloads, store_queries.DECODE_TRIPLET_PAYLOADS_SQL),
    "decode_influencer_payloads": (store_queries.decode_influencer_payloads,
                                   store_queries.DECODE_INFLUENCER_PAYLOADS_SQL),
    "merge_counts": (store_queries.merge_counts, store_queries.MERGE_COUNTS_SQL),
    "search_stored_hashtags": (store_queries.search_stored_hashtags, store_queries.SEARCH_STORED_HASHTAGS_SQL),
    "merge_tag_lists": (store_queries.merge_tag_lists, store_queries.MERGE_TAG_LISTS_SQL),
    "top_hashtags_job": (jobs.top_hashtags_job, jobs.TOP_HASHTAGS_JOB_SQL),
    "top_hashtags_by_day_job": (jobs.top_hashtags_by_day_job, jobs.TOP_HASHTAGS_BY_DAY_JOB_SQL),
    "hashtag_counts_job": (profile_store.hashtag_counts_job, hashtag_queries.HASHTAG_COUNTS_SQL),
    "hashtag_users_job": (profile_store.hashtag_users_job, hashtag_queries.HASHTAG_USERS_SQL),
    "user_tweet_counts_job": (jobs.user_tweet_counts_job, jobs.USER_TWEET_COUNTS_JOB_SQL),
    "user_hashtags_job": (jobs.user_hashtags_job, jobs.USER_HASHTAGS_JOB_SQL),
    "language_counts_job": (jobs.language_counts_job, jobs.LANGUAGE_COUNTS_JOB_SQL),
    "country_counts_job": (jobs.country_counts_job, jobs.COUNTRY_COUNTS_JOB_SQL),
    "triplets_job": (jobs.triplets_job, jobs.TRIPLETS_JOB_SQL),
    "ingest_daily_archive_job": (jobs.ingest_daily_archive_job, jobs.INGEST_DAILY_ARCHIVE_JOB_SQL),
    "raw_line_quarantine": (jobs.raw_line_quarantine, jobs.RAW_LINE_QUARANTINE_SQL),
    "daily_increment_job": (jobs.daily_increment_job, jobs.DAILY_INCREMENT_JOB_SQL),
    "write_ranking": (ranking_store.write_ranking, ranking_store.WRITE_RANKING_SQL),
    "serve_stored_ranking": (ranking_store.serve_stored_ranking, ranking_store.SERVE_STORED_RANKING_SQL),
    "trending_hashtags_job": (ranking_store.trending_hashtags_job, ranking_store.TRENDING_HASHTAGS_JOB_SQL),
    "hashtag_profile_store_job": (profile_store.hashtag_profile_store_job, profile_store.HASHTAG_PROFILE_STORE_JOB_SQL),
    "clean_archive_job": (archive_jobs.clean_archive_job, archive_jobs.CLEAN_ARCHIVE_JOB_SQL),
    "account_history_job": (archive_jobs.account_history_job, archive_jobs.ACCOUNT_HISTORY_JOB_SQL),
    "related_hashtags_job": (archive_jobs.related_hashtags_job, archive_jobs.RELATED_HASHTAGS_JOB_SQL),
    "country_audience_job": (insight_jobs.country_audience_job, insight_jobs.COUNTRY_AUDIENCE_JOB_SQL),
    "regional_hashtags_job": (insight_jobs.regional_hashtags_job, insight_jobs.REGIONAL_HASHTAGS_JOB_SQL),
    "hashtag_topics_job": (insight_jobs.hashtag_topics_job, insight_jobs.HASHTAG_TOPICS_JOB_SQL),
    "trend_starters_job": (insight_jobs.trend_starters_job, insight_jobs.TREND_STARTERS_JOB_SQL),
    "user_hashtag_sets": (user_queries.user_hashtag_sets, user_queries.USER_HASHTAG_SETS_SQL),
    "streaming_hourly_hashtags": (streaming_queries.streaming_hourly_hashtags,
                                  streaming_queries.STREAMING_HOURLY_HASHTAGS_SQL),
    "upsert_result": (jobs.upsert_result, jobs.UPSERT_RESULT_SQL),
    "sequence_file_round_trip": (jobs.sequence_file_round_trip, jobs.SEQUENCE_FILE_ROUND_TRIP_SQL),
    "streaming_hashtag_counts": (streaming_queries.streaming_hashtag_counts,
                                 streaming_queries.STREAMING_HASHTAG_COUNTS_SQL),
    "streaming_language_counts": (streaming_queries.streaming_language_counts,
                                  streaming_queries.STREAMING_LANGUAGE_COUNTS_SQL),
    "streaming_user_counts": (streaming_queries.streaming_user_counts, streaming_queries.STREAMING_USER_COUNTS_SQL),
    "streaming_top_hashtags_by_day": (streaming_queries.streaming_top_hashtags_by_day,
                                      streaming_queries.STREAMING_TOP_HASHTAGS_BY_DAY_SQL),
    "streaming_ingest_job": (streaming_queries.streaming_ingest_job, streaming_queries.STREAMING_INGEST_JOB_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_dir, folder, name):
    query, sql = CASES[name]
    tables_dir = f"{data_dir}/{folder}"
    assert_same(query(spark, tables_dir), tables_dir, sql)
