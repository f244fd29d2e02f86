"""The physical plans have the shape the operators promise."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

from postlens.operators import audience, hashtags, triplets, users
from postlens.plans import archive_queries
from postlens.sources import archive, tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    text = out.getvalue()
    return text[text.index("== Physical Plan =="):]


def test_no_python_in_the_hot_path(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    for df in [hashtags.top_hashtags(posts), users.user_hashtags(posts), triplets.top_triplets(posts),
               audience.language_shares(posts)]:
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_hashtags_is_a_take_ordered(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in plan(hashtags.top_hashtags(posts))


def test_daily_ranking_limits_groups_before_the_shuffle(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in plan(hashtags.top_hashtags_by_day(posts, 1000))


def test_language_lookup_needs_no_join(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    text = plan(audience.language_counts(posts))
    assert "Join" not in text


def test_day_range_reaches_the_scan(spark, data_dir):
    tweets = archive_queries.tweets(spark, f"{data_dir}/sf0.001")
    text = plan(archive.read_day_range(tweets, dt.date(2020, 3, 5), dt.date(2020, 3, 6)))
    assert "PushedFilters: [In(source_file" in text or "PushedFilters: [IsNotNull(source_file), In(source_file" in text


def test_only_needed_columns_are_read(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    text = plan(hashtags.top_hashtags(posts))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "text:string" in schema and "screen_name" not in schema and "place" not in schema


def test_rank_slice_prunes_stored_days(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ranking"
    stored = tables.write_by_day(hashtags.top_hashtags_by_day(posts, 20), path)
    text = plan(hashtags.rank_slice(stored, 5, 9, dt.date(2020, 3, 3)))
    assert "PartitionFilters: [isnotnull(day" in text and "= 2020-03-03" in text


def test_top_triplet_maps_broadcast_only_the_top(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    assert "BroadcastExchange" in plan(triplets.top_triplets(posts, 10))


def test_hot_keys_are_combined_before_the_shuffle(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    lines = archive.read_table(spark, f"{data_dir}/sf0.001", "tweet_lines")
    for df in [users.daily_user_counts(posts), hashtags.hashtag_counts(posts), triplets.triplet_counts(posts),
               users.daily_user_hashtags(posts), archive.day_from_path(lines)]:
        text = plan(df)
        first_exchange = text.rindex("Exchange hashpartitioning")
        assert "partial_" in text[first_exchange:], text
