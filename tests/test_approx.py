"""Approximate reports against their exact counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.plans import hashtag_queries
from postlens.operators import approx, hashtags
from postlens.plans.archive_queries import posts


def test_reach_is_within_five_percent_of_distinct_authors(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    exact = {r.hashtag: len(r.users) for r in hashtag_queries.hashtag_users(spark, tables_dir).collect()}
    estimate = {r.hashtag: r.reach for r in hashtag_queries.approx_hashtag_reach(spark, tables_dir).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[t] - n) <= 0.05 * n for t, n in exact.items())


def test_heavy_hitters_keep_the_threshold(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    counts = {r.hashtag: r.times for r in hashtags.tag_occurrence_counts(posts(spark, tables_dir)).collect()}
    total = sum(counts.values())
    got = {r.hashtag: r.times for r in hashtag_queries.approx_top_hashtags(spark, tables_dir).collect()}
    must = {t for t, n in counts.items() if n >= 0.001 * total}
    never = {t for t, n in counts.items() if n < 0.0005 * total}
    assert must <= set(got) and not (never & set(got))
    assert all(abs(got[t] - counts[t]) <= 0.01 * counts[t] for t in got)


def test_heavy_hitters_with_a_small_sketch_still_find_a_dominant_tag(spark):
    # Made-up posts: one tag in every post plus a long tail of single-use tags.
    rows = [(None, "f", i, 1, "u", "en", None, ["hot", f"tail{i}"]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "day date, seq_file string, seq_line bigint, user_id bigint, "
                                        "screen_name string, lang string, country string, hashtags array<string>")
    got = approx.approx_top_hashtags(frame, share=0.1)
    assert [(r.hashtag, r.times) for r in got.collect()] == [("hot", 3000.0)]
    assert frame.where(F.size("hashtags") == 2).count() == 3000


def test_every_tag_at_a_small_threshold_returns(spark):
    # Made-up posts: 10,000 tags, each used once.
    tags = spark.range(10_000).selectExpr("date'2020-03-01' day", "'f' seq_file", "id seq_line", "1L user_id", "'u' screen_name",
                                          "'en' lang", "'x' country", "array(concat('tag', id)) hashtags")
    assert approx.approx_top_hashtags(tags, share=0.0001).count() == 10_000
