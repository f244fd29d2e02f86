"""Stored lists, the shared hashtag profile store, and streamed posts."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.operators import merge, triplets, users
from postlens.plans import hashtag_queries, jobs, profile_store
from postlens.plans.archive_queries import posts
from postlens.sources import archive, cells, tables
from postlens.streaming import jobs as streaming


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stored_lists_of_any_length(spark):
    # Made-up cell texts.
    names = [f'user "{i}" é' for i in range(100_000)]
    texts = {json.dumps(names): names, " [] ": [], '["a", "b"]': ["a", "b"], '["a", null]': None, '["a"] x': None,
             '["a"], "b"': None, '["a"': None, "[1]": None, '{"a": 1}': None, '"a"': None, "": None, '[["a"]]': None,
             "[null]": None}
    frame = spark.createDataFrame([(text,) for text in texts] + [(None,)], "value string")
    rows = frame.select("value", cells.string_array("value").alias("list")).collect()
    assert {r.value: r.list for r in rows} == {**texts, None: None}


@pytest.mark.parametrize("first", ["counts", "users"])
def test_both_hashtag_jobs_share_one_store(spark, data_dir, first):
    tables_dir = f"{data_dir}/sf0.001"
    exported = archive.read_table(spark, tables_dir, "result_cells")
    path = f"{fresh()}/profiles"
    steps = ["counts", "users"] if first == "counts" else ["users", "counts"]
    for step in [*steps, first]:  # each as a run of its own, one of them twice
        profile_store.load(spark, tables_dir, path, step)
    stored = tables.read_current(spark, path).collect()
    cell = {(r.row_key, r.column_name): r.value for r in stored}
    assert len(cell) == len(stored)
    new = hashtag_queries.hashtag_profiles(spark, tables_dir).collect()
    assert all(int(cell[r.hashtag, "hashtags:times"]) == r.times for r in new)
    assert all(json.loads(cell[r.hashtag, "hashtags:users"]) == r.users for r in new)
    written = {r.hashtag for r in new}
    for old in cells.read_result(exported, "hashtag_profiles").collect():
        if old.row_key not in written or old.column_name not in ("hashtags:times", "hashtags:users"):
            assert cell[old.row_key, old.column_name] == old.value


def test_a_null_update_keeps_the_stored_value(spark):
    stored = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "key string, n int, s string")
    updates = spark.createDataFrame([("a", None, "z"), ("c", 3, None)], "key string, n int, s string")
    got = sorted(map(tuple, merge.upsert_result(stored, updates, "key").collect()))
    assert got == [("a", 1, "z"), ("b", 2, "y"), ("c", 3, None)]


def test_streamed_posts_are_read_like_ingested_ones(spark, data_dir):
    lines = archive.read_table(spark, f"{data_dir}/sf0.001", "tweet_lines")
    landing, work = fresh(), fresh()
    for part in range(2):
        lines.where(f"line_no % 2 = {part}").write.parquet(f"{landing}/{part}")
        streaming.ingest_stream(spark, f"{landing}/*", f"{work}/ck", f"{work}/posts")
    got = archive.read_ingested_posts(spark, f"{work}/posts")
    assert sorted(got.collect(), key=str) == sorted(archive.posts_from_lines(lines).collect(), key=str)


def test_user_counts_combine_before_any_sort(spark, data_dir):
    frame = posts(spark, f"{data_dir}/sf0.01")
    counts = users.daily_user_counts(frame)
    plan = counts._jdf.queryExecution().sparkPlan().toString().splitlines()
    lowest = [line for line in plan if "Aggregate" in line][-1]
    assert "HashAggregate" in lowest
    assert sorted(counts.collect(), key=str) == sorted(users.running_user_counts(frame).collect(), key=str)


def test_one_day_of_the_ranking_reads_one_file(spark, data_dir):
    plan = hashtag_queries.rank_slice(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().toString()
    assert "tweet_03_03_2020.nljson" in plan[plan.index("PushedFilters"):]


def test_stored_influencers_equal_the_report(spark, data_dir):
    frame = posts(spark, f"{data_dir}/sf0.001")
    _, stored = jobs.store_triplets(frame, fresh(), k=50, k_pairs=40)
    want = triplets.influencers(triplets.top_triplet_users(frame, 50, 40))
    assert sorted(stored.collect()) == sorted(want.collect())
    assert want.where(F.col("times") > 0).count() == want.count() > 0
