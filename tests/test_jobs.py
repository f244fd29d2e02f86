"""Stored results: replaced days, idempotent folds, upserts, streaming resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from postlens.functions.columns import day_file_name
from postlens.operators import audience, hashtags, users
from postlens.plans import archive_queries, jobs, ranking_store
from postlens.sources import archive, tables
from postlens.streaming import jobs as streaming


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_writing_days_replaces_them_whole_and_keeps_the_rest(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    path = fresh() + "/ranking"
    tables.write_by_day(hashtags.top_hashtags_by_day(posts, 5), path)
    early = posts.where(F.col("day") <= F.lit(dt.date(2020, 3, 3)))
    stored = ranking_store.store_top_hashtags_by_day(early, path, k=2)
    per_day = {r.day: r.n for r in stored.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(n <= 2 for d, n in per_day.items() if d is not None and d <= dt.date(2020, 3, 3))
    assert any(n == 5 for d, n in per_day.items() if d is not None and d > dt.date(2020, 3, 3))


def test_folding_a_day_twice_counts_it_once(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    tweets = archive_queries.tweets(spark, tables_dir)
    result_cells = archive.read_table(spark, tables_dir, "result_cells")
    store = fresh()
    day = dt.date(2020, 3, 21)
    first = sorted(jobs.fold_day_language_counts(tweets, result_cells, store, day).collect())
    again = sorted(jobs.fold_day_language_counts(tweets, result_cells, store, day).collect())
    assert first == again
    other = sorted(jobs.fold_day_language_counts(tweets, result_cells, store, dt.date(2020, 3, 20)).collect())
    assert sum(r.times for r in other) > sum(r.times for r in first)


def test_upsert_replaces_updated_keys_and_keeps_others(spark):
    # Made-up stored and new per-handle counts.
    existing = spark.createDataFrame([("@a", "a", 1), ("@b", "b", 2)], "row_key string, user string, times bigint")
    updates = spark.createDataFrame([("@b", "b", 5), ("@c", "c", 7)], "row_key string, user string, times bigint")
    from postlens.operators.merge import upsert_result
    got = sorted(tuple(r) for r in upsert_result(existing, updates, "row_key").collect())
    assert got == [("@a", "a", 1), ("@b", "b", 5), ("@c", "c", 7)]


def test_ingest_rerun_of_a_day_replaces_it(spark, data_dir):
    lines = archive.read_table(spark, f"{data_dir}/sf0.001", "tweet_lines")
    path = fresh() + "/posts"
    whole = jobs.ingest_lines(lines, path).count()
    again = jobs.ingest_lines(lines.where(F.col("source_file") == "tweet_02_03_2020.nljson"), path).count()
    assert whole == again


def _stage(spark, tweets, folder, files):
    for name in files:
        tweets.where(F.col("source_file") == name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_streams_resume_without_loss_or_repeats(spark, data_dir):
    tweets = archive_queries.tweets(spark, f"{data_dir}/sf0.001")
    names = sorted(r.source_file for r in tweets.select("source_file").distinct().collect())
    landing, work = fresh(), fresh()
    source = f"{landing}/*"
    _stage(spark, tweets, landing, names[:8])
    streaming.user_counts_stream(spark, source, f"{work}/users_ck", f"{work}/users", files_per_batch=3,
                                 compact_every=2)
    streaming.hashtag_counts_stream(spark, source, f"{work}/tags_ck", f"{work}/tags", files_per_batch=3)
    streaming.top_hashtags_by_day_stream(spark, source, f"{work}/top_ck", f"{work}/top", k=5, files_per_batch=3,
                                         compact_every=2)
    _stage(spark, tweets, landing, names[8:])
    got_users = streaming.user_counts_stream(spark, source, f"{work}/users_ck", f"{work}/users", files_per_batch=3,
                                             compact_every=2)
    got_tags = streaming.hashtag_counts_stream(spark, source, f"{work}/tags_ck", f"{work}/tags", files_per_batch=3,
                                               compact_every=3)
    got_top = streaming.top_hashtags_by_day_stream(spark, source, f"{work}/top_ck", f"{work}/top", k=5,
                                                   files_per_batch=3, compact_every=2)
    # A run with nothing new changes nothing.
    again = streaming.hashtag_counts_stream(spark, source, f"{work}/tags_ck", f"{work}/tags")
    posts = archive.read_posts(tweets)
    assert sorted(got_users.collect()) == sorted(users.user_counts(posts).collect())
    want_tags = hashtags.explode_hashtags(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("times"))
    assert sorted(got_tags.collect()) == sorted(want_tags.collect()) == sorted(again.collect())
    assert sorted(got_top.collect(), key=str) == sorted(hashtags.top_hashtags_by_day(posts, 5).collect(), key=str)
    assert os.path.isdir(f"{work}/tags_ck/offsets") and os.path.isdir(f"{work}/users_compacted")


def test_ingest_stream_resumes_exactly_once(spark, data_dir):
    lines = archive.read_table(spark, f"{data_dir}/sf0.001", "tweet_lines")
    names = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    landing, work = fresh(), fresh()
    _stage(spark, lines, landing, names[:5])
    streaming.ingest_stream(spark, f"{landing}/*", f"{work}/ck", f"{work}/posts", files_per_batch=2)
    _stage(spark, lines, landing, names[5:])
    got = streaming.ingest_stream(spark, f"{landing}/*", f"{work}/ck", f"{work}/posts", files_per_batch=2)
    want = archive.decode_lines(lines)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_quarantine_and_parse_split_every_line(spark, data_dir):
    lines = archive.read_table(spark, f"{data_dir}/sf0.01", "tweet_lines")
    stored, report = jobs.quarantine_lines(lines, fresh() + "/q")
    kept = archive.parse_posts(lines).count()
    assert stored.count() + kept == lines.count()
    assert report.agg(F.sum("dropped")).first()[0] == stored.count()


def test_country_counts_cover_located_posts(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    total = audience.country_counts(posts).agg(F.sum("times")).first()[0]
    assert total == posts.where(F.col("country").isNotNull()).count()


def test_raw_files_keep_line_order_across_splits(spark):
    # Made-up posts: one author renamed on every line, so the latest name is the last line's.
    folder = fresh()
    count = 4000
    with open(f"{folder}/tweet_04_03_2020.nljson", "w", encoding="utf-8") as out:
        for i in range(count):
            out.write('{"user":{"id_str":"7","screen_name":"n%05d"},"lang":"en","entities":{"hashtags":[]}}\n' % i)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = archive.read_day_range_files(spark, folder, dt.date(2020, 3, 4), dt.date(2020, 3, 4))
        assert lines.rdd.getNumPartitions() > 4
        ordered = [r.value for r in lines.orderBy("line_no").collect()]
        daily = users.daily_user_counts(archive.posts_from_lines(lines)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [int(v.split('"n')[1][:5]) for v in ordered] == list(range(count))
    assert [(r.handle, r.times) for r in daily] == [("@n%05d" % (count - 1), count)]


def test_ingested_table_serves_the_same_reports(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    lines = archive.read_table(spark, tables_dir, "tweet_lines")
    path = fresh() + "/posts"
    jobs.ingest_lines(lines, path)
    ingested = archive.read_ingested_posts(spark, path)
    direct = archive.posts_from_lines(lines)
    first, last = dt.date(2020, 3, 2), dt.date(2020, 3, 4)
    got = hashtags.top_hashtags_by_day(archive.days_between(ingested, first, last), 5)
    want = hashtags.top_hashtags_by_day(archive.days_between(direct, first, last), 5)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_profiles_join_equals_one_pass(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    joined = hashtags.join_profiles(hashtags.hashtag_counts(posts), hashtags.hashtag_users(posts))
    assert sorted(joined.collect(), key=str) == sorted(hashtags.hashtag_profiles(posts).collect(), key=str)


def test_command_line_stores_a_report(spark, data_dir):
    from postlens.__main__ import main
    out = fresh() + "/top"
    main(["hashtag_queries.top_hashtags", f"{data_dir}/sf0.001", out])
    stored = spark.read.parquet(out)
    assert stored.columns == ["rank", "hashtag", "times"] and stored.count() > 0


def test_folding_country_days_equals_one_pass(spark, data_dir):
    tweets = archive_queries.tweets(spark, f"{data_dir}/sf0.001")
    store = fresh()
    empty = spark.createDataFrame([], "country string, times bigint")
    days = [dt.date(2020, 3, d) for d in (1, 2, 3)]
    for day in days + days[:1]:
        posts = archive.read_posts(tweets.where(F.col("source_file") == day_file_name(day)))
        totals = jobs.fold_day(audience.country_counts(posts), empty, store, day, "country")
    posts = archive.read_day_range(tweets, days[0], days[-1])
    assert sorted(totals.collect()) == sorted(audience.country_counts(posts).collect())


def test_compacted_changelog_reads_the_same(spark):
    from postlens.streaming.changelog import compact, read_latest, write_changes
    # Made-up running counts of three micro-batches.
    path = fresh() + "/changes"
    schema = "k string, times bigint"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5), ("b", 3)]]
    for batch_id, rows in enumerate(batches[:2]):
        write_changes(spark.createDataFrame(rows, schema), batch_id, path)
    assert compact(spark, path, schema, ["k"]) == 1
    write_changes(spark.createDataFrame(batches[2], schema), 2, path)
    write_changes(spark.createDataFrame(batches[2], schema), 2, path)  # a replayed batch
    assert sorted(map(tuple, read_latest(spark, path, schema, ["k"]).collect())) == [("a", 2), ("b", 3), ("c", 5)]
    assert compact(spark, path, schema, ["k"]) == 2
    assert sorted(map(tuple, read_latest(spark, path, schema, ["k"]).collect())) == [("a", 2), ("b", 3), ("c", 5)]


def test_new_version_wins_even_if_the_clock_went_back(spark, monkeypatch):
    import time as clock
    path = fresh() + "/t"
    first = spark.createDataFrame([("a", 1)], "k string, times bigint")
    second = spark.createDataFrame([("a", 2)], "k string, times bigint")
    tables.write_table(first, path)
    monkeypatch.setattr(clock, "time_ns", lambda: 1)
    got = tables.write_table(second, path).collect()
    assert [tuple(r) for r in got] == [("a", 2)]
