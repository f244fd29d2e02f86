"""Clean posts, account histories, related and rising tags, numbered lines and hourly counts, on made-up posts."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators import cleaning, hashtags
from postlens.plans import archive_jobs
from postlens.sources import archive
from postlens.streaming import jobs as streaming


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def decoded(spark, rows: list[dict]):
    """Rows of the decoded archive from a few fields each."""
    made = [(r.get("file", "tweet_01_03_2020.nljson"), r["line"], r.get("id"), r.get("at"),
             (r.get("user"), r.get("name"), None), None, None,
             ([(tag,) for tag in r["tags"]],) if "tags" in r else None, None,
             ((r["deletes"], None),) if "deletes" in r else None) for r in rows]
    return spark.createDataFrame(made, streaming.TWEETS_SCHEMA)


def test_clean_posts_and_the_report_of_dropped_rows(spark):
    late = "tweet_02_03_2020.nljson"
    rows = [{"line": 1, "id": "a"}, {"line": 1, "id": "a"}, {"line": 9, "id": "a", "file": late}, {"line": 3, "id": "b"},
            {"line": 4, "id": "b", "file": "x.nljson"}, {"line": 5, "deletes": "b"}, {"line": 5, "deletes": "zz", "file": late},
            {"line": 6}, {"line": 6}, {"line": 7}, {"line": 8, "id": "c", "file": "x.nljson"}, {"line": 9, "id": "c"},
            {"line": 2, "id": " a"}, {"line": 11, "deletes": None}]
    path = fresh()
    stored, report = archive_jobs.store_clean_posts(decoded(spark, rows), path)
    got = sorted(((r.post_id, r.seq_file[6:8], r.seq_line) for r in stored.collect()), key=str)
    assert got == sorted([("a", "01", 1), (None, "01", 6), (None, "01", 7), ("c", "01", 9), (" a", "01", 2)], key=str)
    assert {r.reason: r.rows for r in report.collect()} == {"notice": 3, "deleted": 2, "copy": 4}
    empty = decoded(spark, rows).limit(0)
    assert archive_jobs.store_clean_posts(empty, fresh())[0].count() == 0


@pytest.mark.parametrize("block", [1, 3, 100_000])
def test_account_history_equals_a_walk_over_the_posts(spark, block):
    rng = random.Random(5)
    posts = [(dt.date(2020, 3, rng.randint(1, 3)), line, rng.choice([7, 8]), rng.choice("aaaaAb")) for line in range(120)]
    frame = spark.createDataFrame([*posts, (None, 500, 7, "a"), (posts[0][0], 501, None, "a"), (posts[0][0], 502, 7, None)],
                                  "day date, seq_line bigint, user_id bigint, screen_name string")
    want = []
    for user in (7, 8):
        own = sorted(p for p in posts if p[2] == user)
        for i, (name, run) in enumerate(itertools.groupby(own, key=lambda p: p[3])):
            run = list(run)
            want.append((user, i + 1, "@" + name, run[0][0], run[-1][0], len(run)))
    assert sorted(map(tuple, cleaning.account_history(frame, block).collect())) == want


def test_related_tags_equal_counting_by_hand(spark):
    rng = random.Random(2)
    posts = [[rng.choice(["A", "a", "b", "c", "d", "é", "É", "f"]) for _ in range(rng.randint(0, 5))] for _ in range(150)]
    posts += [None, ["x", None, "y"], ["alone", "ALONE"]]
    frame = spark.createDataFrame([(tags,) for tags in posts], "hashtags array<string>")
    together, used = Counter(), Counter()
    for tags in posts:
        own = {t.lower() for t in itertools.takewhile(lambda t: t is not None, tags or [])}
        used.update(own)
        together.update(itertools.permutations(own, 2))
    want = []
    for tag in used:
        best = sorted((-n, other) for (one, other), n in together.items() if one == tag)[:3]
        want += [(tag, i + 1, other, -n, used[tag], -n / used[tag]) for i, (n, other) in enumerate(best)]
    assert sorted(map(tuple, hashtags.related_hashtags(frame, 3).collect())) == sorted(want)


def test_a_day_after_a_gap_has_no_rising_tags(spark):
    day = [None] + [dt.date(2020, 3, d) for d in range(1, 7)]
    posts = [(day[1], ["a", "b"]), (day[2], ["a", "A", "b"]), (day[3], None), (day[4], ["b", "c", "b"]), (day[6], ["a"]), (None, ["a"])]
    frame = spark.createDataFrame(posts, "day date, hashtags array<string>")
    assert sorted(map(tuple, hashtags.trending_hashtags(frame).collect())) == [
        (day[2], 1, "a", 2, 1, 1), (day[4], 1, "b", 2, 0, 2), (day[4], 2, "c", 1, 0, 1)]


@pytest.mark.parametrize("split", [64, 1000, 1 << 27])
def test_lines_are_numbered_whatever_the_split_size(spark, split):
    folder = fresh()
    rng = random.Random(3)
    want = []
    for name in ("tweet_01_03_2020.nljson", "b.nljson", "empty.nljson"):
        lines = [] if name == "empty.nljson" else ["é" * rng.choice([0, 1, 30]) + str(i) * rng.randint(0, 1) for i in range(90)]
        with open(f"{folder}/{name}", "w", encoding="utf-8-sig" if name[0] == "b" else "utf-8", newline="") as out:
            out.write("".join(line + rng.choice(["\n", "\r\n"]) for line in lines))
        want += [(name, i, line) for i, line in enumerate(lines)]
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", 10)
    try:
        got = archive.read_numbered_lines(spark, folder).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got)) == sorted(want)


def test_hourly_counts_do_not_depend_on_arrival(spark):
    rng = random.Random(8)
    start = dt.datetime(2020, 3, 1, 22, 30)
    rows = []
    for line in range(150):
        post = rng.randrange(60)
        at = start + dt.timedelta(minutes=7 * post)
        rows.append({"line": line, "id": str(post), "at": at, "tags": ["A", "a", f"t{post % 4}", None, "lost"]})
    rows += [{"line": 900, "id": None, "at": start, "tags": ["a"]}, {"line": 901, "id": "x", "tags": ["a"]}]
    want = Counter()
    for post in {r["id"] for r in rows[:150]}:
        at = start + dt.timedelta(minutes=7 * int(post))
        want.update((at.date(), at.hour, tag) for tag in ("a", f"t{int(post) % 4}"))
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        landing, work = fresh(), fresh()
        for part in range(3):  # a run for each arrival, as after a stop
            decoded(spark, rows[part::3]).coalesce(1).write.parquet(f"{landing}/{part}")
            got = streaming.hourly_hashtags_stream(spark, f"{landing}/*", f"{work}/ck", f"{work}/out")
        assert {(r.day, r.hour, r.hashtag): r.posts for r in got.collect()} == dict(want)
    # A batch that was written twice counts once.
    again = spark.read.parquet(f"{work}/out").where("batch_id = 1")
    again.write.mode("append").partitionBy("batch_id").parquet(f"{work}/out")
    assert sum(r.posts for r in streaming.read_hourly_hashtags(spark, f"{work}/out").collect()) == sum(want.values())


def test_history_is_stored_by_account(spark, data_dir):
    history = archive_jobs.account_history_job(spark, f"{data_dir}/sf0.001")
    clean = cleaning.clean_posts(archive.read_table(spark, f"{data_dir}/sf0.001", "tweets"))
    taken = clean.where("day is not null and user_id is not null and screen_name is not null").count()
    assert history.agg(F.sum("posts")).first()[0] == taken
