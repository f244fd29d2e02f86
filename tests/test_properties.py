"""Laws the operators must keep, checked against brute force and round trips."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.ordering import number_rows
from postlens.operators import audience, merge, triplets, users
from postlens.plans import archive_queries
from postlens.sources import archive, cells, sequence_file

POSTS_DDL = ("day date, seq_file string, seq_line bigint, user_id bigint, screen_name string, "
             "lang string, country string, hashtags array<string>")

TAG = st.sampled_from(["a", "A", "b", "B", "c", "d", "é", "É", "zz", None])
POST = st.tuples(st.sampled_from(["u1", "u2", None]), st.one_of(st.none(), st.lists(TAG, max_size=9)))


def brute_force_triplets(rows):
    out = Counter()
    for name, tags in rows:
        if name is None or tags is None or any(t is None for t in tags):
            continue
        low = [t.lower() for t in tags]
        for i, j, k in itertools.combinations(range(len(low)), 3):
            trio = {low[i], low[j], low[k]}
            if len(trio) == 3:
                out[(",".join(sorted(trio)), name)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(POST, max_size=25))
def test_triplets_equal_brute_force(spark, rows):
    data = [(dt.date(2020, 3, 1), "f", i, 1, name, "en", None, tags) for i, (name, tags) in enumerate(rows)]
    posts = spark.createDataFrame(data, POSTS_DDL)
    got = Counter({(r.triplet, r.screen_name): r.times for r in triplets.triplet_user_counts(posts).collect()})
    assert got == brute_force_triplets(rows)
    occurrences = Counter((r.triplet, r.screen_name) for r in triplets.explode_triplets(posts).collect())
    assert occurrences == got


def test_triplet_counts_are_sums_of_author_counts(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    by_author = triplets.triplet_user_counts(posts).groupBy("triplet").agg(F.sum("times").alias("times"))
    assert sorted(by_author.collect()) == sorted(triplets.triplet_counts(posts).collect())


def test_merging_days_one_at_a_time_equals_one_pass(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    days = [r.day for r in posts.select("day").distinct().collect()]
    per_day = [audience.country_counts(posts.where(F.col("day").eqNullSafe(F.lit(d)))) for d in days]
    merged = per_day[0]
    for frame in per_day[1:]:
        merged = merge.merge_counts([merged, frame], "country")
    assert sorted(merged.collect()) == sorted(audience.country_counts(posts).collect())


def test_tag_lists_merge_per_day_equals_one_pass(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    days = [r.day for r in posts.select("day").distinct().collect()]
    per_day = [users.user_hashtags(posts.where(F.col("day").eqNullSafe(F.lit(d)))) for d in days]
    assert sorted(merge.merge_tag_lists(per_day).collect()) == sorted(users.user_hashtags(posts).collect())


def test_cells_round_trip(spark, data_dir):
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    counts = audience.language_counts(posts)
    exported = cells.to_cells(counts, "language", "langs", {"language": "lang", "times": "times"})
    stamped = exported.select(F.lit("language_counts").alias("table_name"), "row_key", "column_name", "value",
                              F.current_timestamp().alias("version"))
    back = cells.from_cells(stamped, "language_counts", {"langs:lang": "language", "langs:times": "times"})
    got = sorted((r.language, int(r.times)) for r in back.collect())
    assert got == sorted((r.language, r.times) for r in counts.collect())


def test_sequence_file_round_trip(spark, data_dir):
    counts = audience.country_counts(archive_queries.posts(spark, f"{data_dir}/sf0.001"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pairs"
    sequence_file.write_sequence_file(counts, "country", "times", path)
    back = sequence_file.read_sequence_file(spark, path)
    assert sorted(back.collect()) == sorted((r.country, str(r.times)) for r in counts.collect())


def test_number_rows_is_contiguous_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5003).alias("k"))
    numbered = number_rows(df.repartition(5), [F.col("k").desc()], "position")
    rows = numbered.collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    assert [r.k for r in sorted(rows, key=lambda r: r.position)] == sorted((r.k for r in rows), reverse=True)


def test_stored_tag_lists_ignore_non_string_arrays(spark):
    # Made-up exported cells: a good list, a list holding a number, a truncated list.
    rows = [("user_hashtags", "@a", "stats:hashtags", '["x", "y"]'),
            ("user_hashtags", "@b", "stats:hashtags", '["x", 1]'),
            ("user_hashtags", "@c", "stats:hashtags", '["x", "y')]
    df = spark.createDataFrame(rows, "table_name string, row_key string, column_name string, value string")
    df = df.withColumn("version", F.current_timestamp())
    assert [(r.handle, r.hashtags) for r in cells.stored_tag_lists(df).collect()] == [("@a", ["x", "y"])]


def test_answers_do_not_depend_on_partitioning(spark, data_dir):
    tweets = archive_queries.tweets(spark, f"{data_dir}/sf0.001")
    one = users.user_hashtags(archive.read_posts(tweets.coalesce(1)))
    many = users.user_hashtags(archive.read_posts(tweets.repartition(13)))
    assert sorted(one.collect()) == sorted(many.collect())


def test_rank_in_groups_equals_a_window(spark):
    from pyspark.sql import Window
    from postlens.functions.ordering import rank_in_groups
    rows = [(g, i, (i * 37) % 11) for g in ["hot", "b", None] for i in range(400 if g == "hot" else 30)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(6)
    order = [F.col("v").desc(), F.col("i").asc()]
    got = rank_in_groups(df, ["g"], order, "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("g", "i", "v", "r").collect(), key=str) == sorted(want.collect(), key=str)


JSON_VALUE = st.recursive(
    st.none() | st.booleans() | st.integers(-10**20, 10**20) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=6),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=8)


@st.composite
def raw_lines(draw):
    import json
    value = draw(JSON_VALUE)
    text = json.dumps(value, ensure_ascii=draw(st.booleans()))
    fault = draw(st.sampled_from(["none", "truncate", "trailing", "unquoted", "pad", "single", "control"]))
    if fault == "truncate" and len(text) > 1:
        text = text[:draw(st.integers(1, len(text) - 1))]
    elif fault == "trailing":
        text = text + draw(st.sampled_from([" }x", "garbage", " {\"b\": 1}"]))
    elif fault == "unquoted" and isinstance(value, dict) and value:
        key = next(iter(value))
        if key.isidentifier():
            text = text.replace(json.dumps(key, ensure_ascii=False) + ":", key + ":", 1)
    elif fault == "pad":
        text = "  \t" + text + " \t "
    elif fault == "single" and '"' in text:
        text = text.replace('"', "'", 2)
    elif fault == "control" and '"' in text:
        at = text.index('"') + 1
        text = text[:at] + "\t" + text[at:]
    return text


def is_object_line(line: str) -> bool:
    """Strict decoding of the first JSON value of the line, which must be an object."""
    import json

    def reject(token):
        raise ValueError(token)

    try:
        value, _ = json.JSONDecoder(parse_constant=reject).raw_decode(line.strip(" \t\r\n"))
    except ValueError:
        return False
    return isinstance(value, dict)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_lines(), min_size=20, max_size=60))
def test_object_lines_match_a_strict_decoder(spark, lines):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], archive.LINE_SCHEMA)
    kept = {r.line_no for r in archive.parse_posts(df).collect()}
    assert kept == {i for i, v in enumerate(lines) if is_object_line(v)}
    dropped = {r.line_no for r in archive.raw_line_quarantine(df).collect()}
    assert kept.isdisjoint(dropped) and kept | dropped == set(range(len(lines)))


USER_POST = st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from([10, 11, None]),
                      st.sampled_from(["ana", "Ana", "bo", None]), st.integers(0, 50))


def brute_force_user_counts(rows):
    groups = {}
    for day, uid, name, line in rows:
        if uid is None or name is None:
            continue
        count, latest = groups.get((day, uid), (0, None))
        if latest is None or (f"f{day}", line) >= latest[0]:
            latest = ((f"f{day}", line), name)
        groups[(day, uid)] = (count + 1, latest)
    totals = Counter()
    for count, (_, name) in groups.values():
        totals["@" + name] += count
    return totals


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(USER_POST, max_size=40, unique_by=lambda r: (r[0], r[3])))
def test_user_counts_equal_brute_force(spark, rows):
    data = [(dt.date(2020, 3, day), f"f{day}", line, uid, name, None, None, None) for day, uid, name, line in rows]
    posts = spark.createDataFrame(data, POSTS_DDL)
    got = Counter({r.handle: r.times for r in users.user_counts(posts).collect()})
    assert got == brute_force_user_counts(rows)


def test_rankings_do_not_depend_on_partitioning(spark, data_dir):
    from postlens.operators import hashtags, search
    tweets = archive_queries.tweets(spark, f"{data_dir}/sf0.001")
    results = []
    for frame in (tweets.coalesce(1), tweets.repartition(11)):
        posts = archive.read_posts(frame)
        results.append((sorted(hashtags.top_hashtags_by_day(posts, 3).collect(), key=str),
                        sorted(search.search_user_counts(users.user_counts(posts), "a").collect(), key=str)))
    assert results[0] == results[1]


def test_daily_ranking_beyond_the_group_limit_threshold(spark, data_dir):
    from postlens.operators import hashtags
    posts = archive_queries.posts(spark, f"{data_dir}/sf0.001")
    windowed = sorted(hashtags.top_hashtags_by_day(posts, 7).collect(), key=str)
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "5")
    try:
        distributed = sorted(hashtags.top_hashtags_by_day(posts, 7).collect(), key=str)
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert distributed == windowed


def test_top_k_numbers_rows_in_order(spark):
    from postlens.functions import ordering
    df = spark.range(0, 3000, numPartitions=5).select((F.col("id") * 7 % 1000).alias("v"), F.col("id"))
    want = sorted(((i * 7 % 1000, i) for i in range(3000)), key=lambda r: (-r[0], r[1]))
    for k in (0, 1, 1200, 5000):
        got = sorted(ordering.top_k(df, [F.col("v").desc(), F.col("id").asc()], k).collect(), key=lambda r: r["rank"])
        assert [tuple(r) for r in got] == [(*row, i + 1) for i, row in enumerate(want[:k])]
