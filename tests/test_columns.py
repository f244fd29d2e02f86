"""The per-field rules: file-name days, numeric ids, tag cuts, key prefixes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlens.functions.columns import day_from_file, first_null_cut, is_clean_tag_list, user_id_from_text
from postlens.functions.languages import LANGUAGE_NAMES, language_name
from postlens.sources import cells


def test_day_from_file(spark):
    names = ["tweet_01_03_2020.nljson", "tweet_31_02_2020.nljson", "tweet_1_3_2020.nljson",
             "tweets_extra_batch.nljson", "dir/tweet_01_03_2020.nljson", "tweet_29_02_2020.nljson", None]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r.d for r in df.select(day_from_file("f").alias("d")).collect()]
    assert got == [dt.date(2020, 3, 1), None, None, None, None, dt.date(2020, 2, 29), None]


def test_user_id_from_text(spark):
    texts = [" 12 ", "+5", "-3", "12L", "n/a", "x123", "", None, "9223372036854775807", "9223372036854775808", "1.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(user_id_from_text("t").alias("v")).collect()]
    assert got == [12, 5, -3, None, None, None, None, None, 9223372036854775807, None, None]


def test_first_null_cut_and_clean_lists(spark):
    lists = [["a", "b"], ["a", None, "c"], [None, "a"], [], None]
    df = spark.createDataFrame([(x,) for x in lists], "t array<string>")
    rows = df.select(first_null_cut(F.col("t")).alias("cut"), is_clean_tag_list(F.col("t")).alias("clean")).collect()
    assert [r.cut for r in rows] == [["a", "b"], ["a"], [], [], None]
    assert [r.clean for r in rows] == [True, False, False, True, False]


def test_language_codes_are_exact(spark):
    codes = ["en", "EN", "zh", "zh-CN", "hi-Latn", "am", "und", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.n for r in df.select(language_name("c").alias("n")).collect()]
    assert got == ["English", None, None, "Simplified Chinese", "Latinized Hindi", "Ahmharic", None, None, None]
    assert len(LANGUAGE_NAMES) == 70


def test_key_prefix_is_plain_text(spark):
    # Made-up exported cells whose keys contain regular-expression characters.
    rows = [("t", "@a.b", "stats:user", "x"), ("t", "@axb", "stats:user", "y"), ("t", "@a.b", "other:x", "z")]
    df = spark.createDataFrame(rows, "table_name string, row_key string, column_name string, value string")
    df = df.withColumn("version", F.current_timestamp())
    got = cells.read_result(df, "t", key_prefix="@a.", family="stats").collect()
    assert [(r.row_key, r.value) for r in got] == [("@a.b", "x")]


def test_decoded_tag_lists(spark):
    from postlens.sources import archive
    # Made-up raw lines: a JSON null in the list, an entity without text, an empty list, no list.
    rows = [("tweet_01_03_2020.nljson", 0, '{"entities":{"hashtags":[null,{"text":"a"}]}}'),
            ("tweet_01_03_2020.nljson", 1, '{"entities":{"hashtags":[{},{"text":"a"}]}}'),
            ("tweet_01_03_2020.nljson", 2, '{"entities":{"hashtags":[]}}'),
            ("tweet_01_03_2020.nljson", 3, '{"entities":{}}'),
            ("tweet_01_03_2020.nljson", 4, '{"entities":{"hashtags":[{"text":"a"},7]}}')]
    df = spark.createDataFrame(rows, archive.LINE_SCHEMA)
    got = [r.hashtags for r in archive.decode_lines(df).orderBy("line_no").collect()]
    assert got == [None, [None, "a"], [], None, None]


def test_json_object_rule_is_standard_json(spark):
    from postlens.sources import archive
    # Made-up raw lines: valid, single-quoted, raw tab inside a string, tab between tokens, an apostrophe in text.
    rows = [("f", 0, '{"a": 1}'), ("f", 1, "{'a': 1}"), ("f", 2, '{"a": "x\ty"}'), ("f", 3, '{"a":\t1}'),
            ("f", 4, '{"text": "don\'t"}'), ("f", 5, '{"a": NaN}')]
    df = spark.createDataFrame(rows, archive.LINE_SCHEMA)
    assert sorted(r.line_no for r in archive.parse_posts(df).collect()) == [0, 3, 4]
