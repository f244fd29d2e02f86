"""URL parts, listed rules and mined rules, on addresses made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from postlens.llm import url_rules

CASES = {
    "http://WWW.Example.com/en/a?b#c": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "https://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
    "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
    "http://a.net/ES/1": ("a.net", "/ES/1", None, "allow"),
    "x://net/fr/?q=://b.com/": ("net", "/fr/", "net/fr/", "block"),
    "http://site.com": ("site.com", "", None, "allow"),
    "http://site.com?x/": ("site.com", "", None, "allow"),
    "http://site.org\n/a\nb#": ("site.org\n", "/a\nb", None, "allow"),
    "site.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
}


def test_listed_rules(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(CASES)], "page_id long, url string, own string")
    rules = spark.createDataFrame([], "token string, tokens array<string>, confidence double")
    found = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(CASES.values())


def test_mined_rules_block_token_combinations_of_bad_pages(spark):
    urls = [f"http://h{i % 7}.example.org/{a}/{b}/{i}" for i in range(60) for a in ("win", "news") for b in ("casino", "play")]
    rows = [(i, url, "/win/casino/" in url) for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    rules = url_rules.mine_rules(pages.drop("bad"), pages.drop("url"), support=0.05, confidence=0.9)
    assert [r.tokens for r in rules.collect()] == [["casino", "win"]]
    found = url_rules.judge_urls(pages.unionByName(pages), rules)
    assert found.count() == 2 * len(urls)
    verdicts = found.join(pages, "page_id").where((F.col("verdict") == "block") != F.col("bad"))
    assert verdicts.count() == 0


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    rules = url_rules.mine_rules(pages, labels)
    assert rules.count() == 0 and url_rules.judge_urls(pages, rules).count() == 0


def test_labels_that_have_nothing_to_do_with_the_url_give_no_rules(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, f"http://a.org/{rng.choice(words)}/{rng.choice(words)}/{i % 5}", rng.random() < 0.2) for i in range(1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    assert url_rules.mine_rules(pages.drop("bad"), pages.drop("url")).count() == 0
