"""Periodic runs against a search over all periods, on words made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from postlens.llm import periodic


def runs_by_periods(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 3 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("least", [3, 9, 24])
def test_same_runs_as_trying_all_periods(least):
    rng = random.Random(least)
    texts = []
    for _ in range(700):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.choice(rng.choice(["ab", "abcdA"])) for _ in range(rng.randint(1, 7))]
            words += (part * rng.randint(1, 9))[:rng.randint(1, 60)]
        texts.append(words)
    runs = periodic._run_columns(pa.array([rng.choice([" ", "\n\t"]).join(w) for w in texts]), least, False)[0]
    assert [[tuple(r.values()) for r in own] for own in runs.to_pylist()] == [runs_by_periods(w, least) for w in texts]


def test_odd_rows_and_collapsed_text(spark):
    song = "oh no " * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " la  la " * 12 + "end", None), (3, " la  la " * 12 + "end", None), (4, song, "y"),
            (5, "LA la " * 11 + "LA", "no-break space")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Runs string")
    found = periodic.find_runs(docs, collapsed_column="short").orderBy("doc_id").collect()
    assert [r.short for r in found] == ["", "", "la end", "la end", "oh no", " ".join(["LA la"] * 11 + ["LA"])]
    assert [[tuple(x) for x in r.runs] for r in found] == [[], [], [(0, 24, 1)], [(0, 24, 1)], [(0, 40_000, 2)], []]
    assert periodic.find_runs(docs.limit(0)).count() == 0
