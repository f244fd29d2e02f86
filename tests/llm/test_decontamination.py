"""Benchmark passages against a plain search, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from postlens.llm.decontamination import find_contamination


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_search(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item)) if item is not None else None
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 1 << 20), (4, 700)])
def test_same_hits_as_a_plain_search(spark, window, block_bytes):
    rng = random.Random(9)
    vocabulary = ["The", "an", "é", "ÉA", "7", "x9", "日本", "of", "run"]
    def draw(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, rng.choice([" ", ", ", "\n"]).join(draw(rng.choice([1, 3, 12, 13, 14, 40])))) for i in range(40)]
    items += [(7, items[0][1]), (None, items[5][1]), (90, None), (91, ""), (92, "--"), (93, items[6][1])]
    docs = [(0, None), (1, ""), (2, "..."), (3, items[9][1])]
    for i in range(60):
        words = draw(rng.choice([5, 30, 300]))
        if rng.random() < 0.6:
            passage = (rng.choice(items)[1] or "").split()
            words[rng.randrange(len(words)):0] = passage[rng.randint(0, 2):]
        docs.append((4 + i, rng.choice([" ", "; "]).join(words)))
    docs.append(docs[-1])
    found = find_contamination(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string"),
                               spark.createDataFrame(items, "item_id long, text string"), window,
                               block_bytes=block_bytes)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect())
    assert got == sorted((d, *by_search(text, items, window)) for d, text in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items, keep=["doc_id"]).collect()] == [(1, 2, 0, [], False)]
    assert find_contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
