"""The Jaccard join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import groups, jaccard


def all_pairs(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """(n_shingles, component_id) by id, from comparing every two texts."""
    sets = {}
    for key, text in texts.items():
        found = [w for w in re.split(r"[ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    component = {key: key for key in texts}

    def root(key):
        while component[key] != key:
            key = component[key]
        return key

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((root(a), root(b)))
                    component[high] = low
    return {key: (len(sets[key]), root(key)) for key in texts}


def edited_texts(seed: int) -> dict[int, str | None]:
    """Families of texts that differ in a few words, short texts, copies and odd rows."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefghijklmnop" for b in ("ra", "Lo", "mé", "ti.", "日")]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "One  two", "    "]
    for _ in range(14):
        base = [rng.choice(words) for _ in range(rng.choice([3, 5, 9, 14, 22, 40, 90, 200]))]
        for _ in range(rng.choice([1, 3, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.3:
                copy = copy[:-rng.randint(1, 2)] or copy
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(texts)
    return {3 * i - 5: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(("seed", "words", "percent", "block"), [(1, 3, 90, 128), (2, 5, 80, 128), (3, 3, 80, 3)])
def test_same_components_as_comparing_all_pairs(spark, monkeypatch, seed, words, percent, block):
    monkeypatch.setattr(groups, "BLOCK", block)
    texts = edited_texts(seed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in jaccard.similar_texts(docs, words, percent).collect()}
    assert found == all_pairs(texts, words, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_as_similar_as_wanted_share_a_rare_token(percent):
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 50, jaccard.COUNTERS)
    for _ in range(2000):
        size = int(rng.choice([rng.integers(1, 120), rng.integers(100, 900)]))
        union = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        differ = (100 - percent) * len(union) // 100
        cut = int(rng.integers(0, differ + 1))
        a, b = union[cut:], np.delete(union, rng.permutation(np.arange(cut, len(union)))[:differ - cut])
        if not len(a) or not len(b):
            continue
        offsets = np.array([0, len(a), len(a) + len(b)])
        tokens, owners = jaccard.prefixes(np.concatenate([a, b]), offsets, percent, counts)
        assert set(tokens[owners == 0].tolist()) & set(tokens[owners == 1].tolist())
        assert jaccard.may_link(np.concatenate([a, b]), offsets, percent).all()


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_as_similar_as_wanted_always_share_a_key(percent):
    rng = np.random.default_rng(5)
    for _ in range(2000):
        size = int(rng.choice([rng.integers(1, 120), rng.integers(100, 900)]))
        union = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        differ = (100 - percent) * len(union) // 100
        cut = int(rng.integers(0, differ + 1))
        a, b = union[cut:], np.delete(union, rng.permutation(np.arange(cut, len(union)))[:differ - cut])
        if not len(a) or not len(b):
            continue
        tokens, offsets = np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])
        keys = [set(), set()]
        for found in jaccard.set_keys(tokens, offsets, percent):
            for key, own in zip(found.tolist(), keys, strict=True):
                own.add(key)
        assert keys[0] & keys[1]


def test_unrelated_texts_are_not_compared():
    rng = np.random.default_rng(1)
    common = np.arange(40, dtype=np.uint64)
    sets = [np.sort(np.concatenate([common, rng.integers(1000, 1 << 60, 60, dtype=np.uint64)])) for _ in range(50)]
    near = np.sort(np.concatenate([sets[0][:-5], rng.integers(1000, 1 << 60, 5, dtype=np.uint64)]))
    offsets = np.arange(52) * 100
    assert np.flatnonzero(jaccard.may_link(np.concatenate([*sets, np.sort(near)]), offsets, 80)).tolist() == [0, 50]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, component_id string")
    assert jaccard.similar_texts(empty).count() == 0
    rows = [(7, "a b c d e f", "x"), (7, "a b c d e f", "y"), (None, "a b c d e f", "z"), (9, "a b c d e f", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = jaccard.similar_texts(docs).orderBy(F.col("doc_id").asc_nulls_last()).collect()
    assert [tuple(r)[:3] for r in found] == [(7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 2, None)]
