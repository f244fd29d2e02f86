"""Near-duplicate vectors against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from postlens.llm import groups
from postlens.llm.embeddings import near_duplicates


def by_cosines(rows: list[tuple], least: float) -> dict[int, tuple]:
    def sound(row):
        v = row[1]
        return row[2] is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = {row[0]: set() for row in rows}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and sound(a) and sound(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    found = {}
    for key in sorted(links):
        reached, todo = {key}, [key]
        while todo:
            todo += (new := links[todo.pop()] - reached)
            reached |= new
        found[key] = (len(links[key]), min(reached), min(reached) == key)
    return found


@pytest.mark.parametrize("block", [128, 5])
def test_same_links_as_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = []
    for size in (1, 1, 2, 3, 40):
        centre = rng.normal(size=48)
        vectors += [(centre + rng.normal(size=48) * 0.12).tolist() for _ in range(size)]
    vectors += [(centre + rng.normal(size=48) * width).tolist() for width in np.linspace(0.02, 0.3, 30)]
    vectors += [vectors[-1]] * 4 + [[2 * x for x in vectors[3]], [-x for x in vectors[3]]]
    odd = [None, [], [0.0] * 48, [None, *[1.0] * 47], [float("nan"), *[1.0] * 47], [float("inf"), *[1.0] * 47], [1.0], [3.0]]
    rows = [(i, v, int(i % 17 == 0)) for i, v in enumerate(vectors + odd)] + [(900, vectors[-3], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, item string")
    found = {r[0]: tuple(r)[1:] for r in near_duplicates(table).collect()}
    assert found == by_cosines(rows, 0.93)


def test_close_copies_are_not_compared(spark, monkeypatch):
    """Vectors near the centre of their cell link without being sent to each other's block."""
    monkeypatch.setattr(groups, "BLOCK", 10)
    sent = []
    blocks = groups.untied_blocks
    monkeypatch.setattr(groups, "untied_blocks", lambda members: sent.append(blocks(members)) or sent[-1])
    rng = np.random.default_rng(3)
    centre = rng.normal(size=32)
    rows = [(i, (centre + rng.normal(size=32) * 0.05).tolist(), 0) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(299, 0)}
    assert sent[0].count() == 0


def test_finds_nearly_all_pairs_at_the_least_cosine(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        a = rng.normal(size=64)
        a /= np.linalg.norm(a)
        b = rng.normal(size=64)
        b -= (a @ b) * a
        rows += [(2 * i, a.tolist(), 0), (2 * i + 1, (0.931 * a + np.sqrt(1 - 0.931 ** 2) * b / np.linalg.norm(b)).tolist(), 0)]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 1").count() >= 0.97 * 800


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
