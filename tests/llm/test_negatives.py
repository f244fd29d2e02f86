"""Hard negatives against a ranking of all rows, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import negatives


def by_ranking(rows: list[tuple], positives: int, count: int) -> list[tuple]:
    sound = [(key, np.floor(256 * np.array(v, float)), label) for key, v, label in rows
             if None not in (key, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in sound:
        if anchor % 4:
            continue
        ranked = sorted((-int(vector @ v), key, other) for key, v, other in sound if len(v) == len(vector) and key != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:count]
            found += [(anchor, positive, i + 1, r[1], -score, -r[0]) for i, r in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize(("spread", "rows", "bucket"), [(0.3, 8192, 1024), (1.5, 60, 8), (0.0, 50, 7)])
def test_same_negatives_as_ranking_all_rows(spark, monkeypatch, spread, rows, bucket):
    monkeypatch.setattr(negatives, "ROWS", rows)
    monkeypatch.setattr(negatives, "ANCHORS", rows // 3)
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    table = [(i, (rng.choice([0.2, 1, 5]) * (centres[i % 6] + spread * rng.normal(size=12))).tolist(), int(rng.integers(0, 3)))
             for i in range(240)]
    table += [(240, None, 1), (244, [None] * 12, 1), (248, [float("nan")] * 12, 1), (252, [0.0] * 12, 1), (256, [1.0], 1),
              (257, [2.0], 1), (258, [1.5], 2), (260, table[0][1], None), (None, table[0][1], 1), (264, [], 2)]
    vectors = spark.createDataFrame([(*r, 5) for r in table], "vec_id long, embedding array<double>, label int, rank int")
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 4 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == by_ranking(table, 3, 4)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0).count() == 0
