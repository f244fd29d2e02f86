"""Toxicity, quality and language models: accuracy on documents kept out of training, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import languages, quality, toxicity

ODD = [(1, None), (2, ""), (3, "  \n "), (4, "123 -- !!"), (5, "word " * 100_000), (5, "word " * 100_000), (None, "Ab")]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "x") for row in ODD], "doc_id long, text string, score string")


def test_toxic_documents_are_told_from_clean_ones(tables):
    docs, labels = tables
    model = toxicity.fit_severity(docs, toxicity.severity_grades(labels.where("doc_id % 4 != 0")))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    found = toxicity.score_severity(docs, model, keep=["doc_id"]).join(labels.where("doc_id % 4 = 0"), "doc_id")
    counts = found.groupBy("toxic").agg(F.avg((F.col("toxic_chance") >= toxicity.REJECT_CHANCE).cast("double")), F.avg("severity")).collect()
    rates = {row[0]: row[1:] for row in counts}
    assert rates[1][0] > 0.75 and rates[0][0] < 0.005 and rates[1][1] > 0.5 > 0.1 > rates[0][1]


def test_ordinal_fit_orders_three_grades():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 4)) < 0.3
    grade = np.digitize(features @ [3, 2, 0, 0] + rng.logistic(size=3000) * 0.3, [1, 4])
    weights, thresholds = toxicity.fit_cumulative_link(*np.nonzero(features), 4, grade)
    assert weights[0] > weights[1] > 1 > abs(weights[2]) and thresholds[0] < thresholds[1]


def test_quality_of_documents_kept_out_of_training(tables):
    docs, labels = tables
    model = quality.fit_quality(docs, labels.where("doc_id % 4 != 0"))
    found = quality.score_quality(docs, model, keep=["doc_id"]).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = found.select(F.avg(F.expr("double((score >= 0.3) = (quality = 1))"))).first()[0]
    assert right > 0.97


def test_factor_sum_equals_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    x, values = rng.normal(size=(3, 5)), rng.normal(size=(6, 4))
    v = values[:5, 1:]
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(5) for j in range(i)) for r in x]
    assert np.allclose(quality._total(x, x * x, x @ v, values), values[5, 0] + x @ values[:5, 0] + pairs)


def test_language_of_documents_kept_out_of_training(tables):
    docs, _ = tables
    model = languages.fit_languages(docs.where("doc_id % 4 != 0"))
    found = languages.find_languages(docs.where("doc_id % 4 = 0"), model)
    assert found.select(F.avg(F.expr("double(lang = lang_pred)"))).first()[0] > 0.98


def test_a_text_in_two_languages_has_both(spark, tables):
    docs, _ = tables
    model = languages.fit_languages(docs)
    halves = [docs.where(f"lang = '{x}' and n_chars between 1500 and 1600").orderBy("doc_id").first().text for x in ("de", "es")]
    row = languages.find_languages(spark.createDataFrame([("\n".join(halves),)], "text string"), model).first()
    assert set(row.languages) == {"de", "es"} and sum(row.languages.values()) == pytest.approx(1)


def test_odd_rows_get_scores(tables, odd):
    docs, labels = tables
    scored = [toxicity.score_severity(odd, toxicity.fit_severity(docs, toxicity.severity_grades(labels)), keep=["doc_id"]),
              quality.score_quality(odd, quality.fit_quality(docs, labels), keep=["doc_id"])]
    for found in scored:
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(ODD) and rows[0][1:] == rows[1][1:] and rows[4] == rows[5]
        assert all(0 <= x <= 2 for r in rows for x in r[1:])
    rows = languages.find_languages(odd, languages.fit_languages(docs)).collect()
    assert [r.lang_pred == "und" and r.score == 0 for r in rows] == [True] * 4 + [False] * 3


def test_empty_tables(tables, odd):
    docs, labels = tables
    none, nobody = docs.limit(0), labels.limit(0)
    for training, marks in ((none, labels), (docs, nobody)):
        severity = toxicity.fit_severity(training, toxicity.severity_grades(marks))
        assert toxicity.score_severity(odd, severity).where("toxic_chance < 0.01").count() == len(ODD)
        assert quality.score_quality(odd, quality.fit_quality(training, marks)).select("score").distinct().count() == 1
    model = languages.fit_languages(none)
    assert languages.find_languages(odd, model).where("lang_pred = 'und'").count() == len(ODD)
    assert languages.find_languages(none, model).count() == 0
