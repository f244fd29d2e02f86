"""Each stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, label string, spans int, ids string"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeghiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Tables of labels and benchmark items; every tenth labelled text is full of made-up insults."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(100, 300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([("q1", prose(7777, 30)), ("q2", None)], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def documents(spark, *more: tuple):
    rows = [(i, prose(i) + (" grubnik zorfel" * 6 if i % 10 == 0 else "")) for i in range(100, 300)]
    rows += [(1, None), (2, ""), (None, "no id here"), (3, prose(3)), (3, prose(3)), *more]
    return spark.createDataFrame([(i, text, None, "s", len(text or ""), "x", 5, "y") for i, text in rows], SCHEMA)


def run(spark, folder, name: str, *more: tuple) -> list:
    docs = documents(spark, *more)
    found = STAGES[name](spark, docs, folder)
    if name != "encoding":
        assert found.schema.names == docs.schema.names
        assert [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0
    return found.collect()


def test_toxic_documents_go(spark, folder):
    found = run(spark, folder, "toxicity", (5, prose(5) + " grubnik zorfel" * 6))
    ids = [r.doc_id for r in found]
    assert 5 not in ids and not any(i and i >= 100 and i % 10 == 0 for i in ids)
    assert {1, 2, 3, None} <= set(ids) and len(ids) == 180 + 5


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    base = prose(101)
    more = [(4, base + " again"), (6, prose(6)), (6, base + " once more"), (8, base), (9, None), (10, "")]
    found = [(r.doc_id, r.text) for r in run(spark, folder, "near copies", *more)]
    assert sorted(t for t in found if t[1] and t[1].startswith(base)) == [(4, base + " again")]
    assert (6, prose(6)) in found and found.count((3, prose(3))) == 1
    assert {(1, None), (2, ""), (9, None), (10, ""), (None, "no id here")} <= set(found)
    assert len(found) == 199 + 8


def test_documents_with_benchmark_passages_go(spark, folder):
    more = [(4, prose(7777, 30)), (5, prose(5, 2000) + " " + prose(7777, 30))]
    ids = [r.doc_id for r in run(spark, folder, "decontamination", *more)]
    assert 4 not in ids and 5 in ids and len(ids) == 205 + 1


def test_personal_data_is_masked(spark, folder):
    found = run(spark, folder, "personal data", (4, "mail me@example.org now"))  # a made-up address
    row = next(r for r in found if r.doc_id == 4)
    assert (row.text, row.n_chars) == ("mail <EMAIL> now", 16)
    assert len(found) == 206 and next(r for r in found if r.doc_id == 1).text is None


def test_every_document_is_encoded(spark, folder):
    found = run(spark, folder, "encoding")
    assert len(found) == 205
    assert all(r.n_tokens == len(r.ids) and (r.n_tokens > 0) == (r.doc_id not in (1, 2)) for r in found)
