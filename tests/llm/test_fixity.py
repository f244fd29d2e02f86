"""The audit against a direct comparison of records, with damage made up for the test."""

from __future__ import annotations

import pytest

from postlens.llm import fixity


@pytest.fixture
def pages(spark):
    rows = [(i, f"http://a.example/{i}", f"page {i} " * (i % 30 + 1), "x") for i in range(600)]
    rows += [(600, None, None, "x"), (601, "", "", "x"), (None, "u", "no number", "x"), (5, "u", "same number", "y")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, offset string")


def test_equal_replicas_have_no_differences(pages):
    assert fixity.audit(fixity.manifest(pages), fixity.manifest(pages.repartition(7))).count() == 0
    empty = fixity.manifest(pages.limit(0))
    assert fixity.audit(empty, empty).count() == 0
    assert fixity.audit(fixity.manifest(pages), empty).where("status != 'missing'").count() == 0


def test_finds_exactly_the_damaged_records(pages):
    damaged = pages.where("page_id is null or page_id not in (599)").selectExpr(
        "page_id", "url", "if(page_id in (17, 300), replace(html, 'page', 'pAge'), html) as html", "offset")
    whole = fixity.manifest(pages)
    found = fixity.audit(whole, fixity.manifest(damaged), range_bytes=500, fanout=3, levels=8)
    by_id = {}
    for row in found.collect():
        by_id.setdefault(row.status, set()).add(row.record_id)
    assert by_id["altered"] == {17, 300} and by_id["missing"] == {599}
    assert by_id.get("moved", set()) <= {600, 601} and set(by_id) <= {"altered", "missing", "moved"}


def test_only_children_of_differing_nodes_are_compared(pages, monkeypatch):
    compared = []
    plain = fixity._differing
    monkeypatch.setattr(fixity, "_differing", lambda a, b: compared.append((a.count(), b.count())) or plain(a, b))
    damaged = pages.selectExpr("page_id", "url", "if(page_id = 17, replace(html, 'page', 'pAge'), html) as html", "offset")
    found = fixity.audit(fixity.manifest(pages), fixity.manifest(damaged), range_bytes=500, fanout=3, levels=6)
    assert found.count() == 1
    assert compared[0][0] > 1 and all(a <= 3 and b <= 3 for a, b in compared[2:])
