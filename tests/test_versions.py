"""Stores show finished writes only, replace whole parts, and publish several tables together."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.__main__ import main
from postlens.plans import archive_jobs, jobs, ranking_store
from postlens.sources import archive, tables


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_a_write_that_stops_halfway_stays_invisible(spark, monkeypatch):
    path = fresh()
    old = {name: spark.createDataFrame([(name, 1)], "k string, n int") for name in ("a", "b")}
    new = {name: df.withColumn("n", F.lit(2)) for name, df in old.items()}
    tables.write_tables(old, path)
    broken = new | {"b": new["b"].withColumn("n", F.raise_error(F.lit("stopped")).cast("int"))}
    with pytest.raises(Exception, match="stopped"):
        tables.write_tables(broken, path)
    assert [rows(tables.read_current(spark, path, name)) for name in ("a", "b")] == [[("a", 1)], [("b", 1)]]
    monkeypatch.setattr(tables, "_record", lambda *_: None)
    tables.write_tables(new, path)
    monkeypatch.undo()
    assert rows(tables.read_current(spark, path, "a")) == [("a", 1)]
    tables.write_tables(new, path)
    assert [rows(tables.read_current(spark, path, name)) for name in ("a", "b")] == [[("a", 2)], [("b", 2)]]


def test_parts_are_replaced_whole_even_by_nothing(spark):
    path = fresh()
    day = [dt.date(2020, 3, d) for d in range(1, 5)]

    def frame(*found):
        return spark.createDataFrame(list(found), "day date, n int")

    tables.write_by_day(frame((day[0], 1), (day[1], 1), (day[1], 2), (None, 1)), path)
    tables.write_by_day(frame((day[1], 3), (day[2], 3)), path)
    stored = tables.write_parts(frame((None, 4)), path, "day", ["day"], replaced=frame((day[2], 0), (day[3], 0)))
    assert rows(stored) == sorted([(day[0], 1), (day[1], 3), (None, 4)], key=str)
    assert rows(tables.write_by_day(frame(), path)) == rows(stored)
    # Replaced days are left out before any file is opened.
    assert "PartitionFilters: [(NOT (run" in stored._jdf.queryExecution().toString()
    assert rows(tables.write_table(frame((day[3], 9)), path)) == [(day[3], 9)]
    with pytest.raises(ValueError, match="no table"):
        tables.read_current(spark, fresh())


def test_files_without_a_day_are_ingested_side_by_side(spark):
    # Made-up raw lines.
    good = '{"lang": "en"}'
    path = fresh()
    schema = "source_file string, line_no bigint, value string"
    first = [("x.nljson", 1, good), ("y.nljson", 1, good), ("tweet_01_03_2020.nljson", 1, good)]
    jobs.ingest_lines(spark.createDataFrame(first, schema), path)
    jobs.ingest_lines(spark.createDataFrame([("y.nljson", 2, good)], schema), path)
    stored = jobs.ingest_lines(spark.createDataFrame([("tweet_01_03_2020.nljson", 1, "[]")], schema), path)
    assert rows(stored.select("source_file", "line_no")) == [("x.nljson", 1), ("y.nljson", 2)]


def test_results_of_one_refresh_equal_their_own_reports(spark, data_dir):
    lines = archive.read_table(spark, f"{data_dir}/sf0.001", "tweet_lines")
    path = fresh()
    results = archive_jobs.refresh_results(lines, path)
    want = archive_jobs.site_results(archive.posts_from_lines(lines))
    assert len(results) == 9
    for name, stored in results.items():
        assert rows(stored) == rows(want[name]) != [], name
    keys = archive_jobs.result_keys(results)
    assert keys.count() == keys.select("table_name", "row_key").distinct().count()
    found = {r.row_key for r in keys.where("table_name = 'daily_rankings'").collect()}
    assert "2020-03-01-0" in found
    undated = results["daily_rankings"].withColumn("day", F.lit(None).cast("date")).limit(1)
    assert archive_jobs.result_keys({"daily_rankings": undated}).first().row_key.startswith("row-")
    aside = tables.read_current(spark, f"{path}/quarantine/lines").count()
    assert aside + tables.read_current(spark, f"{path}/posts").count() == lines.count()


def test_a_stored_ranking_is_served_by_later_runs(spark, data_dir, capsys):
    store, tables_dir = f"{fresh()}/ranking", f"{data_dir}/sf0.001"
    main(["rank-days", tables_dir, store, "2020-03-01", "2020-03-03"])
    before = rows(tables.read_current(spark, store))
    capsys.readouterr()
    main(["serve-ranking", store, "2020-03-02", "--start", "3", "--end", "5"])
    printed = [line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line]
    want = [r for r in before if r[0] == dt.date(2020, 3, 2) and 3 <= r[1] <= 5]
    assert [(r[0].isoformat(), str(r[1]), r[2], str(r[3])) for r in sorted(want, key=lambda r: r[1])] == [
        tuple(line) for line in printed]
    main(["rank-days", tables_dir, store, "2020-03-04", "2020-03-04"])
    assert set(r for r in before if r[0] != dt.date(2020, 3, 4)) <= set(rows(tables.read_current(spark, store)))
    assert ranking_store.serve_ranking(spark, store, dt.date(1999, 1, 1)).count() == 0
