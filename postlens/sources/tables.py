"""Versioned Parquet tables behind a record of what is current.

A store is a folder of tables.  Every write puts its rows in a new ``run``
folder of each table, and then adds one line to the store's record.  The line
names the tables written and, for a table kept in parts (such as days), the
parts that the run replaces.  Readers open only the runs that the record makes
current, so they never see an unfinished write, and tables written together
change together.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = "versions"
ROWS = "rows"


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Stores ``df`` as the new content of the store at ``path`` and returns the stored table.

    ``sort_by`` sorts each file by a key (no shuffle), so Parquet row-group
    statistics let key and prefix lookups skip most of a stored table.
    """
    return write_tables({ROWS: df}, path, {ROWS: sort_by or []})[ROWS]


def write_tables(frames: Mapping[str, DataFrame], path: str,
                 sort_by: Mapping[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Stores several tables, by name, and makes them current together; returns the stored ones.

    If the write stops before its end, all of them keep their old content.
    """
    spark = next(iter(frames.values())).sparkSession
    run = _next_run(spark, path)
    for name, df in frames.items():
        keys = (sort_by or {}).get(name)
        (df.sortWithinPartitions(*keys) if keys else df).write.parquet(_run_folder(path, name, run))
    _record(spark, path, run, [{"name": name, "schema": df.schema.jsonValue()} for name, df in frames.items()])
    return {name: read_current(spark, path, name) for name in frames}


def write_by_day(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Stores ``df`` partitioned by ``day``, replacing the days it holds; other stored days stay.

    Returns the whole stored table.  An empty ``df`` replaces nothing.
    """
    return write_parts(df, path, "day", ["day"], sort_by)


def write_parts(df: DataFrame, path: str, part: str, partition_by: list[str], sort_by: list[str] | None = None,
                replaced: DataFrame | None = None) -> DataFrame:
    """Stores ``df`` in place of the parts it holds, by the column ``part``; returns the whole stored table.

    ``part`` must be among the partition columns.  The parts in ``replaced``, a
    frame with that column, are replaced even if ``df`` has no row for them.
    """
    spark = df.sparkSession
    run = _next_run(spark, path)
    folder = _run_folder(path, ROWS, run)
    rows = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
    rows.write.partitionBy(*partition_by).parquet(folder)
    held = spark.read.schema(df.schema).parquet(folder).select(part)
    parts = (held if replaced is None else held.unionByName(replaced.select(part))).select(_part_text(part)).distinct()
    _record(spark, path, run, [{"name": ROWS, "schema": df.schema.jsonValue(), "part": part,
                                "parts": sorted(row[0] for row in parts.collect())}])
    return read_current(spark, path)


def read_current(spark: SparkSession, path: str, name: str = ROWS) -> DataFrame:
    """The current content of one table of a store.

    The record, a line for each write, is read on the driver.  Only folders of
    current runs are opened.  A filter on partition columns leaves out the
    parts that a later run replaced.
    """
    writes = [(record["run"], table) for record in _records(spark, path) for table in record["tables"]
              if table["name"] == name]
    if not writes:
        raise ValueError(f"no table {name!r} is stored at {path}")
    replaced: set[str] = set()
    runs, current = [], F.lit(True)
    for run, table in reversed(writes):
        parts = table.get("parts")
        if parts is None or not replaced.issuperset(parts) or not runs:
            runs.append(run)
            if replaced:
                old = sorted(replaced if parts is None else replaced.intersection(parts))
                current &= (F.col("run") != run) | ~_part_text(writes[-1][1]["part"]).isin(old)
        if parts is None:
            break
        replaced.update(parts)
    schema = T.StructType.fromJson(writes[-1][1]["schema"])
    found = (spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.LongType())]))
             .option("basePath", f"{path}/{name}").parquet(*(_run_folder(path, name, run) for run in runs)))
    return (found.where(current) if len(runs) > 1 else found).select(*schema.fieldNames())


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether any write to the store at ``path`` was finished."""
    return bool(_records(spark, path))


def register_run(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """The folder of a run that a stream keeps adding to; the first call makes it the store's current content."""
    records = _records(spark, path)
    run = records[-1]["run"] if records else _next_run(spark, path)
    if not records:
        _record(spark, path, run, [{"name": ROWS, "schema": schema.jsonValue()}])
    return _run_folder(path, ROWS, run)


def _run_folder(path: str, name: str, run: int) -> str:
    return f"{path}/{name}/run={run}"


def _part_text(part: str) -> Column:
    """A part as text, a null part as the empty one; for a partition column, files are chosen by it before reading."""
    return F.coalesce(F.col(part).cast("string"), F.lit(""))


def _records(spark: SparkSession, path: str) -> list[dict]:
    """What each finished write changed, the oldest first."""
    try:
        lines = spark.read.text(f"{path}/{RECORD}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((json.loads(line[0]) for line in lines), key=lambda record: record["run"])


def _next_run(spark: SparkSession, path: str) -> int:
    """The write's start time in nanoseconds, but past all finished runs, even if the clock was set back."""
    records = _records(spark, path)
    return max(time.time_ns(), records[-1]["run"] + 1 if records else 0)


def _record(spark: SparkSession, path: str, run: int, written: list[dict]) -> None:
    """Makes a run current: one task moves one small file into place."""
    line = json.dumps({"run": run, "tables": written})
    spark.range(1).coalesce(1).select(F.lit(line).alias("value")).write.mode("append").text(f"{path}/{RECORD}")
