"""Stored results in the cell shape of a wide-column store.

A cell is ``(table_name, row_key, column_name, value, version)`` with
``column_name`` = ``family:qualifier`` and text values; the latest version of
a cell is its value.  These functions read such exports back into typed
tables and turn typed results into cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import trimmed_count

_END = "end of the stored array"


def latest_cells(cells: DataFrame) -> DataFrame:
    """(table_name, row_key, column_name, value): the latest version of each cell.

    Copies of a cell share its version and value, so they collapse to one
    row.  ``max_by`` aggregates partially, so a frequent key costs one row
    per task in the shuffle.
    """
    return (cells.groupBy("table_name", "row_key", "column_name")
            .agg(F.max_by("value", "version").alias("value")))


def read_result(cells: DataFrame, table: str, key_prefix: str | None = None,
                family: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """(row_key, column_name, value) of one stored table: whole, by plain-text
    key prefix, by column family, or by explicit column names; latest version
    of each cell.  The table, prefix and family filters reach the Parquet scan."""
    rows = cells.where(F.col("table_name") == table)
    if key_prefix:
        rows = rows.where(F.col("row_key").startswith(key_prefix))
    if family:
        rows = rows.where(F.col("column_name").startswith(f"{family}:"))
    if columns is not None:
        rows = rows.where(F.col("column_name").isin(list(columns)))
    return latest_cells(rows).select("row_key", "column_name", "value")


def from_cells(cells: DataFrame, table: str, columns: Mapping[str, str]) -> DataFrame:
    """One record per row_key of a stored table: each ``column_name`` in
    ``columns`` becomes the text column named by its value, null when the
    cell is absent.  Unknown columns add no column, but a key holding only
    unknown columns still gives a row."""
    latest = read_result(cells, table)
    wide = latest.groupBy("row_key").pivot("column_name", list(columns)).agg(F.first("value"))
    return wide.select("row_key", *[F.col(f"`{c}`").alias(name) for c, name in columns.items()])


def to_cells(result: DataFrame, key: str, family: str, qualifiers: Mapping[str, str]) -> DataFrame:
    """(row_key, column_name, value): each row of ``result`` as text cells
    ``family:qualifier``, one per column in ``qualifiers``; null values give
    no cell."""
    values = [F.col(c).cast("string").alias(f"{family}:{q}") for c, q in qualifiers.items()]
    wide = result.select(F.col(key).cast("string").alias("row_key"), *values)
    names = [f"{family}:{q}" for q in qualifiers.values()]
    long = wide.unpivot("row_key", [F.col(f"`{n}`") for n in names], "column_name", "value")
    return long.where(F.col("value").isNotNull())


def stored_counts(cells: DataFrame, table: str, column: str, key: str) -> DataFrame:
    """(key, times) of a stored count table; cells whose trimmed text is not a
    decimal integer are ignored."""
    latest = read_result(cells, table, columns=[column])
    return (latest.select(F.col("row_key").alias(key), trimmed_count(F.col("value")).alias("times"))
            .where(F.col("times").isNotNull()))


def string_array(text: Column | str) -> Column:
    """A stored JSON array of strings as array<string>, of any length; null for
    any other text, for one with a null element and for one with text after
    the array."""
    col = F.col(text) if isinstance(text, str) else text
    # The parser ignores text after a value, so the array is read with a known element behind it.
    both = F.try_parse_json(F.concat(F.lit("["), col, F.lit(f', "{_END}"]')))
    values = F.try_variant_get(both, "$[0]", "variant")
    strings = F.try_variant_get(both, "$[0]", "array<string>")
    whole = F.try_variant_get(both, "$[1]", "string") == _END
    return F.when(whole & F.schema_of_variant(values).isin("ARRAY<STRING>", "ARRAY<VOID>")
                  & ~F.exists(strings, lambda s: s.isNull()), strings)


def stored_profiles(cells: DataFrame, table: str = "hashtag_profiles") -> DataFrame:
    """(hashtag, times, users) of a stored profile table: counts read as
    trimmed decimal integers and author lists as JSON string arrays, null
    where a cell is absent or unreadable."""
    wide = from_cells(cells, table, {"hashtags:times": "times", "hashtags:users": "users"})
    return wide.select(F.col("row_key").alias("hashtag"), trimmed_count(F.col("times")).alias("times"),
                       string_array("users").alias("users"))


def stored_tag_lists(cells: DataFrame, table: str = "user_hashtags", column: str = "stats:hashtags") -> DataFrame:
    """(handle, hashtags) of stored per-handle tag lists; a value that is not a
    JSON array of strings is ignored."""
    latest = read_result(cells, table, columns=[column])
    parsed = string_array("value")
    return (latest.select(F.col("row_key").alias("handle"), parsed.alias("hashtags"))
            .where(F.col("hashtags").isNotNull() & ~F.exists("hashtags", lambda t: t.isNull())))


def stored_ranking(cells: DataFrame, table: str = "daily_rankings") -> DataFrame:
    """(day, rank, hashtag, times) of a stored daily ranking keyed
    ``<yyyy-mm-dd>-<i>`` with i from 0."""
    wide = from_cells(cells, table, {"hashtags:hashtag": "hashtag", "hashtags:times": "times"})
    parts = F.regexp_extract("row_key", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]+)$", 1)
    index = F.regexp_extract("row_key", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]+)$", 2)
    return wide.select(
        F.try_to_date(parts, "yyyy-MM-dd").alias("day"),
        (index.try_cast("bigint") + 1).alias("rank"),
        "hashtag",
        trimmed_count(F.col("times")).alias("times"),
    ).where(F.col("day").isNotNull() & F.col("rank").isNotNull())
