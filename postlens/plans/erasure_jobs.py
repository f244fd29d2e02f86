"""Honouring a request to erase an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import erasure
from postlens.plans.archive_queries import lines, tweets
from postlens.sources import archive, tables
from postlens.storage import fresh_location

BUSIEST_ACCOUNT = 731234567


def erase_account(spark: SparkSession, tables_dir: str, path: str, user_id: int) -> dict[str, DataFrame]:
    """Writes the archive and the stored results anew to ``path``, without an account; returns them by name.

    The three tables appear together once all are written.  The folder
    ``tables_dir`` stays as it is: remove it when nobody reads it any more.  Give
    a new ``path``, as an earlier version there would keep what was erased.
    """
    if tables.is_stored(spark, path):
        raise ValueError(f"{path} holds earlier versions; erase into a new folder")
    decoded, raw = tweets(spark, tables_dir), lines(spark, tables_dir)
    names = erasure.account_names([archive.read_posts(decoded), archive.posts_from_lines(raw)], user_id)
    return tables.write_tables({
        "tweets": erasure.posts_without(decoded, user_id),
        "tweet_lines": erasure.lines_without(raw, user_id, names),
        "result_cells": erasure.cells_without(archive.read_table(spark, tables_dir, "result_cells"), names),
    }, path, {"result_cells": ["table_name", "row_key"]})


def erase_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored results after the archive's busiest account was erased from them and from the archive."""
    return erase_account(spark, tables_dir, fresh_location(spark, "without_account"), BUSIEST_ACCOUNT)["result_cells"]
