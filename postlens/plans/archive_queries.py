"""Queries over the archive itself: parsing, day labels, canonical posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlens.plans.duckdb_sql import OBJECT_LINES, base, day_of
from postlens.sources import archive

READ_POSTS_SQL = f"""WITH {base()}
SELECT day, source_file AS seq_file, line_no AS seq_line, user_id, screen_name, lang, country,
       list_transform(h, lambda x: x.text) AS hashtags
FROM base"""

READ_DAY_RANGE_SQL = f"""WITH {base()}
SELECT day, source_file AS seq_file, line_no AS seq_line, user_id, screen_name, lang, country,
       list_transform(h, lambda x: x.text) AS hashtags
FROM base WHERE day BETWEEN DATE '2020-03-05' AND DATE '2020-03-11'"""

DAY_FROM_PATH_SQL = f"""SELECT source_file, {day_of('source_file')} AS day, count(*) AS lines
FROM tweet_lines GROUP BY source_file"""

PARSE_POSTS_SQL = f"WITH {OBJECT_LINES} SELECT source_file, line_no, value FROM object_lines"

RAW_LINE_QUARANTINE_SQL = f"""WITH {OBJECT_LINES}
SELECT source_file, line_no, value FROM tweet_lines
EXCEPT ALL
SELECT source_file, line_no, value FROM object_lines"""




def tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded archive table."""
    return archive.read_table(spark, tables_dir, "tweets")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical posts of the whole decoded archive."""
    return archive.read_posts(tweets(spark, tables_dir))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive lines table."""
    return archive.read_table(spark, tables_dir, "tweet_lines")


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the decoded archive as a canonical post."""
    return posts(spark, tables_dir)


READ_DAY_RANGE_FIRST = dt.date(2020, 3, 5)
READ_DAY_RANGE_LAST = dt.date(2020, 3, 11)


def read_day_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical posts of the files for 5-11 March 2020 only."""
    return archive.read_day_range(tweets(spark, tables_dir), READ_DAY_RANGE_FIRST, READ_DAY_RANGE_LAST)


def day_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw archive file with the day its name carries and its line count."""
    return archive.day_from_path(lines(spark, tables_dir))


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that are JSON objects."""
    return archive.parse_posts(lines(spark, tables_dir))
