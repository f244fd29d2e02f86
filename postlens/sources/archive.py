"""The daily post archive: raw lines, decoded posts and the canonical frame.

The archive is one newline-delimited JSON file per day, named
``tweet_DD_MM_YYYY.nljson``.  Time comes from the file name only.  Two input
shapes are supported:

* raw lines ``(source_file, line_no, value)``, as a text reader returns them;
* decoded posts, one row per line with the post fields as nested columns
  (``user``, ``lang``, ``place``, ``entities``, ...).

Every operator works on the canonical ``posts`` frame::

    posts(day date, seq_file string, seq_line bigint, user_id bigint,
          screen_name string, lang string, country string, hashtags array<string>)

``(seq_file, seq_line)`` is the input order, used only to pick a user's
latest screen name.  Nulls are allowed everywhere; each operator filters for
the fields it needs, never the reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.columns import day_file_name, day_from_file, user_id_from_text
from postlens.sources.tables import read_current

# The only post fields the analytics read; every other field is ignored.
POST_FIELDS = T.StructType([
    T.StructField("user", T.StructType([
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("lang", T.StringType()),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    ])),
])

POSTS_COLUMNS = ["day", "seq_file", "seq_line", "user_id", "screen_name", "lang", "country", "hashtags"]

LINE_SCHEMA = "source_file string, line_no bigint, value string"

DECODED_COLUMNS = ["day", "source_file", "line_no", "user_id", "screen_name", "lang", "country", "hashtags"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_archive_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines of NDJSON files (a file, a folder, a glob or a list of them).

    ``source_file`` is the file name.  A text scan has no line numbers, so
    ``line_no`` is an order key instead: the split's byte offset shifted left
    by 24 bits plus the line's index within the task reading it.  It orders the lines of
    a file exactly as they appear, which is all the operators need.
    """
    lines = spark.read.text(path)
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return lines.select(
        F.col("_metadata.file_name").alias("source_file"),
        (F.shiftleft(F.col("_metadata.file_block_start"), 24) + index).alias("line_no"),
        F.col("value"),
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """As ``read_archive_lines``, with each line's position in its file, from 0, as ``line_no``.

    Blank lines count too.  A first pass counts the lines of every file split;
    a line's number is the lines in all splits before its own plus those before
    it in the split.  Both passes read the same splits, and the counts, one row
    for each split, go to every task.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"), "value")
    splits = lines.groupBy("file", "start").agg(F.count(F.lit(1)).alias("lines"), F.min("id").alias("first"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = splits.select("file", "start", (F.sum("lines").over(before) - F.col("lines") - F.col("first")).alias("shift"))
    return lines.join(F.broadcast(offsets), ["file", "start"]).select(
        "source_file", (F.col("id") + F.col("shift")).alias("line_no"), "value")


# Parser options that hold a line to standard JSON: no single-quoted strings,
# no NaN or Infinity, no raw control characters inside strings.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedControlChars": "false"}


def is_json_object(value: Column) -> Column:
    """True when the text, ignoring surrounding white space, starts with one
    complete JSON object with quoted field names; text after the object's
    closing brace is tolerated.

    A key scan settles most lines.  Spark's parser also takes single-quoted
    strings and raw control characters, which standard JSON forbids, so lines
    holding a quote mark or a control character are parsed again with
    strict options; the second parse runs only for those lines.
    """
    keys = F.json_object_keys(value).isNotNull()
    suspect = value.contains("'") | value.rlike(r"[\x00-\x1f]")
    strict = F.from_json(value, "map<string,string>", STRICT_JSON).isNotNull()
    return keys & (~suspect | strict)


def parse_posts(lines: DataFrame) -> DataFrame:
    """The raw lines that are JSON objects; the rest are silently dropped.

    Deletion and rate notices are objects and stay.  Columns are unchanged.
    """
    return lines.where(is_json_object(F.col("value")))


def raw_line_quarantine(lines: DataFrame) -> DataFrame:
    """Exactly the raw lines ``parse_posts`` drops, for inspection."""
    return lines.where(F.col("value").isNull() | ~is_json_object(F.col("value")))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Typed posts of the raw lines that are JSON objects.

    Columns: day, source_file, line_no, user_id, screen_name, lang, country,
    hashtags.  Parsing uses a fixed schema.  A non-string value in a string
    field gives its JSON text (so a numeric id still parses); a tag list that
    is not an array of objects (including one holding a JSON null) becomes
    null.
    """
    post = F.from_json(F.col("value"), POST_FIELDS)
    parsed = parse_posts(lines).select("source_file", "line_no", post.alias("post"))
    return parsed.select(
        day_from_file("source_file").alias("day"),
        "source_file",
        "line_no",
        user_id_from_text(F.col("post.user.id_str")).alias("user_id"),
        F.col("post.user.screen_name").alias("screen_name"),
        F.col("post.lang").alias("lang"),
        F.col("post.place.country").alias("country"),
        tag_texts(F.col("post.entities.hashtags")).alias("hashtags"),
    )


def tag_texts(entities: Column) -> Column:
    """Texts of parsed hashtag entities; null when the list holds a JSON null
    (a non-object), a null element where an object has no text."""
    return F.when(~F.exists(entities, lambda h: h.isNull()), entities.getField("text"))


def posts_from_lines(lines: DataFrame) -> DataFrame:
    """The canonical posts frame of raw lines (lines that are not JSON objects
    are dropped)."""
    return canonical_posts(decode_lines(lines))


def canonical_posts(decoded: DataFrame) -> DataFrame:
    """Decoded lines under the column names of the canonical frame."""
    return decoded.withColumnsRenamed({"source_file": "seq_file", "line_no": "seq_line"}).select(POSTS_COLUMNS)


def read_posts(tweets: DataFrame, *others: str) -> DataFrame:
    """The canonical posts frame of the decoded archive, one row per input row.

    Deletion notices and repeated rows are kept.  ``day`` is null for files
    whose name carries no day.  ``user_id`` is the trimmed ``user.id_str`` as
    a 64-bit integer, else null.  Text fields keep their case; tags keep
    their order, with null elements where a tag has no text.  ``others`` names
    columns of ``tweets`` to keep besides.
    """
    return tweets.select(
        day_from_file("source_file").alias("day"),
        F.col("source_file").alias("seq_file"),
        F.col("line_no").alias("seq_line"),
        user_id_from_text(F.col("user.id_str")).alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("lang"),
        F.col("place.country").alias("country"),
        F.col("entities.hashtags.text").alias("hashtags"),
        *others,
    )


def day_file_names(first: dt.date, last: dt.date) -> list[str]:
    """File names of the days first..last inclusive; a reversed range is an error."""
    if first > last:
        raise ValueError(f"reversed day range: {first} is after {last}")
    return [day_file_name(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]


def read_day_range(tweets: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Canonical posts of the daily files for first..last only.

    The range becomes an ``IN`` list of file names that reaches the Parquet
    scan as a pushed filter, so row groups of other days are skipped.
    """
    names = day_file_names(first, last)
    return read_posts(tweets.where(F.col("source_file").isin(names)))


def read_day_range_files(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """Raw lines of the NDJSON files of first..last in ``folder``; a missing
    file is an error (the text reader raises on it)."""
    paths = [f"{folder.rstrip('/')}/{n}" for n in day_file_names(first, last)]
    return read_archive_lines(spark, paths)


def read_archive(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Canonical posts of NDJSON archive files (a file, folder, glob or list)."""
    return posts_from_lines(read_archive_lines(spark, path))


def read_archive_days(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """Canonical posts of the daily NDJSON files for first..last in ``folder``."""
    return posts_from_lines(read_day_range_files(spark, folder, first, last))


def read_ingested_posts(spark: SparkSession, path: str) -> DataFrame:
    """Canonical posts of a table written by the ingest job (typed columns,
    partitioned by day).  Filters on ``day`` become partition filters, and no
    JSON or nested field is touched again."""
    return canonical_posts(read_current(spark, path))


def days_between(posts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Posts of days first..last; on an ingested table this prunes partitions."""
    if first > last:
        raise ValueError(f"reversed day range: {first} is after {last}")
    return posts.where(F.col("day").between(F.lit(first), F.lit(last)))


def day_from_path(lines: DataFrame) -> DataFrame:
    """One row per file: the day its name carries (null if none) and its line count."""
    return (lines.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("source_file", day_from_file("source_file").alias("day"), "lines"))
