"""Streaming versions of the archive reports.

Sources are folders (or glob patterns) where archive files arrive; each job
keeps its progress and aggregation state in a checkpoint folder, so a run
that stops resumes where it left off without losing or repeating rows.  The
aggregations run in update mode and ``foreachBatch`` stores the changed rows
(see ``changelog``); ``availableNow`` processes what has arrived and stops,
which suits scheduled runs.  Results never depend on file arrival order or
batch boundaries, because every aggregate is a sum, a count or a ``max_by``
over the input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.columns import first_null_cut
from postlens.operators import audience, hashtags, users
from postlens.sources import archive, tables
from postlens.streaming.changelog import compact, read_latest, write_changes


def stream_table(spark: SparkSession, source: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, checkpoint: str, handle_batch, output_mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _store_changes(out: str, schema: str, keys: list[str], compact_every: int | None, partition_by=()):
    """A foreachBatch handler appending each batch's changes to the changelog
    at ``out`` and compacting it after every ``compact_every`` batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, out, partition_by)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, out, schema, keys)
    return handle


def running_counts(stream_rows: DataFrame, keys: list[str], checkpoint: str, out: str, schema: str,
                   compact_every: int | None = None) -> None:
    """Keeps count(*) per key of a stream in the changelog at ``out``
    (``schema`` is the DDL of the key columns and ``times bigint``)."""
    counts = stream_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("times"))
    _run(counts, checkpoint, _store_changes(out, schema, keys, compact_every))


def hashtag_counts_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                          files_per_batch: int | None = None, compact_every: int | None = None) -> DataFrame:
    """Running occurrences per tag of decoded archive files arriving at ``source``."""
    tweets = stream_table(spark, source, TWEETS_SCHEMA, files_per_batch)
    schema = "hashtag string, times bigint"
    running_counts(hashtags.explode_hashtags(archive.read_posts(tweets)), ["hashtag"], checkpoint, out, schema,
                   compact_every)
    return read_latest(spark, out, schema, ["hashtag"])


def language_counts_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                           files_per_batch: int | None = None, compact_every: int | None = None) -> DataFrame:
    """Running posts per recognised language of decoded archive files."""
    tweets = stream_table(spark, source, TWEETS_SCHEMA, files_per_batch)
    schema = "language string, times bigint"
    running_counts(audience.post_languages(archive.read_posts(tweets)), ["language"], checkpoint, out, schema,
                   compact_every)
    return read_latest(spark, out, schema, ["language"])


def user_counts_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                       files_per_batch: int | None = None, compact_every: int | None = None) -> DataFrame:
    """Posts per handle of decoded archive files.

    The stream keeps (day, user_id) counts with the latest screen name; the
    handle sum runs on the stored groups, so a rename that arrives in a later
    batch relabels its group.
    """
    tweets = stream_table(spark, source, TWEETS_SCHEMA, files_per_batch)
    daily = users.running_user_counts(archive.read_posts(tweets))
    schema = "day date, user_id bigint, handle string, times bigint"
    _run(daily, checkpoint, _store_changes(out, schema, ["day", "user_id"], compact_every))
    groups = read_latest(spark, out, schema, ["day", "user_id"])
    return users.sum_by_handle(groups)


def top_hashtags_by_day_stream(spark: SparkSession, source: str, checkpoint: str, out: str, k: int = 1000,
                               files_per_batch: int | None = None, compact_every: int | None = None) -> DataFrame:
    """Per-day top k tags kept current as files arrive.

    Counts per (day, tag) go to ``out/counts`` partitioned by day; after each
    batch the days it changed are re-ranked from their stored counts and
    rewritten in ``out/ranking``, other days untouched.  A post's day is its
    file's day, even when it was written on an earlier day.
    """
    tweets = stream_table(spark, source, TWEETS_SCHEMA, files_per_batch)
    counts = hashtags.explode_hashtags(archive.read_posts(tweets)).groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("times"))
    counts_path, ranking_path = f"{out}/counts", f"{out}/ranking"
    schema = "hashtag string, times bigint, day date"
    store = _store_changes(counts_path, schema, ["day", "hashtag"], compact_every, partition_by=["day"])

    def rerank(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written and asked for its days
        store(batch, batch_id)
        days = [row.day for row in batch.select("day").distinct().collect()]
        batch.unpersist()
        # Named days reach the scan, so the history of other days isn't read.
        changed = F.col("day").isin([day for day in days if day]) | (F.col("day").isNull() if None in days else F.lit(False))
        latest = read_latest(batch.sparkSession, counts_path, schema, ["day", "hashtag"]).where(changed)
        tables.write_by_day(hashtags.rank_days(latest, k).select("rank", "hashtag", "times", "day"), ranking_path)

    _run(counts, checkpoint, rerank)
    return tables.read_current(spark, ranking_path).select("day", "rank", "hashtag", "times")


def hourly_hashtags_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """(day, hour, hashtag, posts): different posts with each tag by the hour in which they were written.

    Hours are those of ``created_at`` in UTC.  Posts without it or without an
    id don't count.  The checkpoint keeps each (hour, tag, post) seen, however
    old, so late posts count and those sent again don't.  Each batch adds its
    new posts by hour and tag to ``out``; a batch that is run again after a stop
    adds the same rows once more, which are read once.
    """
    tweets = stream_table(spark, source, TWEETS_SCHEMA, files_per_batch)
    written = tweets.where(F.col("created_at").isNotNull() & F.col("id_str").isNotNull()).select(
        F.floor(F.unix_micros("created_at") / 3_600_000_000).alias("hours"), "id_str",
        F.explode(first_null_cut(F.col("entities.hashtags.text"))).alias("hashtag"))
    seen = written.withColumn("hashtag", F.lower("hashtag")).dropDuplicates()

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("hours", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
        write_changes(new, batch_id, out)

    _run(seen, checkpoint, add, "append")
    return read_hourly_hashtags(spark, out)


def read_hourly_hashtags(spark: SparkSession, out: str) -> DataFrame:
    """The counts that ``hourly_hashtags_stream`` has stored so far."""
    added = spark.read.schema("hours bigint, hashtag string, posts bigint, batch_id bigint").parquet(out)
    total = added.distinct().groupBy("hours", "hashtag").agg(F.sum("posts").alias("posts"))
    return total.select(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hours") / 24).cast("int")).alias("day"),
                        F.pmod("hours", F.lit(24)).cast("int").alias("hour"), "hashtag", "posts")


def ingest_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Raw archive lines arriving as Parquet files of (source_file, line_no,
    value), decoded and appended to a post table partitioned by day.

    The file sink commits each batch's files in its own log, so every line
    lands exactly once across stops and restarts.  All batches are one run of
    the table at ``out``, which ``archive.read_ingested_posts`` reads.
    """
    lines = stream_table(spark, source, LINES_SCHEMA, files_per_batch)
    posts = archive.decode_lines(lines)
    query = (posts.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .partitionBy("day")
             .trigger(availableNow=True)
             .start(tables.register_run(spark, out, posts.schema)))
    query.awaitTermination()
    return tables.read_current(spark, out)


TWEETS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user", T.StructType([
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("lang", T.StringType()),
    T.StructField("place", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    ])),
    T.StructField("text", T.StringType()),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([
            T.StructField("id_str", T.StringType()),
            T.StructField("user_id_str", T.StringType()),
        ])),
    ])),
])

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
