"""Audience: posts by language and by country, with shares of the total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.languages import language_name
from postlens.functions.ordering import number_rows, top_k


def post_languages(posts: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """(day, language): English name of each post's code; unknown codes drop the post."""
    return (posts.select("day", language_name(F.col("lang"), names).alias("language"))
            .where(F.col("language").isNotNull()))


def post_countries(posts: DataFrame) -> DataFrame:
    """(day, country): lower-cased country of each located post.  No trimming
    and no merging of spellings; the empty string is a country."""
    return (posts.where(F.col("country").isNotNull())
            .select("day", F.lower("country").alias("country")))


def _count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("times"))


def language_counts(posts: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """(language, times): posts per recognised language."""
    return _count_by(post_languages(posts, names), "language")


def country_counts(posts: DataFrame) -> DataFrame:
    """(country, times): posts per lower-cased country."""
    return _count_by(post_countries(posts), "country")


def country_audience(posts: DataFrame) -> DataFrame:
    """(country, located, assigned, times, share): posts by country, those without a place in their author's usual one.

    An author's usual country is the one that most of their posts name, ties by
    name.  Posts whose author is unknown or never names one count under a null
    country.  Posts are counted by author and country once, so that busy
    authors and the many posts without a place send few rows on.
    """
    by_author = posts.groupBy("user_id", F.lower("country").alias("country")).agg(F.count(F.lit(1)).alias("n"))
    named = by_author.where("country is not null")
    usual = named.where("user_id is not null").groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "country")).getField("country").alias("country"))
    unnamed = by_author.where("country is null").drop("country").join(usual, "user_id", "left")
    nothing = F.lit(0).cast("bigint")
    both = named.select("country", F.col("n").alias("located"), nothing.alias("assigned")).unionByName(
        unnamed.select("country", nothing.alias("located"), F.col("n").alias("assigned")))
    counts = both.groupBy("country").agg(F.sum("located").alias("located"), F.sum("assigned").alias("assigned"))
    return with_shares(counts.withColumn("times", F.col("located") + F.col("assigned"))).drop("total")


def by_count(key: str) -> list[Column]:
    """Order by times descending, then the key ascending by code point."""
    return [F.col("times").desc(), F.col(key).asc()]


def served_by_count(counts: DataFrame, key: str) -> DataFrame:
    """(position, key, times): counts numbered most frequent first."""
    return number_rows(counts, by_count(key), "position").select("position", key, "times")


def with_shares(counts: DataFrame, bounded: bool = False) -> DataFrame:
    """Adds total = sum of times and share = (times / total) * 100.

    By default the total is a scalar subquery: Spark computes it once and
    hands the single value to every task, so no row moves to a single
    partition.  ``bounded=True`` is for counts whose row count has a fixed
    bound (one row per code of the language table): a window over those few
    rows avoids scanning the input a second time.
    """
    if bounded:
        total = F.sum("times").over(Window.partitionBy()).cast("bigint")
    else:
        total = counts.agg(F.sum("times").cast("bigint")).scalar()
    return (counts.withColumn("total", total)
            .withColumn("share", (F.col("times") / F.col("total")) * F.lit(100.0)))


def language_shares(posts: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """(language, times, share, total) over recognised-language posts."""
    return with_shares(language_counts(posts, names), bounded=True).select("language", "times", "share", "total")


def country_shares(posts: DataFrame) -> DataFrame:
    """(country, times, share, total) over located posts."""
    return with_shares(country_counts(posts)).select("country", "times", "share", "total")


def min_share(shares: DataFrame, percent: float) -> DataFrame:
    """Rows whose truncated share reaches the truncated threshold, so 5.2
    passes 5.9.  The share is compared unrounded; the threshold must lie in
    0..100."""
    if percent is None or not 0 <= percent <= 100:
        raise ValueError(f"percent must lie in 0..100, got {percent}")
    return shares.where(F.floor("share") >= F.floor(F.lit(float(percent))))


def top_shares(shares: DataFrame, key: str, k: int, stats: bool = True, bounded: bool = False) -> DataFrame:
    """(rank, key, times[, share, total]): the first k by count with shares of
    the full total; empty when fewer than k rows exist.  ``stats=False``
    leaves out share and total; ``bounded`` as in ``with_shares``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if bounded:
        rows = F.count(F.lit(1)).over(Window.partitionBy())
    else:
        rows = shares.agg(F.count(F.lit(1))).scalar()
    enough = shares.withColumn("_rows", rows).where(F.col("_rows") >= F.lit(k)).drop("_rows")
    columns = ["rank", key, "times"] + (["share", "total"] if stats else [])
    return top_k(enough, by_count(key), k).select(*columns)
