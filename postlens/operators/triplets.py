"""Co-occurring hashtag triplets and the authors who post them most.

A post with tags t (lower-cased) yields, for every position triple i<j<k
whose three tags differ, the triplet of those tags sorted and joined by ','.
Repeated tags multiply: [a, A, b, c] gives 'a,b,c' twice.

The tags are sorted first; then position triples of pairwise different tags
are exactly those with t[i] < t[j] < t[k].  Three chained generators walk the
sorted array (a position, a later index, the tail after it), dropping equal
neighbours as they go, so rows stream straight into the partial aggregate:
no n^3 array is built, there is no self-join and no cap on n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import is_clean_tag_list, lower_all
from postlens.functions.ordering import number_bounded, rank_in_groups, rank_within, top_k


def explode_triplets(posts: DataFrame) -> DataFrame:
    """(triplet, screen_name): one row per triplet occurrence of posts with a
    screen name and a tag list without a tag lacking text."""
    usable = posts.where(F.col("screen_name").isNotNull() & is_clean_tag_list(F.col("hashtags"))
                         & (F.size("hashtags") >= 3))
    tags = usable.select("screen_name", F.array_sort(lower_all(F.col("hashtags"))).alias("t"))
    last = F.size("t")
    first = tags.select("screen_name", "t", F.posexplode(F.slice("t", F.lit(1), last - 2)).alias("i", "a"))
    second = (first.select("screen_name", "t", "a", F.explode(F.sequence(F.col("i") + 1, last - 2)).alias("j"))
              .select("screen_name", "t", "a", "j", F.element_at("t", F.col("j") + 1).alias("b"))
              .where(F.col("a") < F.col("b")))
    third = (second.select("screen_name", "a", "b", F.explode(F.slice("t", F.col("j") + 2, last)).alias("c"))
             .where(F.col("b") < F.col("c")))
    return third.select(F.concat_ws(",", "a", "b", "c").alias("triplet"), "screen_name")


def triplet_user_counts(posts: DataFrame) -> DataFrame:
    """(triplet, screen_name, times): occurrences per triplet and author."""
    return explode_triplets(posts).groupBy("triplet", "screen_name").agg(F.count(F.lit(1)).alias("times"))


def triplet_counts(posts: DataFrame) -> DataFrame:
    """(triplet, times): occurrences per triplet; equals triplet_user_counts summed."""
    return explode_triplets(posts).groupBy("triplet").agg(F.count(F.lit(1)).alias("times"))


def by_count() -> list:
    """Most occurrences first, ties by triplet ascending (code point order)."""
    return [F.col("times").desc(), F.col("triplet").asc()]


def top_triplet_pairs(posts: DataFrame, k: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The k most frequent triplets (rank, triplet, times) and their
    (triplet, screen_name, times) pairs.

    Totals are aggregated per triplet only, which is far smaller than per
    (triplet, author).  A semi-join with the k winners then drops every other
    triplet's rows, so author counts are built for the top alone.
    """
    rows = explode_triplets(posts)
    totals = rows.groupBy("triplet").agg(F.count(F.lit(1)).alias("times"))
    top = top_k(totals, by_count(), k).select("rank", "triplet", "times")
    kept = rows.join(top.select("triplet"), "triplet", "left_semi")
    top_pairs = kept.groupBy("triplet", "screen_name").agg(F.count(F.lit(1)).alias("times"))
    return top, top_pairs


def top_triplets(posts: DataFrame, k: int = 1000) -> DataFrame:
    """(rank, triplet, times, users): the k most frequent triplets, each with
    its author -> occurrences map (values sum to times)."""
    return with_author_maps(*top_triplet_pairs(posts, k))


def with_author_maps(top: DataFrame, top_pairs: DataFrame) -> DataFrame:
    """The ranked triplets of ``top_triplet_pairs`` with their pairs gathered into a map each."""
    maps = top_pairs.groupBy("triplet").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("screen_name", "times")))).alias("users"))
    return top.join(maps, "triplet").select("rank", "triplet", "times", "users")


def top_triplet_users(posts: DataFrame, k_triplets: int = 1000, k: int = 1000) -> DataFrame:
    """(rank, triplet, screen_name, times): the k largest (triplet, author)
    counts among the top k_triplets triplets only."""
    _, top_pairs = top_triplet_pairs(posts, k_triplets)
    order = [F.col("times").desc(), F.col("triplet").asc(), F.col("screen_name").asc()]
    return top_k(top_pairs, order, k).select("rank", "triplet", "screen_name", "times")


def influencers(pairs: DataFrame) -> DataFrame:
    """(position, screen_name, triplet, times): each author's best pair of a
    ranked (rank, triplet, screen_name, times) frame, most active first.

    The input is the output of a top-k, so it is bounded by k rows.

    times is that one pair's count, not a sum over the author's triplets.
    """
    best = rank_within(pairs, ["screen_name"], [F.col("rank").asc()], "_best", 1)
    order = [F.col("times").desc(), F.col("screen_name").asc()]
    return number_bounded(best, order, "position").select("position", "screen_name", "triplet", "times")


def triplet_contributors(pairs: DataFrame) -> DataFrame:
    """(triplet, rank, screen_name, times): each triplet's authors by count,
    from (triplet, screen_name, times) pairs.

    A popular triplet can have very many authors, so the ranking within a
    triplet is computed with a distributed sort rather than a window that
    would sort one triplet's authors on a single task.
    """
    order = [F.col("times").desc(), F.col("screen_name").asc()]
    return rank_in_groups(pairs, ["triplet"], order, "rank").select("triplet", "rank", "screen_name", "times")
