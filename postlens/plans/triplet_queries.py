"""Triplet and influencer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import payloads, search, triplets
from postlens.plans.archive_queries import posts
from postlens.plans.duckdb_sql import TOP_TRIPLETS, TRIPLETS, base

EXPLODE_TRIPLETS_SQL = f"WITH {base()}, {TRIPLETS} SELECT triplet, screen_name FROM trip"

TRIPLET_COUNTS_SQL = f"WITH {base()}, {TRIPLETS} SELECT triplet, count(*) AS times FROM trip GROUP BY triplet"

TRIPLET_USER_COUNTS_SQL = f"""WITH {base()}, {TRIPLETS}
SELECT triplet, screen_name, count(*) AS times FROM trip GROUP BY triplet, screen_name"""

TOP_TRIPLETS_SQL = f"WITH {base()}, {TOP_TRIPLETS} SELECT rank, triplet, times, users FROM top_maps"

_TOP_PAIRS = f"""WITH {base()}, {TOP_TRIPLETS}, ranked_pairs AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY times DESC, triplet, screen_name) AS rank, triplet, screen_name, times
    FROM top_pairs
  ) WHERE rank <= 1000
)"""

TOP_TRIPLET_USERS_SQL = f"{_TOP_PAIRS} SELECT rank, triplet, screen_name, times FROM ranked_pairs"

INFLUENCERS_SQL = f"""{_TOP_PAIRS}, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY rank) AS b FROM ranked_pairs
  ) WHERE b = 1
)
SELECT row_number() OVER (ORDER BY times DESC, screen_name) AS position, screen_name, triplet, times FROM best"""

TRIPLET_CONTRIBUTORS_SQL = f"""WITH {base()}, {TOP_TRIPLETS}
SELECT triplet, row_number() OVER (PARTITION BY triplet ORDER BY times DESC, screen_name) AS rank,
       screen_name, times
FROM top_pairs"""

SEARCH_TRIPLETS_SQL = f"""WITH {base()}, {TOP_TRIPLETS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY triplet) AS position, triplet, times, users
  FROM top_maps WHERE regexp_matches(triplet, 'ka')
) WHERE position <= 21"""

TOP_TRIPLETS_K = 1000
TOP_PAIRS_K = 1000


def explode_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per triplet occurrence with its author."""
    return triplets.explode_triplets(posts(spark, tables_dir))


def triplet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per triplet."""
    return triplets.triplet_counts(posts(spark, tables_dir))


def triplet_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per triplet and author."""
    return triplets.triplet_user_counts(posts(spark, tables_dir))


def top_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 most frequent triplets with their author maps."""
    return triplets.top_triplets(posts(spark, tables_dir), TOP_TRIPLETS_K)


def top_triplet_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 largest (triplet, author) counts within the top 1,000 triplets."""
    return triplets.top_triplet_users(posts(spark, tables_dir), TOP_TRIPLETS_K, TOP_PAIRS_K)


def influencers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top author's best triplet, most active first."""
    pairs = triplets.top_triplet_users(posts(spark, tables_dir), TOP_TRIPLETS_K, TOP_PAIRS_K)
    return triplets.influencers(pairs)


def triplet_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top triplet's authors by count."""
    _, pairs = triplets.top_triplet_pairs(posts(spark, tables_dir), TOP_TRIPLETS_K)
    return triplets.triplet_contributors(pairs)


def search_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 21 top triplets, in key order, matching 'KA' (lower-cased)."""
    top = triplets.top_triplets(posts(spark, tables_dir), TOP_TRIPLETS_K)
    return search.search_triplets(top, "KA", 21)


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top triplets as stored JSON payloads keyed by triplet."""
    return payloads.encode_triplet_payloads(triplets.top_triplets(posts(spark, tables_dir), TOP_TRIPLETS_K))
