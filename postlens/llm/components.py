"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its links reach, for every node but the smallest ones.

    ``links`` has the columns a and b; order, repeats and links of a node with
    itself don't matter.  Links are turned into stars around ever smaller nodes
    until nothing changes; each step is stored in the checkpoint folder.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = stars.checkpoint()
    state = _digest(stars)
    while state[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, state = state, _digest(stars)
        if before == state:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(b % 1000003)")).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    smaller = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct()
