"""Groups of similar items, cut into blocks that fit a task.

Items that share a key are candidates for a link.  The smallest item of a key
leads all items that share it, so a group is everything that shares some key
with its leader, and every candidate pair lies in at least one group.  A large
group is cut into blocks; no task gets more than two blocks of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 128
BLOCK_TOKENS = 1 << 22


def led_groups(keys: DataFrame) -> DataFrame:
    """``leader`` and ``item`` of every group of two or more, from the columns key and item."""
    same_key = Window.partitionBy("key")
    return (keys.select("item", F.min("item").over(same_key).alias("leader"),
                        F.max("item").over(same_key).alias("last"))
            .where("leader < last").select("leader", "item").distinct())


def untied_blocks(members: DataFrame) -> DataFrame:
    """Items of each group for every two blocks that may hold links yet unknown, ``low`` and ``high``.

    Items of the same ``cell`` are known to link; it is null for those without.
    In a group of more than a block, the items of its most frequent cell have
    blocks of their own, which needn't meet each other.
    """
    cells = members.where("cell is not null").groupBy("leader", "cell").agg(F.count("*").alias("n"))
    main = cells.groupBy("leader").agg(F.max(F.struct("n", "cell")).alias("main"))
    sizes = (members.groupBy("leader").agg(F.count("*").alias("n")).join(main, "leader", "left")
             .withColumn("tied", F.coalesce("main.n", F.lit(0))).where("tied < n")
             .withColumn("main", F.when(F.col("n") > BLOCK, F.col("main.cell")))
             .withColumn("tied_blocks", F.expr(f"if(main is null, 0, int(ceil(tied / {BLOCK})))"))
             .withColumn("loose_blocks", F.expr(f"int(ceil(if(main is null, n, n - tied) / {BLOCK}))"))
             .select("leader", "main", "tied_blocks", "loose_blocks"))
    return (members.join(sizes, "leader").withColumn("loose", F.expr("not coalesce(cell = main, false)"))
            .withColumn("block", F.expr("int(if(loose, tied_blocks + pmod(xxhash64(item), loose_blocks), "
                                        "pmod(xxhash64(item), tied_blocks)))"))
            .withColumn("other", F.explode(F.expr(
                "sequence(if(loose, 0, tied_blocks), tied_blocks + loose_blocks - 1)")))
            .select("leader", "item", "cell", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high")))


def central_groups(keys: DataFrame) -> DataFrame:
    """``leader``, ``item`` and ``own`` of every group of two or more, led by the item that is most like the others.

    ``keys`` has the columns key, item and rarity, from 0 to 32767.  The leader
    of a key is its item of least rarity; its number joins the rarity and most
    of the item's bits, so two leaders may rarely share one group; ``own`` is the
    number of the item itself.  Keys are counted and then joined, so a common
    key is split over tasks.
    """
    keys = keys.withColumn("own", F.expr("shiftleft(cast(rarity as long), 48) | shiftrightunsigned(item, 16)"))
    heads = keys.groupBy("key").agg(F.min("own").alias("leader"), F.max("own").alias("last")).where("leader < last")
    return keys.join(heads, "key").select("leader", "item", "own").distinct()


def by_width(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of groups that fit in one block, and those of larger groups."""
    sizes = members.groupBy("leader").agg((_blocks("true") > 1).alias("wide"))
    sized = members.join(sizes, "leader")
    return sized.where("not wide").drop("wide"), sized.where("wide").drop("wide")


def with_homes(members: DataFrame) -> DataFrame:
    """Adds ``home``, the item's first group in the order of leaders."""
    return members.withColumn("home", F.min("leader").over(Window.partitionBy("item")))


def _blocks(chosen: str) -> Column:
    """How many blocks the chosen items of a group need, by their number and by their tokens."""
    return F.expr(f"int(ceil(greatest(count_if({chosen}) / {BLOCK}, "
                  f"coalesce(sum(if({chosen}, size, 0)), 0) / {BLOCK_TOKENS})))")


def home_blocks(members: DataFrame) -> DataFrame:
    """Each item once, in a ``block`` of its home group; the group's leader is in every block.

    ``members`` needs each item's ``size`` in tokens besides.
    """
    near = members.where("leader = home or leader = own")
    sizes = near.groupBy("leader").agg(_blocks("true").alias("blocks"), F.count("*").alias("_n"))
    return near.join(sizes.where("_n > 1"), "leader").withColumn("block", F.explode(F.expr(
        "if(leader = own, sequence(0, blocks - 1), array(int(pmod(xxhash64(item), blocks))))")))


def open_blocks(members: DataFrame, found: DataFrame) -> DataFrame:
    """Items of the groups that ``found`` doesn't hold together yet, for every two blocks that may have new links.

    ``found`` has a ``component`` for each ``node``.  Items in the leader's
    component, mostly nearly all, have blocks of their own, which needn't meet
    each other.  ``low`` and ``high`` are the numbers of the two blocks.
    """
    rooted = members.join(found, F.col("item") == F.col("node"), "left").select(
        *members.columns, F.coalesce("component", "item").alias("root"))
    heads = rooted.groupBy("leader").agg(F.min(F.when(F.col("leader") == F.col("own"), F.col("root"))).alias("main"),
                                         F.min("root").alias("lowest"), F.max("root").alias("highest"))
    parted = (rooted.join(heads.where("lowest < highest"), "leader")
              .withColumn("loose", F.expr("not root <=> main")))
    sizes = (parted.groupBy("leader")
             .agg(_blocks("not loose").alias("tied_blocks"), _blocks("loose").alias("loose_blocks"),
                  (_blocks("true") == 1).alias("one"), F.expr("every(leader = home or leader = own)").alias("near"))
             .where("not (one and near)").drop("one", "near"))
    return (parted.join(sizes, "leader")
            .withColumn("block", F.expr("int(if(loose, tied_blocks + pmod(xxhash64(item), loose_blocks), "
                                        "pmod(xxhash64(item), tied_blocks)))"))
            .withColumn("other", F.explode(F.expr(
                "sequence(if(loose, 0, tied_blocks), tied_blocks + loose_blocks - 1)"))).where("other != block")
            .select("leader", "doc", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
