"""Fixity audit of web archives kept in several places, by hash trees.

A manifest lists each record's place and digest.  Records are hashed together
by fixed ranges of offsets, ranges by groups of ranges, up to one root per
archive.  Two replicas are compared at the roots; only branches that differ
are followed down, to the records that were damaged, lost, added or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 16
FANOUT = 16
LEVELS = 6
ARCHIVE_RECORDS = 256


def manifest(pages: DataFrame, archive_records: int = ARCHIVE_RECORDS) -> DataFrame:
    """archive, record_id, offset, length and digest of each page as a record of an archive.

    An archive holds the records of ``archive_records`` consecutive page ids,
    in the order of ids; pages without an id go to an archive each by their
    digest.  A record is a header of WARC form with the URL and the body's
    length, and the body.  A null URL or body counts as an empty one.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    records = pages.select(F.col("page_id").alias("record_id"), record.alias("record")).select(
        "record_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    archive = F.coalesce(F.floor(F.col("record_id") / archive_records).cast("string"),
                         F.concat(F.lit("x"), F.substring("digest", 1, 8)))
    before = (Window.partitionBy("archive").orderBy("record_id", "digest")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return records.withColumn("archive", archive).select(
        "archive", "record_id", (F.sum("length").over(before) - F.col("length")).alias("offset"), "length", "digest")


def audit(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT,
          levels: int = LEVELS) -> DataFrame:
    """Records on which two replicas' manifests differ; none if they are the same.

    Gives archive, record_id, status, and offset, length and digest in either
    replica.  The status is altered (another digest in the same place), moved
    (the same digest elsewhere), changed (both), missing (only in the first) or
    extra (only in the second).  Records that share archive and id are told
    apart by their order.
    """
    replicas = [replica.withColumn("node", F.floor(F.col("offset") / range_bytes)).checkpoint()
                for replica in (first, second)]
    trees = [_tree(replica, fanout, levels) for replica in replicas]
    differing = _differing(trees[0][-1], trees[1][-1]).checkpoint()
    for level in range(levels - 1, -1, -1):
        # Only children of differing nodes go on to the comparison.
        above = differing.withColumnRenamed("node", "parent")
        below = (tree[level].withColumn("parent", _parent(level, fanout, levels)).join(above, ["archive", "parent"], "left_semi")
                 .drop("parent") for tree in trees)
        differing = _differing(*below).checkpoint()
    order = Window.partitionBy("archive", "record_id").orderBy("offset")
    a, b = (replica.join(differing, ["archive", "node"], "left_semi")
            .select("archive", F.coalesce("record_id", F.lit(-1)).alias("record_id"),
                    F.row_number().over(order).alias("copy"),
                    F.struct("offset", "length", "digest").alias(name))
            for replica, name in zip(replicas, ("first", "second"), strict=True))
    status = (F.when(F.col("second").isNull(), "missing").when(F.col("first").isNull(), "extra")
              .when(F.col("first.digest") == F.col("second.digest"), "moved")
              .when(F.col("first.offset") == F.col("second.offset"), "altered").otherwise("changed"))
    return (a.join(b, ["archive", "record_id", "copy"], "full").where("not first <=> second")
            .select("archive", F.when(F.col("record_id") >= 0, F.col("record_id")).alias("record_id"),
                    status.alias("status"), "first", "second"))


def _parent(level: int, fanout: int, levels: int) -> Column:
    """The node above a node of this level; the top one has all that are left."""
    return F.floor(F.col("node") / fanout) if level < levels - 1 else F.lit(0).cast("long")


def _tree(replica: DataFrame, fanout: int, levels: int) -> list[DataFrame]:
    """Hashes of the offset ranges, then of ever larger groups of them, the last one per archive."""
    leaf = F.transform(F.array_sort(F.collect_list(F.struct("offset", "length", "digest"))),
                       lambda r: F.concat_ws(":", r["offset"], r["length"], r["digest"]))
    tree = [replica.groupBy("archive", "node").agg(F.sha2(F.concat_ws(",", leaf), 256).alias("hash")).checkpoint()]
    for level in range(levels):
        children = F.array_sort(F.collect_list(F.struct(F.col("node").alias("child"), "hash")))
        hashes = F.transform(children, lambda c: F.concat_ws(":", c["child"], c["hash"]))
        tree.append(tree[-1].groupBy("archive", _parent(level, fanout, levels).alias("parent")).agg(
            F.sha2(F.concat_ws(",", hashes), 256).alias("hash")).withColumnRenamed("parent", "node"))
    return tree


def _differing(first: DataFrame, second: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that only one tree has."""
    return (first.withColumnRenamed("hash", "a").join(second.withColumnRenamed("hash", "b"), ["archive", "node"], "full")
            .where("not a <=> b").select("archive", "node"))
