"""Hard negatives for contrastive training: rows of another label that score well below the positives.

Scores are inner products.  Rows are dealt into blocks; in each block they lie
in buckets by length, with a sorted list per coordinate.  From the score that
an anchor still needs, the greatest length in a bucket and the anchor's largest
coordinates follow the values that a row can have there.  Only rows within
these ranges in all of those coordinates are scored, with exact numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.ordering import rank_within

SCALE = 256
ROWS, ANCHORS, BUCKET = 8192, 1024, 1024
FOCUS = 4


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A component x counts as floor(256 * x); scores are exact up to 2 ** 53.
    Higher scores come first, then smaller ids.  The positives of an anchor
    are its first other rows with its label.  Each of them gets the first rows
    with other labels whose score is ``low_percent`` to ``high_percent`` of its
    own.  Rows with a null id or label, or a vector that is null or holds a null
    or non-finite component, take no part; nor do vectors of different lengths
    together.  Ids must differ.  An anchor without positives gives no rows.
    """
    sound = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                           F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .where(sound)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))))
    anchors = rows.where("anchor")
    counts = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, groups = math.ceil(counts[0] / ROWS), math.ceil(counts[1] / ANCHORS)

    nearest = _search(rows, anchors.withColumn("wanted", F.expr("cast(array() as array<long>)")), blocks, groups,
                      lambda table: _nearest(table, positives), "anchor long, positive long, score long")
    chosen = rank_within(nearest, ["anchor"], [F.col("score").desc(), F.col("positive")], "place", positives)
    chosen = chosen.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"),
                           F.col("score").alias("positive_score")).checkpoint()

    wanted = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    harder = _search(rows, anchors.join(wanted, "id"), blocks, groups,
                     lambda table: _below(table, negatives, low_percent, high_percent),
                     "anchor_id long, positive_score long, negative_id long, negative_score long")
    ranked = rank_within(harder, ["anchor_id", "positive_score"],
                         [F.col("negative_score").desc(), F.col("negative_id")], "rank", negatives)
    return chosen.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score",
        "negative_score")


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, find, schema: str) -> DataFrame:
    """Brings each group of anchors together with each block of rows."""
    def dealt(number: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(max(1, number))).cast("int")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, number) - 1)))

    columns = ["block", "group", F.size("vector").alias("size"), "id", "label", "vector", "wanted"]
    searched = (rows.withColumn("block", dealt(blocks, 1)).withColumn("group", each(groups))
                .withColumn("wanted", F.expr("cast(null as array<long>)")).select(columns))
    asking = anchors.withColumn("group", dealt(groups, 2)).withColumn("block", each(blocks)).select(columns)
    return searched.unionByName(asking).groupBy("block", "group", "size").applyInArrow(find, schema)


class Bucket:
    """Rows of similar length, with their directions sorted by each coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.vectors, self.longest = rows, vectors, lengths.max()
        turned = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(turned, axis=0)
        self.values = np.take_along_axis(turned, self.order, axis=0)

    def reach(self, anchor: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows that may score ``least`` or more with the anchor, and their scores."""
        if least <= 0:
            return self.rows, self.vectors @ anchor
        length = math.sqrt(anchor @ anchor)
        # The cosine that the longest row needs; a little less, as it is rounded.
        cosine = least / (length * self.longest) - 1e-12 if length * self.longest else 2
        if cosine > 1:
            return self.rows[:0], np.zeros(0)
        direction = anchor / length
        within = np.zeros(len(self.rows), np.int8)
        focus = np.argsort(-np.abs(direction))[:FOCUS].tolist()
        for k in focus:
            q = direction[k]
            spread = math.sqrt((1 - cosine * cosine) * max(0.0, 1 - q * q)) + 1e-6
            low = -2 if q <= -cosine else q * cosine - spread
            high = 2 if q >= cosine else q * cosine + spread
            first, last = np.searchsorted(self.values[:, k], (low, high))
            within[self.order[first:last, k]] += 1
        some = np.flatnonzero(within == len(focus))
        return self.rows[some], self.vectors[some] @ anchor


def length_buckets(vectors: np.ndarray, rows: np.ndarray) -> list[Bucket]:
    """The chosen rows in buckets of falling length."""
    lengths = np.sqrt((vectors[rows] ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(rows[some], vectors[rows[some]], lengths[some])
            for some in np.split(order, range(BUCKET, len(order), BUCKET)) if len(some)]


def _read(table: pa.Table) -> tuple:
    """Ids, label numbers, vectors and wanted scores of the searched rows and of the anchors."""
    table = table.combine_chunks()
    asking = np.array(table.column("wanted").is_valid())
    labels = table.column("label").combine_chunks().dictionary_encode()
    labels = (labels.combine_chunks() if isinstance(labels, pa.ChunkedArray) else labels).indices.to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    ids = table.column("id").to_numpy()
    return (ids[~asking], labels[~asking], vectors[~asking], ids[asking], labels[asking], vectors[asking],
            table.column("wanted").filter(pa.array(asking)).to_pylist())


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties by id."""
    some = np.flatnonzero(scores >= np.partition(scores, -count)[-count]) if len(scores) > count else np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:count]]


def _nearest(table: pa.Table, count: int) -> pa.Table:
    """The first rows of this block with each anchor's own label."""
    ids, labels, vectors, anchors, anchor_labels, anchor_vectors, _ = _read(table)
    found = []
    for label in np.unique(anchor_labels):
        own = np.flatnonzero(labels == label)
        buckets = length_buckets(vectors, own)
        for a in np.flatnonzero(anchor_labels == label).tolist():
            best_scores, best_ids = np.zeros(0), np.zeros(0, np.int64)
            for bucket in buckets:
                rows, scores = bucket.reach(anchor_vectors[a],
                                            best_scores[-1] if len(best_scores) == count else -math.inf)
                others = ids[rows] != anchors[a]
                best_scores = np.concatenate([best_scores, scores[others]])
                best_ids = np.concatenate([best_ids, ids[rows[others]]])
                first = _first(best_scores, best_ids, count)
                best_scores, best_ids = best_scores[first], best_ids[first]
            found.append((np.full(len(best_ids), anchors[a]), best_ids, best_scores.astype(np.int64)))
    return _table(found, ["anchor", "positive", "score"])


def _below(table: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """The first rows of this block with other labels, within the bounds that each positive's score sets."""
    ids, labels, vectors, anchors, anchor_labels, anchor_vectors, wanted = _read(table)
    buckets = length_buckets(vectors, np.arange(len(ids)))
    found = []
    for a, targets in enumerate(wanted):
        best = {target: (np.zeros(0), np.zeros(0, np.int64)) for target in targets if target >= 0}
        if not best:
            continue  # the bounds of a negative score are the wrong way round
        for bucket in buckets:
            rows, scores = bucket.reach(anchor_vectors[a], min(s[-1] if len(s) == count else low * target / 100
                                                               for target, (s, _) in best.items()))
            others = labels[rows] != anchor_labels[a]
            rows, scores = rows[others], scores[others]
            for target, (own_scores, own_ids) in best.items():
                fits = (low * target <= 100 * scores) & (100 * scores <= high * target)
                own_scores = np.concatenate([own_scores, scores[fits]])
                own_ids = np.concatenate([own_ids, ids[rows[fits]]])
                first = _first(own_scores, own_ids, count)
                best[target] = own_scores[first], own_ids[first]
        found += [(np.full(len(own_ids), anchors[a]), np.full(len(own_ids), target), own_ids, own_scores.astype(np.int64))
                  for target, (own_scores, own_ids) in best.items()]
    return _table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([np.concatenate([np.zeros(0, np.int64), *column]).astype(np.int64)
                     for column in (zip(*parts, strict=True) if parts else [()] * len(names))], names)
