"""Benchmark passages in training texts.

The benchmark's windows of some consecutive words are hashed, sent to every
task and looked up at each word of each text.  A hit is checked word by word.
The benchmark goes out in blocks of bounded size, one pass over the texts for
each, so it may be of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.rows import append_columns, text_bytes
from postlens.llm.words import ALPHANUMERIC, HashIndex, cut_words, mix, window_sums

WINDOW = 13
BLOCK_BYTES = 8 << 20
HITS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                 T.StructField("item_id", T.StringType())]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text",
                       block_bytes: int = BLOCK_BYTES, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns n_words, n_hit, items and contaminated, in place of any such columns.

    ``keep`` names the columns of ``docs`` to return besides, all by default.

    Words are runs of letters, digits and characters outside ASCII, A-Z as
    a-z.  A word is hit when it lies in ``window`` consecutive words that a
    benchmark item has, too; an item of fewer words counts as a whole.  n_hit
    counts hit words; items lists the ids, as text, of items found, in order.
    A text is contaminated when at least one word in twenty is hit.  A null or
    empty text has no words.  Items without words match nothing; an item
    without an id hits words and is not listed.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    source = docs.drop("n_words", "n_hit", "items", "contaminated")
    kept = source.columns if keep is None else keep
    found = source.withColumn("_hits", F.array().cast(HITS)).withColumn("_words", F.lit(0).cast("long"))
    for block in range(blocks):
        items = texts.where(F.expr(f"pmod(xxhash64(text), {blocks}) = {block}")).orderBy("item_id", "text").collect()
        index = BenchmarkIndex([(row[0], row[1]) for row in items], window)
        new = append_columns(found, text_column, [("_words", T.LongType()), ("_new", HITS)], index.search,
                             keep=[*kept, "_hits"] if block == blocks - 1 else None)
        found = new.withColumn("_hits", F.concat("_hits", "_new")).drop("_new")
    covered = F.aggregate(
        F.array_sort("_hits"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda sum_, run: F.struct(
            F.greatest(sum_["end"], run["end"]).alias("end"),
            (sum_["hit"] + F.greatest(F.lit(0), run["end"] - F.greatest(sum_["end"], run["start"]))).alias("hit")),
        lambda sum_: sum_["hit"])
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("_hits", lambda h: h["item_id"]), F.isnotnull)))
    return (found.select(*(F.col(f"`{c}`") for c in kept), F.col("_words").alias("n_words"),
                         covered.alias("n_hit"), ids.alias("items"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


class BenchmarkIndex:
    """Windows of benchmark items, looked up by hash and confirmed by their words."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.ids = [item for item, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        words = cut_words(texts, ALPHANUMERIC)
        self.data, self.starts, self.ends = text_bytes(texts)[0].copy(), words.starts, words.ends
        counts = np.diff(words.offsets)
        left = np.repeat(words.offsets[1:], counts) - np.arange(len(words.hashes))
        size = np.minimum(np.repeat(counts, counts), window)
        owner = np.repeat(np.arange(len(items)), counts)
        padded = np.concatenate([words.hashes, np.zeros(window, np.uint64)])
        self.lengths = {}
        for length in np.unique(size).tolist():
            at = np.flatnonzero((size == length) & (left >= length))
            hashes = mix(window_sums(padded, len(words.hashes), length)[at])
            order = np.argsort(hashes, kind="stable")
            keys, first = np.unique(hashes[order], return_index=True)
            self.lengths[length] = (HashIndex(keys), np.append(first, len(at)), at[order], owner[at[order]])

    def search(self, texts: pa.Array) -> list:
        """Each text's number of words, and its runs of hit words by item."""
        words = cut_words(texts, ALPHANUMERIC)
        data, _ = text_bytes(texts)
        counts = np.diff(words.offsets)
        left = np.repeat(words.offsets[1:], counts) - np.arange(len(words.hashes))
        padded = np.concatenate([words.hashes, np.zeros(max(self.lengths, default=0), np.uint64)])
        runs: dict[int, dict[tuple[int, int], list[list[int]]]] = {}
        for length, (index, first, places, owners) in self.lengths.items():
            hits, keys = index.find(mix(window_sums(padded, len(words.hashes), length)))
            fits = left[hits] >= length
            hits, keys = hits[fits], keys[fits]
            rows = np.searchsorted(words.offsets, hits, side="right") - 1
            for at, key, row in zip(hits.tolist(), keys.tolist(), rows.tolist(), strict=True):
                own = _window(data, words.starts, words.ends, at, length)
                begin = at - int(words.offsets[row])
                for k in range(int(first[key]), int(first[key + 1])):
                    if own == _window(self.data, self.starts, self.ends, int(places[k]), length):
                        item = runs.setdefault(row, {}).setdefault((length, int(owners[k])), [])
                        if item and begin <= item[-1][1]:
                            item[-1][1] = begin + length
                        else:
                            item.append([begin, begin + length])
        found = [[(a, b, self.ids[item]) for (_, item), own in runs[row].items() for a, b in own]
                 if row in runs else [] for row in range(len(texts))]
        hits_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item_id", pa.string())]))
        return [counts.astype(np.int64), pa.array([[dict(zip(("start", "end", "item_id"), run, strict=True))
                                                    for run in own] for own in found], hits_type)]


def _window(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, length: int) -> list[bytes]:
    return [data[a:b].tobytes().lower() for a, b in zip(starts[at:at + length], ends[at:at + length], strict=True)]
