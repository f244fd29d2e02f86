"""Exact join of texts whose word sequences are nearly the same, by a token-group matrix.

A text's set holds its distinct sequences of some words, its tokens.  Similar
sets are put in groups, which are cut into blocks.  How many of a set's tokens
occur in the union of the others in a block bounds what it shares with any one
of them; only if that is enough is the set compared with them one by one.

Sets share a key where several random orders of all tokens put the same tokens
of theirs first.  So many keys are made that two sets just as similar as wanted
have none in common with a chance below MISSED.  Where that makes a group of
more than one block, its sets are grouped anew by their rarest tokens: similar
ones always share one of them, if all sets use the same order, but those that
merely have a passage in common or were edited too much don't.  The order comes
from counts of all tokens in a table of fixed size.

Each text is first compared within one group only, its home, led by the text
most like the others.  Its other groups are opened only where they hold texts
that don't hang together yet, so a family of near copies is compared about once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm import components, groups
from postlens.llm.rows import append_columns, slices
from postlens.llm.words import NOT_SPACE, cut_words, distinct, mix, shingles

SLOTS = 1 << 22
MISSED = 1e-9
COUNTERS = 1 << 16
COUNTER_SHIFT = np.uint64(48)


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80,
                  id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_column``, ``n_shingles``, ``component_id``, ``group_id`` and the columns ``keep`` for each row of ``docs``.

    Texts link when 100 * shared >= percent * all of their distinct sequences
    of ``words`` words; a shorter text is one sequence.  ``component_id`` is the
    smallest id reachable by links, the row's own included.  A null or wordless
    text has no sequences and links with nothing, nor does a row without an id.
    ``group_id`` tells groups apart even where different texts repeat an id; it
    is null for texts without sequences.
    Repeated rows link like other equal texts.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), *keep)
    sets = append_columns(texts, "text", [("n_shingles", T.LongType()), ("item", T.LongType())],
                          lambda t: _set_columns(t, words), keep=["doc", *keep]).checkpoint()
    named = texts.where("doc is not null and text is not null").select("doc", "text")
    roots = components.connected(_links(named, sets, words, percent))
    rooted = (sets.join(roots, sets.item == roots.node, "left")
              .select("doc", "n_shingles", F.coalesce("component", "item").alias("root"), *keep))
    lowest = (rooted.where("root is not null").groupBy("root").agg(F.min("doc").alias("lowest"), F.count("*").alias("n"))
              .where("n > 1").drop("n").checkpoint())  # as a table of its own, so that the join can split a large group
    return rooted.join(lowest, "root", "left").select(
        F.col("doc").alias(id_column), "n_shingles",
        F.when(F.col("doc").isNotNull(), F.coalesce("lowest", "doc")).alias("component_id"),
        F.col("root").alias("group_id"), *keep)


def _links(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links between sets to tell which of them hang together."""
    counts = token_counts(texts, words)

    def grouped(some: DataFrame, rare_tokens: bool) -> DataFrame:
        keys = some.select("text").mapInArrow(lambda batches: _key_rows(batches, words, percent, counts, rare_tokens),
                                              "key long, item long, rarity int")
        return groups.central_groups(keys).join(kept, "item")

    kept = (sets.where("item is not null and doc is not null").groupBy("item")
            .agg(F.min("doc").alias("doc"), F.max("n_shingles").alias("size")))
    narrow, wide = groups.by_width(grouped(texts, False).checkpoint())
    finer = grouped(_likely(texts, wide.select("doc")), True)
    members = groups.with_homes(narrow.unionByName(finer).distinct()).checkpoint()
    texts = _likely(texts, members.select("doc"))

    def compare(rows: DataFrame, *task: str) -> DataFrame:
        return rows.join(texts, "doc").groupBy("leader", *task).applyInArrow(
            lambda table: _compare(table, words, percent), "a long, b long")

    first = components.connected(compare(groups.home_blocks(members), "block"))
    second = compare(groups.open_blocks(members, first), "low", "high")
    return first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(second)


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose doc is not wanted, so that a join moves fewer texts.

    The wanted ids are marked in a bit table of fixed size, SLOTS bits, which every task gets.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS))
    marks = (wanted.select(F.expr(f"pmod(xxhash64(doc), {SLOTS})").alias("slot"))
             .select(F.floor(F.col("slot") / 64).alias("row"), F.expr("shiftleft(1L, int(slot % 64))").alias("bits"))
             .groupBy("row").agg(F.bit_or("bits").alias("bits")))
    return (texts.withColumn("slot", slot).withColumn("row", F.floor(F.col("slot") / 64))
            .join(F.broadcast(marks), "row").where("shiftright(bits, int(slot % 64)) & 1 = 1").select("doc", "text"))


def _token_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's tokens, their offsets, and a hash of each set."""
    found = cut_words(texts, NOT_SPACE)
    tokens, offsets, _ = distinct(*shingles(found.hashes, found.offsets, words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
    return tokens, offsets, mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def _set_columns(texts: pa.Array, words: int) -> list:
    _, offsets, ids = _token_sets(texts, words)
    counts = np.diff(offsets)
    return [counts.astype(np.int64), pa.array(ids.view(np.int64), mask=counts == 0)]


def _new_sets(batches: Iterator[pa.RecordBatch], words: int):
    """Token sets that the task has not met before: copies of a text leave a task only once."""
    met: set[int] = set()
    for rows in slices(batches, "text"):
        tokens, offsets, ids = _token_sets(rows.column("text").fill_null(""), words)
        new = np.zeros(len(ids), bool)
        for i in np.flatnonzero(np.diff(offsets)).tolist():
            if (own := int(ids[i])) not in met:
                met.add(own)
                new[i] = True
        counts = np.diff(offsets)
        yield tokens[np.repeat(new, counts)], np.concatenate([[0], np.cumsum(counts[new])]), ids[new]


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> COUNTER_SHIFT).astype(np.int64)


def token_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many different texts' tokens fall into each of COUNTERS slots by their hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for tokens, _, _ in _new_sets(batches, words):
            counts += np.bincount(_slots(tokens), minlength=COUNTERS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    total = np.zeros(COUNTERS, np.int64)
    for slot, n in texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        total[slot] = n
    return total


def _key_rows(batches: Iterator[pa.RecordBatch], words: int, percent: int, counts: np.ndarray,
              rare_tokens: bool) -> Iterator[pa.RecordBatch]:
    """Each set's keys, either its rarest tokens or those of random orders, with its rarity."""
    for tokens, offsets, ids in _new_sets(batches, words):
        rarest, owners = prefixes(tokens, offsets, percent, counts)
        common = np.bincount(owners, np.log2(counts[_slots(rarest)] + 1), len(ids))
        rarity = (32767 - 500 * common / np.maximum(np.bincount(owners, minlength=len(ids)), 1)).astype(np.int32)
        found = [(rarest, owners)] if rare_tokens else (
            (keys, np.arange(len(ids))) for keys in set_keys(tokens, offsets, percent))
        for keys, own in found:
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[own].view(np.int64)),
                                              pa.array(rarity[own])], ["key", "item", "rarity"])


@cache
def key_shape(percent: int) -> tuple[int, int]:
    """How many keys a set has, and how many token orders each is made from."""
    orders = max(1, int(math.log(0.4) / math.log(percent / 100))) if percent < 100 else 8
    agree = min((percent / 100) ** orders, 1 - MISSED)
    return math.ceil(math.log(MISSED) / math.log1p(-agree)), orders


def set_keys(tokens: np.ndarray, offsets: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """One key for each set at a time; sets as similar as wanted have at least one in common.  No set may be empty."""
    if len(offsets) < 2:
        return
    count, orders = key_shape(percent)
    numbers = np.random.default_rng(11).integers(0, 1 << 32, (count, orders, 2), dtype=np.uint32)
    values = (tokens >> np.uint64(32)).astype(np.uint32)
    for turn, order in enumerate(numbers):
        keys = np.full(len(offsets) - 1, turn + 1, np.uint64)
        for factor, shift in order:
            keys = mix(keys + np.minimum.reduceat(values * (factor | np.uint32(1)) + shift, offsets[:-1]))
        yield keys


def prefixes(tokens: np.ndarray, offsets: np.ndarray, percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest tokens of each set and the sets' positions: so many that two sets as similar as wanted share one.

    All sets use one order of tokens, by their counts, then their hashes.  A set
    may lack 100 - ``percent`` of its tokens in a similar one, so one more is enough.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((tokens, counts[_slots(tokens)], owner))
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], sizes)
    rare = place <= np.repeat(sizes - -(-percent * sizes // 100), sizes)
    return tokens[order[rare]], owner[rare]


def may_link(tokens: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Which sets share enough tokens with the union of all the others to link with one as small as the smallest."""
    _, at, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    sizes = np.diff(offsets)
    shared = np.diff(np.concatenate([[0], np.cumsum(counts[at] > 1)])[offsets])
    return (100 + percent) * shared >= percent * (sizes + sizes.min(initial=1 << 40))


def _compare(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links within one task: each set with the smallest one it hangs together with here."""
    texts = table.column("text").combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    tokens, offsets, ids = _token_sets(texts, words)
    ids, sizes = ids.view(np.int64), np.diff(offsets)
    order = np.argsort(tokens, kind="stable")
    postings, ordered = np.repeat(np.arange(len(ids)), sizes)[order], tokens[order]
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for q in np.flatnonzero(may_link(tokens, offsets, percent)).tolist():
        own = tokens[offsets[q]:offsets[q + 1]]
        low, high = np.searchsorted(ordered, own, "left"), np.searchsorted(ordered, own, "right")
        lengths = high - low
        at = np.repeat(low - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(postings[at], minlength=len(ids))
        for other in np.flatnonzero(100 * shared >= percent * (sizes[q] + sizes - shared)).tolist():
            if other != q and (a := root(q)) != (b := root(other)):
                parent[b if ids[a] < ids[b] else a] = a if ids[a] < ids[b] else b
    roots = np.array([root(i) for i in range(len(ids))], np.int64)
    moved = roots != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[roots[moved]]})
