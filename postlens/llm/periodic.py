"""Periodic runs of words: stretches in which the same words come round again and again.

A run is found from the smallest rotation of its period, its Lyndon root.  For
both orders of the words, each position is paired with the end of the longest
Lyndon word that begins there, and the pair is extended to both sides as long
as the words agree.  How far they agree is the depth of the lowest common
ancestor of two leaves in a suffix tree, of the words for the right side and of
the reversed words for the left.  The trees are built by Ukkonen's method, and
ancestors come from the Euler tour in constant time.

Trees are built only for stretches whose word sequences, a third of the least
length long, occur again in the same text.  Every run lies within one of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlens.llm.rows import append_columns
from postlens.llm.words import NOT_SPACE, cut_words, mix, window_sums

LEAST_WORDS = 24
LEAST_ROUNDS = 3
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def find_runs(docs: DataFrame, text_column: str = "text", runs_column: str = "runs",
              collapsed_column: str | None = None, least: int = LEAST_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Adds the runs of each text as array<struct<start, length, period>>, by start, then period.

    Words are separated by ASCII white space and numbered from 0; they are the
    same only if every character is.  A run repeats its smallest period at
    least three times, has ``least`` words or more and can't be made longer.
    ``collapsed_column`` adds the words that no run repeats after its first
    period, joined by single spaces.  A null or empty text has no runs and
    collapses to an empty one.  Existing columns of those names are replaced.
    """
    fields = [(runs_column, RUNS)] + ([(collapsed_column, T.StringType())] if collapsed_column else [])
    return append_columns(docs, text_column, fields,
                          lambda texts: _run_columns(texts, least, collapsed_column is not None), keep)


def _run_columns(texts: pa.Array, least: int, collapse: bool) -> list:
    stretches = repeated_stretches(texts, least)
    found, collapsed = [], []
    for text, own in zip(texts.to_pylist(), stretches, strict=True):
        words = text.encode().split() if own or collapse else []
        runs = sorted(run for low, high in own for run in stretch_runs(words[low:high], low, least))
        found.append(runs)
        if collapse:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            collapsed.append(b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k] if runs else words))
    offsets = np.concatenate([[0], np.cumsum([len(runs) for runs in found], dtype=np.int64)])
    flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
    column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"]))
    return [column] + ([pa.array(collapsed, pa.binary()).cast(pa.string())] if collapse else [])


def repeated_stretches(texts: pa.Array, least: int) -> list[list[tuple[int, int]]]:
    """For each text, the stretches of ``least`` words or more of which every word lies in a repeated sequence.

    Any sequence of ``least // 3`` words within a run stands once more in that
    run, one period away, as the run has three periods and ``least`` words.
    """
    n = max(1, least // LEAST_ROUNDS)
    found = cut_words(texts, NOT_SPACE)
    counts = np.diff(found.offsets)
    total = len(found.hashes)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    sums = window_sums(np.concatenate([found.hashes, np.zeros(n, np.uint64)]), total, n)
    whole = np.flatnonzero(np.repeat(found.offsets[1:], counts) - np.arange(total) >= n)
    keys = mix(sums[whole] + mix(owner[whole] + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, whole[again], 1)
    np.add.at(edges, whole[again] + n, -1)
    inside = np.cumsum(edges[:-1]) > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    for bound in found.offsets[1:-1]:
        if 0 < bound < total:
            first[bound], last[bound - 1] = inside[bound], inside[bound - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    long = ends - starts >= least
    stretches: list[list[tuple[int, int]]] = [[] for _ in counts]
    for low, high in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        text = int(np.searchsorted(found.offsets, low, "right")) - 1
        stretches[text].append((low - int(found.offsets[text]), high - int(found.offsets[text])))
    return stretches


def stretch_runs(words: list, first: int, least: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs in some words, of which the first has the number ``first``."""
    numbers: dict = {}
    values = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    n = len(values)
    forward, backward = SuffixTree(values), SuffixTree(values[::-1])
    found = set()
    for order in (forward.ranks, forward.flipped_ranks()):
        root_end = _next_smaller(order.tolist())
        i = np.arange(n)
        period = np.array(root_end[:n]) - i
        fits = i + period < n  # a root that ends the words can't come round again
        i, j, period = i[fits], i[fits] + period[fits], period[fits]
        right = forward.agree(i, j)
        # The word before i has the number n - i in the reversed words.
        left = np.where(i > 0, backward.agree(np.minimum(n - i, n), np.minimum(n - j, n)), 0)
        length = period + right + left
        good = (length >= LEAST_ROUNDS * period) & (length >= least)
        found.update(zip((first + i - left)[good].tolist(), length[good].tolist(), period[good].tolist(), strict=True))
    return found


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each position, the next one with a smaller rank; the last position has the smallest."""
    following = [0] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        j = i + 1
        while ranks[j] > ranks[i]:
            j = following[j]
        following[i] = j
    return following


class SuffixTree:
    """The suffix tree of some numbers from 1, built from left to right, and the Euler tour over it.

    Node 0 is the root.  ``ranks`` is the alphabetical place of each suffix,
    that of the end mark included.
    """

    def __init__(self, values: list[int]):
        self.values = [*values, 0]
        self.width = max(values, default=0) + 1
        self._build()
        self._order()
        self.ranks, lows = self._tour(flip=False)
        # Row k has the least depth over 2 ** k neighbouring steps of the tour.
        self.least = [lows]
        while 2 << (len(self.least) - 1) <= len(lows):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _build(self) -> None:
        values, width = self.values, self.width
        starts, ends, links, suffixes = [0], [0], [0], [-1]
        edges: dict[int, int] = {}
        node = at = length = waiting = 0  # where the longest suffix that isn't a leaf yet ends
        for i, value in enumerate(values):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    at = i
                key = node * width + values[at]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(0)
                    links.append(0)
                    suffixes.append(i - waiting + 1)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    span = (ends[below] or i + 1) - starts[below]
                    if length >= span:
                        at += span
                        length -= span
                        node = below
                        continue
                    middle = starts[below] + length
                    if values[middle] == value:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    split = len(starts)
                    edges[key] = split
                    edges[split * width + values[middle]] = below
                    edges[split * width + value] = split + 1
                    starts += (starts[below], i)
                    ends += (middle, 0)
                    links += (0, 0)
                    suffixes += (-1, i - waiting + 1)
                    starts[below] = middle
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    at = i - waiting + 1
        self.edges, self.suffixes = edges, suffixes
        self.spans = [(end or len(values)) - start for start, end in zip(starts, ends, strict=True)]

    def _order(self) -> None:
        """Lists the children of each node by their first value."""
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        below = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        order = np.argsort(keys)
        self.children = below[order].tolist()
        self.bounds = np.searchsorted(keys[order] // self.width, np.arange(len(self.suffixes) + 1)).tolist()
        self.ended = keys[order] % self.width == 0
        self.edges = {}

    def _tour(self, flip: bool) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each suffix, and the least depth that the tour reaches between neighbouring leaves."""
        children, bounds, spans, suffixes, ended = self.children, self.bounds, self.spans, self.suffixes, self.ended
        ranks = np.zeros(len(self.values), np.int64)
        leaves, lows = [], []
        todo, low = [(0, 0, 0)], 0
        while todo:
            node, depth, turned = todo.pop()
            low = min(low, turned)
            if suffixes[node] >= 0:
                leaves.append(suffixes[node])
                lows.append(low)
                low = len(self.values)
                continue
            below = children[bounds[node]:bounds[node + 1]]
            if flip:
                below = below[:1] + below[:0:-1] if ended[bounds[node]] else below[::-1]
            # The tour comes back to this node before each child but the first.
            todo += [(child, depth + spans[child], depth) for child in below[:0:-1]]
            todo.append((below[0], depth + spans[below[0]], len(self.values)))
        ranks[leaves] = np.arange(len(leaves))
        return ranks, np.array(lows, np.int32)

    def flipped_ranks(self) -> np.ndarray:
        """Ranks for the opposite order of values; a suffix still comes after its own beginnings."""
        return self._tour(flip=True)[0]

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values the suffixes at ``a`` and at ``b`` have in common from their start; a and b differ."""
        low, high = self.ranks[a], self.ranks[b]
        low, high = np.minimum(low, high) + 1, np.maximum(low, high) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        common = np.zeros(len(low), np.int64)
        for k, row in enumerate(self.least):
            own = np.flatnonzero(level == k)
            common[own] = np.minimum(row[low[own]], row[high[own] - (1 << k)])
        return common
