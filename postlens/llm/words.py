"""Words and word sequences of many texts at once, as 64-bit hashes.

Words are cut and hashed on the UTF-8 bytes: every byte of a character
outside ASCII counts as a word byte.  Upper-case A-Z counts as lower case.
A word's hash does not depend on the text or the process it stands in.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postlens.llm.rows import text_bytes

BLOCK_BYTES = 1 << 20

#: Word bytes: everything but white space, or only letters and digits and bytes outside ASCII.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words in reading order; text i has those from offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def cut_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of each text; ``starts`` and ``ends`` are byte positions within all texts in a row."""
    data, bounds = text_bytes(texts)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    first[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    last[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(_hash_ranges(data, starts, ends), np.searchsorted(starts, bounds), starts, ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(table)
    return table


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte range, from running sums over blocks that end with a word."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        size = int(ends[j - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:low + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (sums[b] - sums[a]) * _power_table(_INVERSE, size)[a]
        i = j
    return mix(hashes)


def shingles(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's sequences of n words, and their offsets; fewer words, but not none, are one sequence."""
    counts = np.diff(offsets)
    total = len(hashes)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    sums = window_sums(padded, total, n)
    left = np.repeat(offsets[1:], counts) - np.arange(total)
    keep = left >= n
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        at = offsets[short]
        whole = np.zeros(len(short), np.uint64)
        for j in range(n - 1):
            whole += np.where(counts[short] > j, padded[at + j] * _step(j), np.uint64(0))
        sums[at], keep[at] = whole, True
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(made)])


def window_sums(padded: np.ndarray, total: int, n: int) -> np.ndarray:
    """For each of ``total`` words, the combined hash of it and the n - 1 that follow; equal windows, equal sums."""
    sums = np.zeros(total, np.uint64)
    for j in range(n):
        sums += padded[j:j + total] * _step(j)
    return sums


def _step(j: int) -> np.uint64:
    return np.uint64(pow(0xC2B2AE3D27D4EB4F, j, 1 << 64))


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different values in ascending order, their offsets, and how often each occurs."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    at = np.flatnonzero(new)
    return values[at], np.searchsorted(at, offsets), np.diff(np.append(at, len(values)))


class HashIndex:
    """Finds which of many hashes are among a few: a bit table drops most, a binary search settles the rest."""

    def __init__(self, keys: np.ndarray):
        """``keys`` in ascending order, each once."""
        self.keys = keys
        self.shift = np.uint64(64 - max(16, min(26, int(len(keys)).bit_length() + 6)))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and for each the position of its key."""
        at = np.flatnonzero(self.seen[hashes >> self.shift])
        if not len(at):
            return at, at
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        known = self.keys[key] == hashes[at]
        return at[known], key[known]
