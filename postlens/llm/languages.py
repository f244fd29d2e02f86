"""The languages of a text, by mixture inference.

Each language has a table of byte-trigram likelihoods, counted over all
training texts.  A text is taken as a mixture of languages, word by word:
expectation-maximisation estimates the proportions, and a language stays in
the text's set only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.rows import append_columns, slices, text_bytes
from postlens.llm.words import ALPHANUMERIC

BUCKETS = 1 << 14
SLICE_BYTES = 1 << 19
ROUNDS = 6
PENALTY = 2.0
UNKNOWN = "und"

#: Bytes as trigrams see them: a-z and bytes outside ASCII as they are, A-Z as a-z, all else as a space.
_FOLDED = np.array([b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20
                    for b in range(256)], np.uint32)
_LETTERS = ALPHANUMERIC & np.array([not 0x30 <= b <= 0x39 for b in range(256)])


class LanguageModel(NamedTuple):
    """Languages in order, and each trigram bucket's log-likelihood in each."""

    names: list[str]
    likelihoods: np.ndarray


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """A model from the trigram counts of all rows with a text and a language.

    Every task adds up its own counts first; what reaches the driver is one sum
    per language and bucket.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    counts = (texts.where("text is not null and lang is not null").mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.5)
    column = {name: i for i, name in enumerate(names)}
    table[counts.column("bucket").to_numpy(), [column[x] for x in counts.column("lang").to_pylist()]] += (
        counts.column("n").to_numpy())
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def find_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Adds lang_pred, score and languages, in place of such columns.

    ``languages`` maps the text's languages to their proportions, lang_pred is
    the one with the largest (the first in order if two are equal) and score
    its proportion.  A text that is null or has no letters, or any text if the
    model knows no language, gets ``und``, 0 and an empty map.
    """
    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType()),
              ("languages", T.MapType(T.StringType(), T.DoubleType()))]

    def find(texts: pa.Array) -> list:
        shares = np.vstack([mixtures(part, model) for part in _parts(texts)]) if len(texts) else np.zeros((0, 1))
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        best = shares.argmax(axis=1) if model.names else np.zeros(len(texts), int)
        known = lettered & (shares.sum(axis=1) > 0)
        row, place = np.nonzero(shares * known[:, None])
        names = np.array([*model.names, UNKNOWN], object)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
        return [pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
                np.where(known, shares.max(axis=1, initial=0), 0.0),
                pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(names[place], pa.string()),
                                        pa.array(shares[row, place]))]

    return append_columns(docs, text_column, fields, find, keep)


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return (rows.column("text") for rows in slices(iter([batch]), "text", SLICE_BYTES))


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of each byte and the two before it in its text, or spaces before the text."""
    folded = _FOLDED[data]
    before, earlier = np.full((2, len(data)), 0x20, np.uint32)
    before[1:], earlier[2:] = folded[:-1], folded[:-2]
    starts = bounds[:-1][bounds[1:] > bounds[:-1]]
    before[starts] = earlier[starts] = 0x20
    earlier[starts[starts + 1 < len(data)] + 1] = 0x20
    packed = earlier << np.uint32(16) | before << np.uint32(8) | folded
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for rows in slices(batches, "text"):
        data, bounds = text_bytes(rows.column("text"))
        buckets = np.where(_LETTERS[data], _trigrams(data, bounds), BUCKETS)
        langs = rows.column("lang").to_pylist()
        known = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        owner = np.repeat(np.array([known[x] for x in langs]), np.diff(bounds))
        counts = np.bincount(owner * (BUCKETS + 1) + buckets, minlength=len(known) * (BUCKETS + 1))
        for lang, own in zip(known, counts.reshape(len(known), -1)[:, :BUCKETS], strict=True):
            total[lang] = total.get(lang, 0) + own
    for lang, own in total.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                          pa.array(own[at].astype(np.int64))], ["lang", "bucket", "n"])


def mixtures(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Each text's proportions of the model's languages; zeros for a text without letters."""
    data, bounds = text_bytes(texts)
    inside = _LETTERS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    first[filled] = inside[filled]
    starts = np.flatnonzero(first)
    count = len(model.names)
    if not len(starts) or not count:
        return np.zeros((len(texts), count or 1))
    letters = np.flatnonzero(inside)
    words = np.add.reduceat(model.likelihoods[_trigrams(data, bounds)[letters]], np.searchsorted(letters, starts), axis=0)
    offsets = np.searchsorted(starts, bounds)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), sizes)
    top = words.max(axis=1, keepdims=True)
    chance = np.exp(words - top).astype(np.float64) + 1e-300
    some = np.flatnonzero(sizes)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
        for _ in range(ROUNDS):
            joint = chance * shares[owner]
            whole = joint.sum(axis=1, keepdims=True)
            new = np.zeros_like(shares)
            new[some] = np.add.reduceat(joint / np.maximum(whole, 1e-300), offsets[some], axis=0) / sizes[some, None]
            shares = new
        fit_ = np.zeros(len(texts))
        fit_[some] = np.add.reduceat(np.log(np.maximum((chance * shares[owner]).sum(axis=1), 1e-300)), offsets[some])
        return shares, fit_

    allowed = np.ones((len(texts), count))
    shares, fits = fit(allowed)
    for _ in range(count - 1):
        weakest = np.where(allowed > 0, shares, 2).argmin(axis=1)
        fewer = allowed.copy()
        fewer[np.arange(len(texts)), weakest] = 0
        fewer[fewer.sum(axis=1) == 0] = allowed[fewer.sum(axis=1) == 0]
        new_shares, new_fits = fit(fewer)
        drop = (fits - new_fits <= PENALTY * np.log(sizes + 1)) & (fewer.sum(axis=1) < allowed.sum(axis=1))
        if not drop.any():
            break
        allowed[drop], shares[drop], fits[drop] = fewer[drop], new_shares[drop], new_fits[drop]
    return shares
