"""Text quality by a factorisation machine.

Its features are a text's words, hashed into buckets, and its shape: length,
word and line lengths, and the shares of punctuation, capitals, digits, marks
and repeated words, each cut into ranges.  Every feature has a weight and a
short vector; a pair of features adds the product of their vectors, and the
sum over all pairs comes from half the squared sum less the sum of squares,
in time linear in the features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlens.llm.rows import append_columns, lists, text_bytes
from postlens.llm.samples import labelled_sample
from postlens.llm.words import NOT_SPACE, cut_words, distinct

SAMPLE = 8_000
WORD_BUCKETS = 512
RANGES = 8
FACTORS = 6
N_SHAPES = 11

_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])
_DIGIT = np.array([0x30 <= b <= 0x39 for b in range(256)])
_STOP = np.array([chr(b) in ".,;:!?'\"()-" for b in range(256)])
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)]) & ~_STOP


class QualityModel(NamedTuple):
    """Range bounds of each shape figure, the bias, and each feature's weight and vector."""

    bounds: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model fitted on at most ``sample`` labelled texts; ``labels`` has doc_id and quality, 1 good or 0 poor.

    Unknown qualities are left out.  Without labels of both kinds, every text
    gets the same score.
    """
    texts = labelled_sample(docs, labels.select("doc_id", "quality").where("quality is not null"), sample)
    fields = [("words", T.ArrayType(T.FloatType())), ("shape", T.ArrayType(T.DoubleType()))]

    def measure(texts: pa.Array) -> list:
        words, shapes = _features(texts)
        return [lists(words.ravel(), np.arange(len(texts) + 1) * WORD_BUCKETS),
                lists(shapes.ravel(), np.arange(len(texts) + 1) * N_SHAPES)]

    table = append_columns(texts, "text", fields, measure, keep=["quality"]).toArrow()
    good = table.column("quality").to_numpy().astype(np.float64)
    size = WORD_BUCKETS + N_SHAPES * RANGES
    if not len(good) or good.min() == good.max():
        bias = 0.0 if not len(good) else (4.0 if good[0] else -4.0)
        return QualityModel(np.zeros((N_SHAPES, RANGES - 1)), bias, np.zeros(size), np.zeros((size, FACTORS)))
    words = _matrix(table.column("words"), WORD_BUCKETS)
    shapes = _matrix(table.column("shape"), N_SHAPES)
    bounds = np.quantile(shapes, np.arange(1, RANGES) / RANGES, axis=0).T
    return QualityModel(bounds, *fit_factors(np.hstack([words, _in_ranges(shapes, bounds)]), good))


def fit_factors(features: np.ndarray, good: np.ndarray, steps: int = 400,
                rate: float = 0.03) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors that fit the labels best, by Adam on the whole sample."""
    features = features.astype(np.float32)
    size = features.shape[1]
    values = np.zeros((size + 1, FACTORS + 1), np.float32)
    values[:size, 1:] = np.random.default_rng(3).normal(0, 0.05, (size, FACTORS))
    squares = features * features
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        sums = features @ values[:size, 1:]
        error = (_logistic(_total(features, squares, sums, values)) - good).astype(np.float32) / len(good)
        gradient = 2e-4 * values
        gradient[size] = 0
        gradient[size, 0] = error.sum()
        gradient[:size, 0] += error @ features
        gradient[:size, 1:] += features.T @ (error[:, None] * sums) - (error @ squares)[:, None] * values[:size, 1:]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return float(values[size, 0]), values[:size, 0].copy(), values[:size, 1:].copy()


def _total(features: np.ndarray, squares: np.ndarray, sums: np.ndarray, values: np.ndarray) -> np.ndarray:
    pairs = (sums ** 2).sum(axis=1) - squares @ (values[:-1, 1:] ** 2).sum(axis=1)
    return values[-1, 0] + features @ values[:-1, 0] + pairs / 2


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score",
                  keep: list[str] | None = None) -> DataFrame:
    """Adds the chance, from 0 to 1, that a text is good; a null text counts as an empty one."""
    values = np.vstack([np.column_stack([model.weights, model.vectors]), np.zeros(1 + FACTORS)]).astype(np.float32)
    values[-1, 0] = model.bias

    def score(texts: pa.Array) -> list:
        words, shapes = _features(texts)
        features = np.hstack([words, _in_ranges(shapes, model.bounds)]).astype(np.float32)
        return [_logistic(_total(features, features * features, features @ values[:-1, 1:], values)).astype(np.float64)]

    return append_columns(docs, text_column, [(score_column, T.DoubleType())], score, keep)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shares of words by bucket, as square roots, and the figures of its shape."""
    words = cut_words(texts, NOT_SPACE)
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(texts)), counts)
    bucket = (words.hashes >> np.uint64(64 - WORD_BUCKETS.bit_length() + 1)).astype(np.int64)
    shares = np.bincount(owner * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS)
    shares = np.sqrt(shares.reshape(-1, WORD_BUCKETS) / np.maximum(counts, 1)[:, None]).astype(np.float32)

    data, bounds = text_bytes(texts)
    bytes_of = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                        ).reshape(len(texts), 256)
    size = np.maximum(np.diff(bounds), 1)
    repeats = np.zeros(len(words.hashes), bool)
    repeats[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    different = np.diff(distinct(words.hashes, words.offsets)[1])
    lengths = words.ends - words.starts
    some = np.maximum(counts, 1)
    shapes = [np.log1p(np.diff(bounds)), np.bincount(owner, lengths, len(texts)) / some,
              np.bincount(owner, lengths ** 2.0, len(texts)) / some, size / (bytes_of[:, 10] + 1),
              bytes_of @ _CAPITAL / size, bytes_of @ _DIGIT / size, bytes_of @ _STOP / size, bytes_of @ _MARK / size,
              np.bincount(owner, repeats, len(texts)) / some, different / some,
              bytes_of[:, ord("|")] / some]
    return shares, np.column_stack(shapes).astype(np.float64)


def _in_ranges(shapes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A one for the range that each figure falls into."""
    place = (shapes[:, :, None] > bounds[None]).sum(axis=2)
    return (place[:, :, None] == np.arange(RANGES)).reshape(len(shapes), -1).astype(np.float32)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks]).reshape(-1, width)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
