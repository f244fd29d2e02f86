"""Severity of toxic language, by cumulative-link ordinal regression.

Grades are ordered.  One weight per word serves all thresholds between them:
P(grade > k) is the logistic function of the weights' sum over a text's
distinct words, less the k-th threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.rows import append_columns, lists
from postlens.llm.samples import labelled_sample
from postlens.llm.words import ALPHANUMERIC, HashIndex, cut_words, distinct

SAMPLE = 10_000
LEAST_TEXTS = 4
LEAST_Z = 3.0
#: From this chance on a text counts as toxic.  Weights are held small, so few insults give a low chance; clean texts stay below.
REJECT_CHANCE = 0.2


class SeverityModel(NamedTuple):
    """Word hashes in ascending order, their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def severity_grades(labels: DataFrame) -> DataFrame:
    """doc_id and grade: 0 not toxic, 1 toxic in a text of good quality, 2 toxic in a poor one; unknown left out."""
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null")


def fit_severity(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """A model fitted on at most ``sample`` graded texts; without any, one that finds every text clean.

    A word takes part if it is in LEAST_TEXTS texts or more and its share
    among toxic texts differs from that among others by LEAST_Z standard errors.
    """
    texts = labelled_sample(docs, grades, sample)
    rows = append_columns(texts, "text", [("words", T.ArrayType(T.LongType()))], _word_lists, keep=["grade"])
    table = rows.toArrow()
    grade = table.column("grade").to_numpy().astype(np.int64)
    if not len(grade) or not grade.any():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 20.0))
    column = table.column("words").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    words = column.flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(grade)), column.value_lengths().to_numpy())
    known, place = np.unique(words, return_inverse=True)
    toxic = grade > 0
    all_, bad = np.bincount(place), np.bincount(place, toxic[owner])
    share = all_ / len(grade)
    error = np.sqrt(share * (1 - share) * (1 / toxic.sum() + 1 / max(1, (~toxic).sum()))) + 1e-12
    gap = bad / toxic.sum() - (all_ - bad) / max(1, (~toxic).sum())
    chosen = (all_ >= LEAST_TEXTS) & (np.abs(gap) / error >= LEAST_Z)
    used = chosen[place]
    columns = (np.cumsum(chosen) - 1)[place[used]]
    weights, thresholds = fit_cumulative_link(owner[used], columns, int(chosen.sum()), grade)
    return SeverityModel(known[chosen], weights, thresholds)


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, size: int, grade: np.ndarray,
                        steps: int = 600, rate: float = 0.05, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds by Adam, from the places of ones in a sparse table of features."""
    top = int(grade.max())
    above = np.array([(grade > k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    start = np.log((1 - above) / above)
    values = np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    each = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, cuts = values[:size], _thresholds(values[size:])
        score = np.bincount(rows, weights[columns], len(grade))
        upto = np.concatenate([np.zeros((len(grade), 1)), _logistic(cuts - score[:, None]), np.ones((len(grade), 1))], 1)
        slope = upto * (1 - upto)
        high, low = upto[each, grade + 1], upto[each, grade]
        chance = np.maximum(high - low, 1e-12)
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grade + 1, -slope[each, grade + 1] / chance)
        np.add.at(by_cut, grade, slope[each, grade] / chance)
        by_cut = by_cut[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, (1 - high - low)[rows], size) + penalty * weights,
                                   later[:1], later[1:] * np.exp(values[size + 1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:size], _thresholds(values[size:])


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Adds severity, the expected grade, and toxic_chance, that of any grade over 0, in place of such columns.

    A null, empty or unknown text gets the values of a text without any telling word.
    """
    index = HashIndex(model.words)

    def score(texts: pa.Array) -> list:
        words = cut_words(texts, ALPHANUMERIC)
        at, key = index.find(words.hashes)
        row = np.searchsorted(words.offsets, at, side="right") - 1
        pairs = np.unique(row * (len(model.words) + 1) + key)
        row, key = np.divmod(pairs, len(model.words) + 1)
        total = np.bincount(row, model.weights[key], len(texts))
        above = _logistic(total[:, None] - model.thresholds)
        return [above.sum(axis=1), above[:, 0]]

    return append_columns(docs, text_column, [("severity", T.DoubleType()), ("toxic_chance", T.DoubleType())],
                          score, keep)


def _word_lists(texts: pa.Array) -> list:
    words = cut_words(texts, ALPHANUMERIC)
    values, offsets, _ = distinct(words.hashes, words.offsets)
    return [lists(values.view(np.int64), offsets)]


def _thresholds(values: np.ndarray) -> np.ndarray:
    return values[0] + np.concatenate([[0], np.cumsum(np.exp(values[1:]))])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
