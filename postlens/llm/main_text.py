"""Main texts of web pages, by a linear-chain conditional random field over the blocks of a page.

Each leaf block of the document tree either belongs to the main text or not.
The elements around a block, their names and the shape of its text speak for
or against it, and so does the choice for its neighbours.  Weights are fitted
on labelled pages; the likeliest sequence of choices is found by Viterbi's method.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlens.llm.page_blocks import Block, cut_blocks
from postlens.llm.page_examples import example_pages
from postlens.llm.rows import append_columns

SLOTS = 1 << 14
EXAMPLES = 1000
ROUNDS = 6
STEP = 0.15
DECAY = 1e-5
CACHED_PATHS = 100_000


class PageModel(NamedTuple):
    """``weights`` of features for a block in the main text, and for each (before, now) of neighbouring blocks."""

    weights: np.ndarray
    steps: np.ndarray


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_column: str = "html",
                      text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds the main text of each page: its blocks in page order, one on each line.

    Character references are decoded and white space within a block is one
    space.  The text is empty if the page is null, empty or has no main text.
    ``model`` is fitted on composed pages by default.  An existing column of
    that name is replaced.
    """
    scorer = _Scorer(model or default_model())
    return append_columns(pages, html_column, [(text_column, T.StringType())],
                          lambda texts: [pa.array([scorer.main_text(html) for html in texts.to_pylist()], pa.string())],
                          keep)


@cache
def default_model() -> PageModel:
    return fit_pages(example_pages(EXAMPLES))


@cache
def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % SLOTS


def path_features(path: tuple) -> list[int]:
    """Slots for the elements around a block; names also count by their first four letters."""
    found = {"any"}
    for tag, names in path:
        found.add(f"in {tag}")
        for name in names:
            found |= {f"name {name}", f"name {name[:4]}-"}
    if path:
        found.add(f"directly in {path[-1][0]}")
    return sorted({_slot(feature) for feature in found})


def text_features(block: Block) -> list[int]:
    """Slots for the shape of the text: its length, its links and its last character."""
    size = len(block.text)
    end = block.text[-1]
    return [_slot(f"length {size.bit_length()}"), _slot(f"links {4 * block.linked // size}"),
            _slot(f"end {'letter' if end.isalnum() else end if end in '.!?:…。' else 'other'}"),
            _slot(f"sign {block.text[0] in '©|»›•'}")]


def fit_pages(labelled: Iterable[tuple[str, str]], rounds: int = ROUNDS, seed: int = 0) -> PageModel:
    """A model fitted on pages given as (html, main text), on the driver.

    A block belongs to the main text if it stands there as a line of its own.
    Each page moves the weights by the difference between the features of its
    true choices and those expected under the current weights.
    """
    examples = []
    for html, text in labelled:
        lines, blocks = set(text.split("\n")), cut_blocks(html)
        if blocks:
            examples.append(([np.array(path_features(b.path) + text_features(b)) for b in blocks],
                             [int(b.text in lines) for b in blocks]))
    weights, steps = np.zeros(SLOTS), np.zeros((2, 2))
    moved, moved_steps = np.full(SLOTS, 1e-6), np.full((2, 2), 1e-6)
    order = random.Random(seed)
    for _ in range(rounds):
        order.shuffle(examples)
        for features, truth in examples:
            chances, pairs = _expected([float(weights[own].sum()) for own in features], steps)
            slots, at = np.unique(np.concatenate(features), return_inverse=True)
            errors = np.repeat(np.array(truth) - chances, [len(own) for own in features])
            change = np.bincount(at, errors) - DECAY * weights[slots]
            moved[slots] += change * change
            weights[slots] += STEP * change / np.sqrt(moved[slots])
            change = -pairs
            np.add.at(change, (truth[:-1], truth[1:]), 1)
            moved_steps += change * change
            steps += STEP * change / np.sqrt(moved_steps)
    return PageModel(weights, steps)


def _expected(scores: list[float], steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each block to be in the main text, and the expected number of each step, by forward-backward sums."""
    (oo, om), (mo, mm) = np.exp(steps).tolist()
    own = [(math.exp(min(0.0, -score)), math.exp(min(0.0, score))) for score in scores]
    out, main = own[0]
    forward = [(out / (out + main), main / (out + main))]
    for out, main in own[1:]:
        before = forward[-1]
        out *= before[0] * oo + before[1] * mo
        main *= before[0] * om + before[1] * mm
        forward.append((out / (out + main), main / (out + main)))
    behind = (1.0, 1.0)
    chances, pairs = [forward[-1][1]], []
    for (out, main), before in zip(own[:0:-1], forward[-2::-1], strict=True):
        out, main = out * behind[0], main * behind[1]
        pair = (before[0] * oo * out, before[0] * om * main, before[1] * mo * out, before[1] * mm * main)
        total = sum(pair)
        pairs.append([share / total for share in pair])
        chances.append((pair[2] + pair[3]) / total)
        out, main = oo * out + om * main, mo * out + mm * main
        behind = (out / (out + main), main / (out + main))
    return np.array(chances[::-1]), np.array(pairs).reshape(-1, 2, 2).sum(axis=0)


class _Scorer:
    def __init__(self, model: PageModel):
        self.weights, self.steps = model.weights, model.steps.tolist()
        self.paths: dict[tuple, float] = {}

    def score(self, block: Block) -> float:
        known = self.paths.get(block.path)
        if known is None:
            if len(self.paths) >= CACHED_PATHS:
                self.paths.clear()
            known = self.paths[block.path] = float(self.weights[path_features(block.path)].sum())
        return known + sum(self.weights[slot] for slot in text_features(block))

    def main_text(self, html: str) -> str:
        blocks = cut_blocks(html)
        return "\n".join(block.text for block, chosen in zip(blocks, self.choose(blocks), strict=True) if chosen)

    def choose(self, blocks: list[Block]) -> list[int]:
        """The likeliest sequence of choices: for each block the best way to either choice, then back from the end."""
        (oo, om), (mo, mm) = self.steps
        out, main, ways = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            if i:
                ways.append((int(main + mo > out + oo), int(main + mm > out + om)))
                out, main = max(out + oo, main + mo), max(out + om, main + mm)
            main += self.score(block)
        chosen = [int(main > out)] if blocks and not math.isnan(main) else [0] * len(blocks)
        for way in reversed(ways):
            chosen.append(way[chosen[-1]])
        return chosen[::-1]
