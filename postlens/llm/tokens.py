"""Exact encoding with a merge-type SentencePiece model, by backtracking.

Instead of merging characters step by step, the encoder takes the longest
piece that fits, found by an Aho-Corasick automaton, and goes on from its end.
Two neighbours are compatible if merging their joined text again gives the
same two pieces.  If no piece fits after the last one, that position is
marked as failed in a bit field and the last piece is replaced by a shorter
one.  The only sequence whose neighbours are all compatible is the one that
merging gives.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.rows import append_columns, lists

SPACE = "▁"
CACHED_WORDS = 250_000
CACHED_PAIRS = 500_000


def encode_texts(docs: DataFrame, model_file: str | None = None, text_column: str = "text", ids_column: str = "ids",
                 decoded_column: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Adds the piece ids of each text, without begin or end ids, and on request the text decoded from them.

    ``model_file`` is read on the driver; by default it is piece_bpe_32k.model
    in the folder that TOKENIZER_DIR names.  A null or empty text has no ids.
    Existing columns of those names are replaced.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    fields = [(ids_column, T.ArrayType(T.IntegerType()))]
    if decoded_column:
        fields.append((decoded_column, T.StringType()))
    made: list[PieceEncoder] = []

    def encode(texts: pa.Array) -> list:
        if not made:
            made.append(PieceEncoder(model))
        coded = [made[0].encode(text) for text in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in coded], dtype=np.int64)])
        columns = [lists(np.concatenate([np.zeros(0, np.int32), *coded]), offsets)]
        return columns + ([pa.array([made[0].decode(ids) for ids in coded], pa.string())] if decoded_column else [])

    return append_columns(docs, text_column, fields, encode, keep)


def decode_ids(docs: DataFrame, model_file: str | None = None, ids_column: str = "ids",
               text_column: str = "text") -> DataFrame:
    """Adds the text that each list of piece ids stands for, in place of such a column; null ids give null."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    made: list[PieceEncoder] = []

    @F.pandas_udf(T.StringType())
    def decode(ids):
        if not made:
            made.append(PieceEncoder(model))
        return ids.map(lambda own: None if own is None else made[0].decode(own))

    decode.__annotations__ = {}
    return docs.withColumn(text_column, decode(ids_column))


class _KnownWords(dict):
    """Ids, as bytes, of the words met lately; others are encoded when asked for."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encoder.word_ids(word)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of one model.

    The model must merge pieces by score, keep texts as they are but for spaces
    (no other normalisation), and fall back to bytes for unknown characters.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                                or self.library.is_byte(i) or self.library.is_unused(i))]
        self.pieces = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.pieces.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces) or not all(
                c in self.pieces for piece in self.pieces for c in piece):
            raise ValueError("words cannot be encoded one by one: a piece has an inner space or an unknown character")
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.automaton.add_word(piece, (len(piece) - 1, i))
        self.automaton.make_automaton()
        self.texts = {i: piece for piece, i in self.pieces.items()}
        self.lengths = {i: len(piece) for piece, i in self.pieces.items()}
        self.shorter = {i: next((self.pieces[piece[:n]] for n in range(len(piece) - 1, 0, -1)
                                 if piece[:n] in self.pieces), -1) for piece, i in self.pieces.items()}
        self.fitting: dict[int, bool] = {}
        self.known = _KnownWords(self)
        order = {score: i for i, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.rank = {piece: order[score] for piece, score in self.scores.items()}
        self.halves: dict[str, tuple[str, str, int] | None] = {}
        # Words end before a space, at a line break, and between a letter and a mark that follows a letter in no piece.
        inner = {b for piece in self.pieces for a, b in zip(piece, piece[1:], strict=False) if a.isalpha()}
        marks = "".join(re.escape(c) for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c not in inner)
        # For the pattern, signs like a raised two are letters, too; they are taken out.
        signs = "".join(sorted({c for piece in self.pieces for c in piece if c.isalnum() and not c.isalpha()}))
        ends = f"{SPACE}*[^\\W\\d_{signs}]+(?=[{marks}])|" if marks else ""
        self.words = re.compile(f"{ends}{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())

    def word_ids(self, word: str) -> list[int]:
        """Ids of a run of characters that no piece crosses the ends of."""
        longest = [-1] * len(word)
        for end, (length, i) in self.automaton.iter(word):
            longest[end - length] = i
        if -1 not in longest:
            return self._known_run(longest, 0, len(word))
        ids, start = [], 0
        for at, own in enumerate(longest):
            if own < 0:
                ids += self._known_run(longest, start, at)
                ids += [self.bytes[b] for b in word[at].encode()]
                start = at + 1
        return ids + self._known_run(longest, start, len(word))

    def _known_run(self, longest: list[int], start: int, stop: int) -> list[int]:
        """Backtracks over the pieces that begin at each position, longest first."""
        failed = bytearray(stop - start + 1)
        fitting, lengths, shorter, size = self.fitting, self.lengths, self.shorter, self.size
        taken: list[int] = []
        at, last = start, -1
        piece = longest[start] if start < stop else -1
        while at < stop:
            while piece >= 0:
                end = at + lengths[piece]
                if not failed[end - start]:
                    fits = fitting.get(last * size + piece)
                    if fits is None:
                        fits = self._remember(last, piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                taken.append(piece)
                at, last = end, piece
                piece = longest[at] if at < stop else -1
            else:
                failed[at - start] = 1
                undone = taken.pop()
                at -= lengths[undone]
                last = taken[-1] if taken else -1
                piece = shorter[undone]
        return taken

    def _remember(self, last: int, piece: int) -> bool:
        if len(self.fitting) >= CACHED_PAIRS:
            self.fitting.clear()
        fits = (self._fit(self.texts[last], self.texts[piece]) if last >= 0
                else self._halves(self.texts[piece]) is not None)
        self.fitting[last * self.size + piece] = fits
        return fits

    def _halves(self, piece: str) -> tuple[str, str, int] | None:
        """The two parts that merging joins last to make the piece, and the join's rank; none if merging never makes it."""
        if piece not in self.halves:
            parts = self.merge(piece, 2)
            made = len(piece) == 1 or len(parts) == 2 and self.merge(piece) == [piece]
            self.halves[piece] = (parts[0], parts[-1], self.rank[piece] if len(piece) > 1 else -1) if made else None
        return self.halves[piece]

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives the two pieces again.

        Undoes the joins next to the border from the last to the first.  If the
        parts that then meet there would have been joined earlier than the join
        undone last, or in the same turn but further left, the border is wrong.
        """
        if left[-1] == SPACE:
            return self.merge(left + right) == [left, right]
        a, b = self._halves(left), self._halves(right)
        if a is None or b is None:
            return False
        rank, limit = self.rank, len(self.rank)
        while True:
            if rank.get(left + right, limit) < limit:
                return False
            if a[2] > b[2]:
                limit, left = a[2], a[1]
                a = self._halves(left)
            elif b[2] >= 0:
                limit, right = b[2] + 1, b[0]
                b = self._halves(right)
            else:
                return True

    def merge(self, text: str, least: int = 1) -> list[str]:
        """The pieces of a short text by joining the best-scored neighbours, the leftmost first, again and again.

        Stops early when no more than ``least`` parts are left.
        """
        parts = list(text)
        scores = self.scores
        while len(parts) > least:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts
