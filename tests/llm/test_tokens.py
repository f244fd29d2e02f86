"""The backtracking encoder against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest

from postlens.llm import tokens


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokens.PieceEncoder(file.read())


def test_same_ids_as_the_library_on_random_text(encoder):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz ABC  ▁\t\n\r.,:;-_()0123456789éüß日本語кириллица🙂\0aaaaeeeeiiinnntttt"
    for _ in range(5000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 50)))
        assert encoder.encode(text).tolist() == encoder.library.encode(text), text


def test_same_ids_as_the_library_on_joined_pieces(encoder):
    assert encoder.encode("20 km². Das").tolist() == encoder.library.encode("20 km². Das")
    rng = random.Random(4)
    pieces = list(encoder.pieces)
    for _ in range(60_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(2, 4))).replace(tokens.SPACE, " ")
        assert encoder.encode(text).tolist() == encoder.library.encode(text), text
    for a in sorted({piece[-1] for piece in pieces if not piece[-1].isalpha()}):
        for mark in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~":
            text = f"x{a}{mark}{mark}y{mark}{a}"
            assert encoder.encode(text).tolist() == encoder.library.encode(text), text


def test_same_ids_and_text_as_the_library_on_documents(spark, data_dir, encoder):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = tokens.encode_texts(docs, decoded_column="decoded").select("text", "ids", "decoded").collect()
    assert len(rows) == docs.count()
    for text, ids, decoded in rows:
        assert ids == encoder.library.encode(text or "")
        assert decoded == encoder.library.decode(ids) == (text or "")


def test_odd_rows(spark, encoder):
    long = "a" * 300_000
    docs = spark.createDataFrame([(None, 5), ("", 6), (long, None), ("x", 7), ("x", 7)], "text string, ids int")
    found = tokens.encode_texts(docs)
    assert [r.ids for r in found.collect()] == [[], [], encoder.library.encode(long), *2 * [encoder.library.encode("x")]]
    assert [r.text for r in tokens.decode_ids(found).collect()] == ["", "", long, "x", "x"]
    assert tokens.encode_texts(docs.limit(0)).count() == 0
