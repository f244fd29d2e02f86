"""Anchored parsers against plain regular expressions, on text made up for the test."""

from __future__ import annotations

import random
import re

from postlens.llm import personal_data


def luhn(digits: str) -> bool:
    values = [int(c) for c in digits][::-1]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def by_regex(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m)]


def test_same_base_spans_as_regular_expressions():
    rng = random.Random(4)
    parts = ["@", "@@", ".", "..", "-", "+", "+1", " ", "  ", "a", "mail", "x.y", "é", "🙂", "255", "256", "0", "001", "9",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "1.2.3.4", "10.0.0.1", "com", "(555)",
             "555-0199", "+44 20 7946 0958", "_%", "bob@site.org", "٣", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert [s for s in personal_data.text_spans(text) if s[0] < 4] == by_regex(text), text


def test_added_spans_and_masking():
    # Made-up credentials.
    text = 'see ftp://ann:pw@host.example/x and token = "04dbebab91ab" or Account no. 9988776655, not tokens alone'
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.text_spans(text) if k > 3] == [
        ("login", "ftp://ann:pw@host.example"), ("identifier", "04dbebab91ab"), ("identifier", "9988776655")]
    assert personal_data.mask_text("🙂 to bob@site.org, from 10.0.0.1") == "🙂 to <EMAIL>, from <IP>"


def test_odd_rows(spark):
    long = "word " * 200_000 + "bob@site.org"
    rows = [(1, None, "x"), (None, "", "y"), (3, long, None), (3, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs, keep=["doc_id"]).collect()
    assert [[tuple(s) for s in row.spans] for row in found] == [[], [], *2 * [[("email", 1_000_000, 1_000_012)]]]
    masked = personal_data.mask_personal_data(docs).collect()
    assert masked[0].text is None and masked[1].text == "" and masked[2].text.endswith("word <EMAIL>")
    assert masked[0].spans == "x"
    assert personal_data.mask_personal_data(docs.limit(0)).columns == docs.columns


def test_names_of_identifiers_count_as_whole_words():
    # Made-up numbers and passwords.
    for text in ("secretary2020 left", "cubic 123456", "tokenizer99 runs", "swiftly 1234567", "Accountant2020x"):
        assert personal_data.mask_text(text) == text
    for text in ("secret abc1234", "my_token=abc1234", "userToken: abc1234", "BIC abc1234", "account no. abc1234",
                 "password_key abc1234"):
        assert personal_data.mask_text(text) == text.replace("abc1234", "<IDENTIFIER>")
