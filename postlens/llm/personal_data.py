"""Personal data in whole texts, found from anchors.

One Aho-Corasick pass finds the characters and words that personal data
cannot do without: at-signs, digits, plus signs, URL schemes and the names of
identifiers.  A small parser per kind starts at its anchor, finds where the
address, number or account begins and ends, and checks it.

Kinds: email, ip, card (13 to 19 digits that pass the Luhn check), phone
(international, 9 to 15 digits), login (a URL that carries a user name) and
identifier (an account number, password or access token after its name).
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.rows import append_columns

KINDS = ("email", "ip", "card", "phone", "login", "identifier")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))
#: Names that announce an identifier, in lower case; they count in title and upper case, too, but only as whole words.
CUES = ("account", "acct", "api_key", "apikey", "bic", "compte", "cuenta", "iban", "konto", "passport", "passwd",
        "password", "secret", "ssn", "swift", "token")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
_USER_URL = re.compile(r"://[^\s/?#@\"'<>]+@[^\s/?#\"'<>]+")
_IDENTIFIER = re.compile(r"(?:[ _-]?(?:no|nr|id|number|key))?(?![A-Za-z0-9])\.?[\"']?\s{0,2}[:=#]?\s{0,2}[\"']?([A-Za-z0-9_-]{6,})")


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "spans",
                       keep: list[str] | None = None) -> DataFrame:
    """Adds all spans as array<struct<kind, start, end>>, by kind as in KINDS, then start.

    Positions are code points, ends exclusive.  Spans of one kind never
    overlap; those of different kinds may.  A null or empty text has none.  An
    existing column of that name is replaced.  ``keep`` names the columns to
    return besides, all by default.
    """
    return append_columns(docs, text_column, [(spans_column, SPANS)], lambda texts: [_span_column(texts)], keep)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<EMAIL>``; a null text stays null.

    Of overlapping spans, the first stands for all.
    """
    masked = append_columns(docs.withColumn("_masked", F.col(text_column)), "_masked", [("_masked", T.StringType())],
                            lambda texts: [pa.array([mask_text(text) for text in texts.to_pylist()], pa.string())])
    text = F.when(F.col(text_column).isNotNull(), F.col("_masked")).alias(text_column)
    return masked.select(*(text if c == text_column else F.col(f"`{c}`") for c in docs.columns))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


@cache
def _anchors():
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, "digit")
    for anchor in ("@", "+", "://"):
        anchors.add_word(anchor, anchor)
    for cue in CUES:
        for form in (cue, cue.title(), cue.upper()):
            anchors.add_word(form, len(form))
    anchors.make_automaton()
    return anchors


def text_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's position in KINDS, start, end) of each span, in that order."""
    found = []
    last_at = -1
    email_end = ip_end = card_end = phone_end = login_end = identifier_end = 0
    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= card_end:
                run = _CARD.match(text, at)
                card_end = run.end() if run else at + 1
                if run and card_end - at >= 13 and _is_card(run[0]):
                    found.append((2, at, card_end))
            if at >= ip_end:
                if run := _IP.match(text, at):
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                           for part in run[0].split(".")):
                        found.append((1, at, run.end()))
                    ip_end = run.end()
                else:
                    ip_end = _DIGITS.match(text, at).end()
        elif anchor == "@":
            low = max(email_end, last_at + 1)
            start = low + len(text[low:at].rstrip(_LOCAL))
            last_at = at
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                found.append((0, start, email_end))
        elif anchor == "+":
            if at >= phone_end and (run := _PHONE.match(text, at)):
                phone_end = run.end()
                if 9 <= sum(map(str.isdigit, run[0])) <= 15:
                    found.append((3, at, phone_end))
        elif anchor == "://":
            colon = at - 2
            if colon >= login_end and (scheme := _SCHEME.search(text, max(login_end, colon - 20), colon)):
                if url := _USER_URL.match(text, colon):
                    login_end = url.end()
                    found.append((4, scheme.start(), login_end))
        elif at >= identifier_end and _begins_word(text, at + 1 - anchor) and (run := _IDENTIFIER.match(text, at + 1)):
            if any(c.isdigit() for c in run[1]):
                identifier_end = run.end(1)
                found.append((5, run.start(1), identifier_end))
    found.sort()
    return found


def _begins_word(text: str, at: int) -> bool:
    """Whether a name of an identifier that begins here is a word of its own, as in ``my_token`` or ``userToken``."""
    return at == 0 or not text[at - 1].isalnum() or text[at].isupper() and text[at - 1].islower()


def _is_card(run: str) -> bool:
    digits = [int(c) for c in run if c.isdigit()]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 if d > 4 else d * 2 for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _span_column(texts: pa.Array) -> pa.Array:
    found = [text_spans(text) for text in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(spans) for spans in found], dtype=np.int64)])
    flat = [span for spans in found for span in spans]
    columns = [pa.array([KINDS[s[0]] for s in flat], pa.string()), pa.array([s[1] for s in flat], pa.int32()),
               pa.array([s[2] for s in flat], pa.int32())]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))


def mask_text(text: str) -> str:
    parts, end = [], 0
    for start, stop, kind in sorted((s[1], s[2], s[0]) for s in text_spans(text)):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind].upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])
