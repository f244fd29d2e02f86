"""Digests and counts that the queries return for whole tables, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
import sentencepiece

from postlens.llm import queries

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    """``text`` with only A-Z lower-cased."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def base_kind_holds(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, folder) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows_by_id(frame, docs) -> dict:
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(docs) and found.keys() == docs.keys()
    return found


def test_personal_data(spark, folder, docs):
    found = rows_by_id(queries.personal_data_spans(spark, folder), docs)
    for doc_id, text in docs.items():
        spans = [(kind, m.start(), m.end()) for kind, pattern in BASE_PATTERNS.items()
                 for m in re.finditer(pattern, text or "") if base_kind_holds(kind, m[0])]
        row, written = found[doc_id], ["%s:%d:%d" % span for span in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        assert row.base_sha256 == sha256(",".join(written))
        assert set(written) <= set(row.spans.split(","))


def test_benchmark_contamination(spark, folder, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows: dict[tuple, set] = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(item.item_id)
    lengths = {len(window) for window in windows}
    found = rows_by_id(queries.benchmark_contamination(spark, folder), docs)
    for doc_id, text in docs.items():
        own, hit, items = words(text), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if named := windows.get(tuple(own[i:i + length])):
                    hit.update(range(i, i + length))
                    items |= named
        named = sorted(str(item) for item in items if item is not None)
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(named))
        assert row.items_sha256 == sha256(",".join(named))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_encoded_texts(spark, folder, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    found = rows_by_id(queries.encoded_texts(spark, folder), docs)
    for doc_id, text in docs.items():
        ids = library.encode(text or "")
        assert tuple(found[doc_id]) == (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))


def test_similar_documents(spark, folder, docs):
    sets = {}
    for doc_id, text in docs.items():
        words = [w for w in re.split(r"[ \t-\r]+", lower(text)) if w]
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in links:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    found = rows_by_id(queries.similar_documents(spark, folder), docs)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(sets[i]), component[i]) for i in sets}


def test_classifiers_keep_their_folds_apart(spark, folder, docs):
    for row in rows_by_id(queries.text_quality(spark, folder), docs).values():
        assert row.held_out == (remainder(row.doc_id, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
    for row in rows_by_id(queries.document_languages(spark, folder), docs).values():
        assert row.held_out == (remainder(row.doc_id, 3) == 1) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in docs[row.doc_id] or ""))


def test_urls_and_page_texts(spark, folder):
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    judged = {r.page_id: r for r in queries.url_verdicts(spark, folder).collect()}
    assert judged.keys() == pages.keys()
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
    for page_id, page in pages.items():
        rest = re.split("[?#]", (page.url or "").partition("://")[2])[0]
        host, slash, path = rest.partition("/")
        host, path = lower(host), slash + path
        fitting = [rule for rule in rules if ("." + host).endswith("." + rule.partition("/")[0])
                   and path.startswith("/" + rule.partition("/")[2])]
        row = judged[page_id]
        assert (row.host, row.path, row.rule) == (host, path, max(fitting, key=len, default=None))
        assert row.verdict == rules[row.rule] if row.rule else row.verdict in ("allow", "block")
    texts = queries.page_texts(spark, folder).collect()
    assert {r.page_id for r in texts} == pages.keys() and all(r.n_chars == len(r.text) for r in texts)
