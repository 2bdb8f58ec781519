"""Jobs over whole tables of small made-up rows, against plain versions."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter

import pytest
from text_rows import documents, frame

from rfmforge.llm import licenses, mixing, queries

BLANKS = r"[^\x20\x09-\x0D]+"
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with an odd row of everything, one id twice, and pages with equal and short payloads."""
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = "a line of words here\n\n | # \na line of words here\n | # \nA line of words here\n"
    extra = [lines, lines * 3, "The MIT License, mit license/Apache\tLICENSE general public license", "x" * 70_000 + " <$>", "general general public license"]
    rows = documents() + [(100 + i, t, None, "web", 0, "clash", 1) for i, t in enumerate(extra)]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    long, short = "<p>é</p>" * 20, "<p></p>"
    pages = [(7, long), (3, long), (5, short), (4, short), (9, None), (1, ""), (2, long + " "), (11, long), (12, "y" * 100), (10, "y" * 100), (13, "z" * 99), (14, "z" * 99)]
    spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", h) for i, h in pages], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}, {i: (h or "").encode() for i, h in pages}


def test_archived_pages(spark, tables):
    folder, _, pages = tables
    want = set()
    for i, payload in pages.items():
        first = min(j for j, other in pages.items() if other == payload) if len(payload) >= 100 else i
        want.add((i, len(payload), hashlib.sha256(payload).hexdigest(), "response" if first == i else "revisit", None if first == i else first))
    got = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(pages) and {tuple(r) for r in got} == want


def plain_measures(text: str) -> tuple:
    words = re.findall(BLANKS, text)
    lines = [line for line in text.split("\n") if re.search(BLANKS, line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures(spark, tables):
    folder, texts, _ = tables
    got = {r["doc_id"]: r for r in queries.quality_rules(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        row = got[i]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == plain_measures(text), i
        assert not (row["base_failed"] and row["kept"])


def test_licence_phrases(spark, tables):
    folder, texts, _ = tables
    got = {r["doc_id"]: r for r in queries.license_scan(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if tuple(words[at : at + len(phrase)]) == phrase]
        places, labels = [at for at, _ in found], {label for _, label in found}
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(found), min(places, default=None), max(places, default=None)), i
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_every_licence_is_found_by_its_own_notice(spark, tmp_path):
    own = [{"label": "house", "passage": "For use inside the house only: see the Back Door.", "phrase": "inside the house only"}]
    (tmp_path / "own.json").write_text("\n".join(map(json.dumps, own)))
    templates = licenses.ALL_TEMPLATES + licenses.read_templates(spark, str(tmp_path))
    index = licenses.LicenceIndex({}, 0, templates)
    for t in templates:
        assert t.label in {m.label for m in index.matches(f"some words {t.passage} and more".encode().split())}, t
    assert not index.matches(licenses.licence_words("The licence identifier of this software is unknown; no warranty, no house."))
    (tmp_path / "own.json").write_text(json.dumps(own[0] | {"phrase": "outside"}))
    with pytest.raises(ValueError, match="template house"):
        licenses.read_templates(spark, str(tmp_path))


def test_copies_follow_the_rates(spark, tables):
    """Each document's copies are as many as the Poisson steps below its draw, numbered from 1, and unchanged."""
    folder, texts, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len((r["text"] or "").encode()) + 1
    weights = {source: n**0.7 for source, n in sizes.items()}
    want = {s: sum(sizes.values()) * w / sum(weights.values()) / sizes[s] for s, w in weights.items()}
    assert {r["source"]: r["rate"] for r in mixing.repetition_rates(docs).collect()} == pytest.approx(want)
    copies: dict = {}
    for r in queries.mixed_sources(spark, folder).collect():
        assert (r["text"] or "") == texts[r["doc_id"]]
        copies.setdefault(r["doc_id"], []).append(r["copy"])
    assert copies and all(sorted(own) == list(range(1, len(own) + 1)) for own in copies.values())
