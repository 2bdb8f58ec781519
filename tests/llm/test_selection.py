"""Quality rules, licences, mixing, model scores, neighbours and archives on small built rows."""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from text_rows import SCHEMA, documents, frame, sentence

from pyspark.sql import functions as F
from rfmforge.llm import katz, licenses, mixing, neighbours, quality, warc
from rfmforge.llm.words import byte_hashes
from rfmforge.session import shared_work_dir


def test_quality_keeps_prose_and_rejects_the_rest(spark):
    good = [(i, sentence(i, 120), "en", "web", 0, "x", 1) for i in range(60)]
    bad = ["$$$ ".join(sentence(1, 120).split()), sentence(2, 120).upper(), " | ".join(sentence(3, 400).split()), "too short", None, "", "same line again here it is \n" * 30]
    docs = frame(spark, good + [(100 + i, t, "en", "web", 0, "x", 1) for i, t in enumerate(bad)])
    got = quality.judge_quality(docs, quality.language_references(docs)).collect()
    assert {r["doc_id"] for r in got if r["kept"]} == set(range(60))
    line = next(r for r in got if r["doc_id"] == 106)
    assert (line["n_words"], line["n_dup_lines"], line["n_repeat_words"], line["n_symbols"]) == (180, 29, 180, 0)
    assert quality.judge_quality(docs.limit(0), []).count() == 0
    assert quality.language_references(docs.limit(0)) == []


def test_quality_keeps_prose_of_rare_languages(spark):
    """Invented words in other scripts: one language with a reference, one with too little text for it."""
    cyrillic, greek = (str.maketrans("abcdefghinotu", letters) for letters in ("абцдефгхиноту", "αβψδεφγηινοτθ"))
    rows = [(0, " ".join([sentence(77, 9000)] * 100), "en")]
    rows += [(100 + i, sentence(i, 120).translate(cyrillic), "ru") for i in range(50)]
    rows += [(200 + i, sentence(i, 120).translate(greek), "el") for i in range(3)]
    rows += [(300, " | ".join(sentence(3, 400).translate(cyrillic).split()), "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality.language_references(docs)
    assert [r.lang for r in references] == ["en", "ru"]
    got = {r["doc_id"] for r in quality.judge_quality(docs, references).where("kept").collect()}
    assert got == {*range(100, 150), *range(200, 203)}


def test_jensen_shannon_distance():
    assert quality.jensen_shannon(np.array([[1.0, 0], [0.5, 0.5]]), np.array([0, 1.0]))[0] == 1
    assert quality.jensen_shannon(np.array([[0.3, 0.7]]), np.array([0.3, 0.7]))[0] == pytest.approx(0)


def test_licences_named_and_quoted(spark):
    texts = ["Released under the MIT License. mit license", "x y " + licenses.TEMPLATES[5].passage, "Licensed under CC BY-NC 4.0.", "the mit of license", None, "GNU General Public License, MIT LICENSE"]
    docs = frame(spark, [(i, t, "en", "web", 0, "x", 1) for i, t in enumerate(texts)])
    index = licenses.LicenceIndex(*licenses.document_frequencies(docs))
    got = {r["doc_id"]: r for r in licenses.scan_licences(docs, index).collect()}
    assert [got[i]["labels"] for i in range(6)] == ["mit", "bsd", "cc-by-nc", "", "", "gpl,mit"]
    assert [(got[i]["n_base"], got[i]["first_word"], got[i]["last_word"]) for i in (0, 2, 5)] == [(2, 3, 5), (0, None, None), (2, 1, 4)]


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "x" * 99, "en", "large" if i % 10 else None, 0, "x", 1) for i in range(20_000)]
    docs = frame(spark, rows)
    mixed = mixing.mix_sources(docs, {"large": 1.0, "": 1.0})
    assert mixed.columns == [*docs.columns, "copy"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["large"] == pytest.approx(10_000, rel=0.05) and counts[None] == pytest.approx(10_000, rel=0.05)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rate", [0.2, 3.0, 900.0])
def test_poisson_steps(rate):
    steps = mixing.poisson_steps(rate)
    assert steps[-1] == pytest.approx(1)
    assert (1 - steps).sum() == pytest.approx(rate, rel=1e-6)  # the mean is the sum of the tails


def test_answers_travel_in_order_of_texts():
    rng = np.random.default_rng(3)
    texts, counts = rng.integers(0, 900, 5000), rng.integers(-2, 9, 5000)
    scores = np.where(counts > 0, 0.0, rng.random(5000))
    columns, order = katz.packed_answers(texts, counts, scores), np.argsort(texts, kind="stable")
    for got, want in zip(katz.unpacked_answers(*columns), (texts, counts, scores), strict=True):
        assert (got == want[order]).all()
    assert len(columns[0]) < len(katz.packed(texts)) / 2


@pytest.mark.parametrize("most", [1 << 18, 20])
def test_scores_match_a_plain_katz_model(spark, most):
    docs = frame(spark)
    model, counts = katz.fit_katz(docs.where(katz.in_training()), most)
    got = {r["doc_id"]: r for r in katz.score_texts(docs, model, counts).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in documents()}
    training = [own for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    words = Counter(w for own in training for w in own)
    total, distinct = sum(words.values()), len(words)
    assert (len(model.words) < distinct) == (most < distinct)

    def kept(n, slope):
        return n * (1 + 1 / n) ** (slope + 1)

    chance = {w: kept(n, model.word_slope) / total for w, n in words.items()}
    chance[None] = 1 - sum(chance.values())
    following: dict = {}
    for (before, w), n in Counter(pair for own in training for pair in pairwise(own)).items():
        following.setdefault(before, {})[w] = n

    def after(before, w):
        w = w if w in chance else None
        seen = following.get(before)
        if not seen:
            return chance[w]
        if w in seen:
            return kept(seen[w], model.pair_slope) / sum(seen.values())
        left = 1 - sum(kept(n, model.pair_slope) for n in seen.values()) / sum(seen.values())
        return left * chance[w] / (1 - sum(chance[x] for x in seen))

    for before in list(following)[:20]:
        assert sum(after(before, w) for w in chance) == pytest.approx(1)
    for i, own in tokens.items():
        score = math.log10(chance.get(own[0], chance[None])) + sum(math.log10(after(*pair)) for pair in pairwise(own))
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(w in words for w in own))
        assert (got[i]["score"], got[i]["base_score"]) == (pytest.approx(score), pytest.approx(base))


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[300:420] = points[7]  # one vector many times over
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] * 8), (1200, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, leaf_rows=60)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = points.astype(float)
    units = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 600, 50):
        scores = np.round(units @ units[i], 12)
        scores[i] = -2
        hits += len(set(got[i]) & set(np.lexsort((np.arange(600), -scores))[:5].tolist()))
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.9 * 60
    assert got[350] == [7, 300, 301, 302, 303]


def test_archives_round_trip(spark):
    warc.register_warc(spark)
    folder = shared_work_dir(spark, f"warc-{uuid.uuid4().hex}")
    pages = [b"<p>WARC/1.1\r\n\r\n</p>", b"", "é".encode() * 5000]
    rows = [("response", f"urn:page:{i}", "http://a/b c\r\nx", "sha256:" + hashlib.sha256(p).hexdigest(), None, None, bytearray(p)) for i, p in enumerate(pages)]
    rows.append(("revisit", "urn:page:9", "http://a", rows[2][3], "urn:page:2", 10_000, None))
    spark.createDataFrame(rows, warc.SCHEMA).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    got = {r["record_id"]: r for r in read.where("record_type = 'response'").collect()}
    assert [bytes(got[f"urn:page:{i}"]["payload"]) for i in range(3)] == pages
    again = spark.read.format("warc").schema("record_id string, record_type string, refers_to string, payload_length long").load(folder).where("record_type = 'revisit'").collect()
    assert [tuple(r) for r in again] == [("urn:page:9", "revisit", "urn:page:2", 10_000)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model, words = katz.fit_katz(none)
    assert katz.score_texts(none, model, words).count() == 0
    assert katz.score_texts(frame(spark), model, words).count() == len(documents())
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0


def test_words_are_hashed_at_once_and_apart():
    words = [*map(str, range(20_000)), *("a" * n for n in range(1, 200)), *("b" * n + "a" + "b" * (99 - n) for n in range(100))]
    hashes = byte_hashes(pa.array(words))
    assert len(np.unique(hashes)) == len(words)
    assert (byte_hashes(pa.array(words).slice(7, 50)) == hashes[7:57]).all()
    assert len(byte_hashes(pa.array([], pa.string()))) == 0
