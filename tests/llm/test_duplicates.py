"""SimHash groups, repeated passages and connected components against brute force."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from text_rows import SCHEMA, documents, frame, sentence

from rfmforge.llm import components, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_print(text: str) -> int:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(size: int, links) -> list[int]:
    label = list(range(size))
    for _ in range(size):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_match_all_pairs(spark):
    rows = documents()
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark)).collect()}
    prints = [slow_print(t or "") for _, t, *_ in rows]
    assert [got[i]["print"] % 2**64 for i in range(len(rows))] == prints
    links = [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert [got[i]["component_id"] for i in range(len(rows))] == reachable(len(rows), links)
    kept = simhash.drop_near_duplicates(frame(spark))
    assert kept.columns == frame(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in got.values()})


def test_one_row_stays_without_or_with_repeated_ids(spark):
    texts = [sentence(i, 80) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[1]), (8, texts[2]), (8, texts[2]), (8, texts[3])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, texts[0]), (7, texts[1]), (8, texts[2]), (8, texts[3])}
    assert kept.count() == 4


def test_keys_meet_within_four_bits():
    rng, golay = np.random.default_rng(3), simhash.Golay()
    prints = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64)
    keys = [set(zip(*(a.tolist() for a in simhash.golay_keys(p, golay)), strict=True)) for p in (prints, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(prints)))


def test_crowded_keys_lose_no_link(spark):
    """One dense cluster of fingerprints, compared in blocks far smaller than it."""
    prints = sorted({sum(1 << 3 * b for b in range(9) if n >> b & 1) for n in range(512)})
    found = simhash.similar_prints(spark.createDataFrame([(p,) for p in prints], "print long"), group_rows=20)
    links = [(r["a"], r["b"]) for r in found.collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    at = {p: i for i, p in enumerate(prints)}
    assert set(reachable(len(prints), [(at[a], at[b]) for a, b in links])) == {0}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def slow_cut(rows) -> dict[int, tuple[int, int, list[str]]]:
    windows = {i: [tuple(w[a : a + 13]) for a in range(len(w) - 12)] for i, w in ((i, WORD.findall(t or "")) for i, t, *_ in rows)}
    first: dict[tuple, int] = {}
    for i in sorted(windows):
        for window in windows[i]:
            first.setdefault(window, i)
    out = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {a + k for a, window in enumerate(windows[i]) if first[window] < i for k in range(13)}
        out[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return out


def test_repeated_passages_match_all_windows(spark):
    edges = [sentence(99, 60).split(), sentence(3, 61).split()]
    more = [(100 + n, " ".join(edges[n % 2][n % 20 : n % 20 + 13 + n % 9]) + f" tail{n} " + "er " * (n % 5 * 6), "en", "web", 0, "x", n) for n in range(80)]
    rows = documents() + more
    got = substrings.drop_repeats(frame(spark, rows))
    assert got.columns == [*frame(spark).columns, "n_words", "n_removed"]
    want = slow_cut(rows)
    for r in got.collect():
        assert (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) == want[r["doc_id"]], r["doc_id"]


def test_crowded_seeds_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", 2)
    line = " ".join(sentence(5, 14).split())
    rows = [(n, f"{sentence(200 + n, 9)} {line} {sentence(300 + n, 9)}", "en", "web", 0, "x", n) for n in range(40)]
    want = slow_cut(rows)
    for r in substrings.drop_repeats(frame(spark, rows)).collect():
        assert r["n_removed"] == want[r["doc_id"]][1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.drop_repeats(none).count() == 0
