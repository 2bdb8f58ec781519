"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from text_rows import documents, frame

from rfmforge.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def slow_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 10 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return rows


def made_up_words() -> dict[str, int]:
    """Invented words, each with misspellings of its own and of those, at every place."""
    rng, counts = random.Random(5), {}
    for i in range(60):
        word = "".join(rng.choice(["en", "er", "tion", "ü", "x", "st", "a"]) for _ in range(5)).ljust(8, "e")
        for n in (4000, 300, 20, 2):
            counts.setdefault(word, n + i % 3)
            at, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:at] + ("", "e", "ÿ")[kind] + word[at + (kind != 1) :]
            word = word.ljust(7, "n")
    return counts | {"e" * 9: 5, "e" * 10: 50, "e" * 5000: 7, "e" * 4999: 70}


def test_variants_match_all_pairs(spark):
    counts = made_up_words()
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in got.collect()} == slow_variants(counts)
    assert any(r[4] not in (w, r[2]) for w, r in slow_variants(counts).items())


def test_no_table_of_words_is_broadcast(spark):
    words = spark.createDataFrame([(w, n) for w, n in made_up_words().items() if len(w) < 99], "word string, n long")
    numbered = words.withColumn("word_id", F.monotonically_increasing_id())
    for joined in (spelling.near_words(numbered), spelling.group_variants(words)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_one_edit_apart_share_a_key():
    rng = random.Random(8)
    words = ["".join(rng.choice("enrtx") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    frequent = np.sort(np.array([ord("e"), ord("n"), ord("e") << 21 | ord("n"), ord("n") << 21 | ord("n")], np.uint64))
    keys = [set() for _ in words]
    for row, _, _, key in zip(*(a.tolist() for a in spelling.surviving_grams(pa.array(words), frequent)), strict=True):
        keys[row].add(key)
    for i, a in enumerate(words):
        for j in range(i):
            assert not one_edit(a, words[j]) or keys[i] & keys[j], (a, words[j])


def test_words_are_counted_in_whole_texts(spark):
    rows = [(1, "Erzählung, ERZÄHLUNG erzÄhlung straßen7straßen"), (2, None), (3, ""), (4, "straßen " * 3), (4, "straßen")]
    got = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {("erzÄhlung", 2), ("straßen", 6)}
    empty = spelling.group_variants(spelling.word_counts(frame(spark, [])))
    assert empty.count() == 0
    assert spelling.word_counts(frame(spark, documents())).columns == ["word", "n"]
