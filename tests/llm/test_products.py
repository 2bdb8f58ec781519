"""Highest inner products and hard negatives against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmforge.llm import hard_negatives, top_products, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, numbers string"


def made_up_vectors(rows: int = 300, size: int = 6) -> list[tuple]:
    """Clustered vectors of several lengths with copies, zeros and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, size))
    vectors = [(centres[i % 5] + rng.normal(size=size) * 0.3) * (1, 1, 3)[i % 3] for i in range(rows)]
    vectors[20:60] = [vectors[20]] * 40
    vectors[7] = np.zeros(size)
    vectors[9] = -vectors[10]
    table = [(i * 5, [float(np.float32(x)) for x in v], i % 3, "clash") for i, v in enumerate(vectors)]
    odd = [None, [1.0] * (size - 1) + [None], [math.nan] * size, [math.inf] * size, [1.0] * (size + 1)]
    return table + [(i + 1, v, 1, None) for i, v in enumerate(odd)] + [(None, [1.0] * size, 1, None), (2, [2.0] * size, None, None), table[3], table[3]]


def numbers(rows: list[tuple], scale: int, labelled: bool) -> dict[int, tuple]:
    usable = [r for r in rows if r[0] is not None and r[1] and len(r[1]) == 6 and all(x is not None and math.isfinite(x) for x in r[1]) and not (labelled and r[2] is None)]
    return {r[0]: ([math.floor(scale * x) for x in r[1]], r[2]) for r in usable}


def ranked(query: list[int], others: dict[int, tuple]) -> list[tuple[int, int]]:
    scores = [(sum(a * b for a, b in zip(query, v[0], strict=True)), i) for i, v in others.items()]
    return sorted(scores, key=lambda s: (-s[0], s[1]))


@pytest.fixture
def small_shards(monkeypatch):
    """Several blocks, shards and buckets, also for few rows."""
    monkeypatch.setattr(whole_vectors, "QUERIES", 20)
    monkeypatch.setattr(whole_vectors, "LEAST_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "BUCKET", 16)


def test_highest_products_match_all_pairs(spark, small_shards):
    rows = made_up_vectors()
    vectors = whole_vectors.whole_vectors(spark.createDataFrame(rows, SCHEMA), 64)
    got = top_products.highest_products(vectors, F.col("vec_id") % 20 == 0, 8).collect()
    every = numbers(rows, 64, labelled=False)
    want = set()
    for query in (i for i in every if i % 20 == 0):
        best = ranked(every[query][0], {i: v for i, v in every.items() if i != query})[:8]
        want |= {(query, rank, i, score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_hard_negatives_match_all_pairs(spark, small_shards):
    rows = made_up_vectors()
    vectors = whole_vectors.whole_vectors(spark.createDataFrame(rows, SCHEMA), 256, "label")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 25 == 0).collect()
    every = numbers(rows, 256, labelled=True)
    want = set()
    for anchor in (i for i in every if i % 25 == 0):
        query, label = every[anchor]
        order = ranked(query, {i: v for i, v in every.items() if i != anchor})
        for score, positive in [s for s in order if every[s[1]][1] == label][:5]:
            hard = [s for s in order if every[s[1]][1] != label and 80 * score <= 100 * s[0] <= 100 * score][:5]
            want |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(hard, 1)}
    assert len(want) > 100
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_very_large_components_and_few_rows(spark):
    big = spark.createDataFrame([(1, [2.0**24, 1.0], 0), (20, [2.0**24, 3.0], 0), (3, [-1.0, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    vectors = whole_vectors.whole_vectors(big, 64)
    got = top_products.highest_products(vectors, F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(20, 1, 1, 2**60 + 64 * 192), (20, 2, 3, -(2**36))]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_products.highest_products(whole_vectors.whole_vectors(none, 64), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(whole_vectors.whole_vectors(none, 256, "label"), F.lit(True)).count() == 0
