"""Bounds of the mean silhouette against all pairs of points."""

from __future__ import annotations

import numpy as np
import pytest

from rfmforge.models import separation
from rfmforge.plans import clusters

AXES = ["x", "y", "z"]


def plain_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    scores = np.zeros(len(points))
    for i, own in enumerate(labels):
        if (labels == own).sum() > 1:
            a = apart[i, labels == own].sum() / ((labels == own).sum() - 1)
            b = min(apart[i, labels == other].mean() for other in set(labels) - {own})
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def enclosed(rows, points, labels, error) -> None:
    scores = plain_silhouettes(points, labels)
    assert {r[0] for r in rows} == {*labels, None}
    for label, n, low, high in rows:
        own = scores if label is None else scores[labels == label]
        assert n == len(own) and low - 1e-9 <= own.mean() <= high + 1e-9 and high - low <= error


@pytest.mark.parametrize("error", [0.02, 0.002])
def test_encloses_the_exact_value(spark, monkeypatch, error):
    """Overlapping groups, a lone point, repeated points and far outliers, over several blocks."""
    monkeypatch.setattr(separation, "POINTS_PER_BLOCK", 150)
    monkeypatch.setattr(separation, "CELLS_PER_BLOCK", 40)
    rng = np.random.default_rng(3)
    points = np.r_[rng.normal(0, 1, (200, 3)), rng.normal(0.8, 0.5, (150, 3)), np.full((60, 3), 0.1), rng.normal(0, 40, (5, 3)), [[9.0, 9, 9]]]
    labels = np.array(["a"] * 200 + ["b"] * 150 + ["c"] * 60 + ["b"] * 5 + ["lone"])
    table = spark.createDataFrame([(i, str(k), *map(float, p)) for i, (k, p) in enumerate(zip(labels, points, strict=True))], "customer_id int, k string, x double, y double, z double")
    enclosed(separation.separation(table, AXES, "k", error), points, labels, error)


def test_blocks_meet_in_tasks_of_their_own(spark, monkeypatch):
    """Points and cells of one block meet also when Spark does not merge the shuffled partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        test_encloses_the_exact_value(spark, monkeypatch, 0.02)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equal_points_score_zero(spark):
    table = spark.createDataFrame([(i, k, 0.1, 0.2, 0.3) for i, k in enumerate("aaabbb")], "customer_id int, k string, x double, y double, z double")
    assert {r[2:] for r in separation.separation(table, AXES, "k")} == {(0.0, 0.0)}
    with pytest.raises(ValueError, match="at least two labels"):
        separation.separation(table.where("k = 'a'"), AXES, "k")


def test_segments_enclose_the_exact_job(spark, small):
    rows = {r["segment"]: r for r in clusters.segment_separation(spark, small).collect()}
    exact = clusters.silhouette_euclidean(spark, small).first()
    assert rows[None]["low"] - 1e-9 <= exact["silhouette"] <= rows[None]["high"] + 1e-9
    assert rows[None]["customers"] == exact["customers"] == sum(r["customers"] for k, r in rows.items() if k)
