"""Boundaries, positions, features, clusters, load profiles and single profiles, checked in pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from rfmforge.operators import cleaning
from rfmforge.plans import clusters, customers, lines, segments

Z = clusters.Z


@pytest.fixture(scope="module")
def scored(spark, odd):
    return customers.score_customers_quantile(spark, odd).toPandas()


def test_edges_are_interpolated(spark, odd, scored):
    got = {(r["metric"], r["j"]): r for r in customers.quantile_bin_edges(spark, odd).collect()}
    assert len(got) == 12
    for metric in ("recency", "monetary"):
        want = np.quantile(scored[metric].astype(float), np.arange(6) / 5)
        assert [got[metric, j]["edge"] for j in range(6)] == pytest.approx(list(want))
        assert not any(got[metric, j]["duplicate"] for j in range(6))


def test_positions_follow_the_number_as_text(spark, odd, scored):
    got = {r["position"]: r["customer_id"] for r in customers.order_customers_by_id(spark, odd).collect()}
    assert got == dict(enumerate(sorted(scored["customer_id"]), 1))


def test_log_features(spark, odd, scored):
    raw = scored.set_index("customer_id")
    rows = clusters.log_rfm_features(spark, odd).collect()
    assert len(rows) == len(raw)
    for r in rows:
        assert r[1:] == pytest.approx([math.log1p(float(raw.at[r["customer_id"], m])) for m in ("recency", "frequency", "monetary")])


def test_inertia_adds_up_and_shows_empty_clusters(spark, odd):
    centres = [[0.0, 0.0, 0.0], [1.0, -1.0, -1.0], [99.0, 99.0, 99.0]]
    points = np.array([r[1:] for r in clusters.standardize_rfm_features(spark, odd).collect()])
    squares = ((points[:, None] - np.array(centres)) ** 2).sum(2)
    got = {r["cluster"]: (r["members"], r["inertia"]) for r in clusters.cluster_inertia(spark, odd, centres).collect()}
    for k in range(3):
        own = squares.argmin(1) == k
        assert got[k] == (own.sum(), pytest.approx(squares[own, k].sum()))
    assert got[2] == (0, 0) and got[None] == (len(points), pytest.approx(squares.min(1).sum()))


def test_cluster_map_places_every_customer(spark, small):
    got = clusters.cluster_map(spark, small).toPandas().set_index("customer_id")
    places = clusters.pca_projection(spark, small).toPandas().set_index("customer_id")
    assert sorted(got.index) == sorted(places.index) and set(got["cluster"]) == {0, 1, 2, 3}
    np.testing.assert_allclose(got[["pca1", "pca2"]], places.loc[got.index, ["pca1", "pca2"]], atol=1e-9)


def test_segments_of_both_profiles(spark, odd, scored):
    tiles = customers.score_customers_ntile(spark, odd).toPandas()
    tiles["customer_id"] = tiles["customer_id"].astype(float).astype(int).astype(str)
    both = scored.merge(tiles, on="customer_id", how="outer", suffixes=("_q", "_n"))
    want = both.fillna({"monetary": 0}).fillna("none").groupby(["segment_q", "segment_n"])["monetary"].agg(["size", "sum"])
    got = segments.profile_segment_comparison(spark, odd).collect()
    assert {(r[0] or "none", r[1] or "none"): (r[2], r[3]) for r in got} == {k: tuple(v) for k, v in zip(want.index, want.to_numpy(), strict=True)}


def test_one_profile_at_a_time(spark, small, tmp_path):
    jobs = (customers.invoice_frequency, segments.rank_segments_by_revenue, segments.attach_segment_actions, lines.quarantine_rejected_lines)
    for job in jobs:
        both = sorted(map(str, job(spark, small).where("profile = 'ntile'").collect()))
        assert both and sorted(map(str, job(spark, small, profiles=("ntile",)).collect())) == both


def test_only_kept_lines_need_a_number(spark):
    """A customer number that is no number, made up, on a cancelled and on a kept line."""
    schema = "invoice_no string, customer_id string, invoice_ts timestamp_ntz, quantity decimal(12,3), unit_price decimal(19,4), line_total decimal(32,7)"
    kept, cancelled = spark.sql("select '1' a, 'x1' b, null c, 1 d, 1 e, 1 f"), spark.sql("select 'C1' a, 'x1' b, null c, 1 d, 1 e, 1 f")
    typed = [df.toDF(*[f.split()[0] for f in schema.split(", ")]).to(spark.createDataFrame([], schema).schema) for df in (kept, cancelled)]
    assert cleaning.clean_lines(typed[1], "quantile").collect() == []
    with pytest.raises(Exception, match="not a number: 'x1'"):
        cleaning.clean_lines(typed[0], "quantile").collect()
