"""Segment rankings, actions, approximate tiles and cluster reports, checked in pandas against the scored customers."""

from __future__ import annotations

import pytest

from rfmforge.plans import clusters, customers, segments
from rfmforge.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, small):
    return customers.score_customers_quantile(spark, small).toPandas()


def test_segments_in_revenue_order(spark, small, scored):
    revenue = scored.groupby("segment")["monetary"].sum()
    order = sorted(revenue.index, key=lambda s: (-revenue[s], s))
    ranked = [r for r in segments.rank_segments_by_revenue(spark, small).collect() if r["profile"] == "quantile"]
    assert [(r["position"], r["segment"], r["total_revenue"]) for r in ranked] == [(i + 1, s, revenue[s]) for i, s in enumerate(order)]
    bars = segments.revenue_contribution(spark, small).collect()
    assert [r["segment"] for r in bars] == order
    for row in bars:
        assert row["revenue_share_pct"] == pytest.approx(float(revenue[row["segment"]] / revenue.sum() * 100), abs=0.00501)
        assert float(row["label"].removesuffix("%")) == pytest.approx(row["revenue_share_pct"], abs=0.0501)


@pytest.mark.parametrize("n", [2, 50])
def test_share_of_top_segments(spark, small, scored, n):
    revenue = scored.groupby("segment")["monetary"].sum()
    top = sorted(revenue.index, key=lambda s: (-revenue[s], s))[:n]
    (row,) = segments.top_segments_share(spark, small, n).collect()
    assert (row["segments"], row["revenue"]) == (" + ".join(top), revenue[top].sum())
    assert row["customers"] == scored["segment"].isin(top).sum()
    assert row["customer_share_pct"] == pytest.approx(row["customers"] / len(scored) * 100, abs=0.00501)


def test_every_customer_has_its_segments_action(spark, small, scored):
    actions = {r["segment"]: r["action"] for r in read_table(spark, small, "segment_playbook").collect()}
    rows = [r for r in segments.attach_segment_actions(spark, small).collect() if r["profile"] == "quantile"]
    assert sorted(r["customer_id"] for r in rows) == sorted(scored["customer_id"])
    assert all(r["action"] == actions.get(r["segment"]) for r in rows)


def test_cluster_reports_cover_all_customers(spark, small, scored):
    cross = clusters.cluster_segment_crosstab(spark, small).toPandas()
    by_segment = cross.groupby("segment")[["customers", "revenue"]].sum()
    assert by_segment["customers"].to_dict() == scored["segment"].value_counts().to_dict()
    assert by_segment["revenue"].to_dict() == scored.groupby("segment")["monetary"].sum().to_dict()
    profiles = clusters.cluster_profiles(spark, small).toPandas().set_index("cluster")
    assert profiles["customers"].to_dict() == cross.groupby("cluster")["customers"].sum().to_dict()
    assert (profiles["avg_recency"] * profiles["customers"]).sum() == pytest.approx(float(scored["recency"].sum()))
