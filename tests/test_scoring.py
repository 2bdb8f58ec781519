"""Exact ranks, tiles and quantile bins checked against brute-force versions.

Small ``rows_per_bucket`` values force many range buckets, so the tests run
the same code path a large table takes.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rfmforge.config import NTILE_SEGMENT_RULES, QUANTILE_SEGMENT_RULES
from rfmforge.functions.columns import segment_label, tile_from_rank
from rfmforge.operators import metrics, scoring
from rfmforge.operators.ranking import GlobalRanks, OrderKey
from rfmforge.plans.lines import clean_lines_quantile


def _skewed_customers(spark, n=900, seed=3):
    rng = np.random.default_rng(seed)
    freq = rng.integers(1, 40, n)
    freq[: n // 3] = 2  # a third of all customers share one value
    money = np.round(rng.gamma(2.0, 150.0, n), 2)
    recency = rng.integers(0, 400, n).astype(float)
    recency[::17] = np.nan  # some customers without a purchase time
    rows = [
        (f"{10000 + i}", None if np.isnan(recency[i]) else int(recency[i]), int(freq[i]), float(money[i]))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "customer_id string, recency_days int, frequency_orders int, monetary_value double")


@pytest.mark.parametrize("rows_per_bucket", [1, 37, 10_000])
def test_global_ranks_equal_row_number(spark, rows_per_bucket):
    df = _skewed_customers(spark).repartition(5)
    orderings = {
        "r": [OrderKey("recency_days", descending=True, nulls_last=True)],
        "f": [OrderKey("frequency_orders")],
    }
    ranks = GlobalRanks(df, orderings, rows_per_bucket=rows_per_bucket)
    ours = ranks.with_rank(ranks.with_rank(df, "r", "r_rank"), "f", "f_rank")
    brute = ours.withColumn(
        "r_want", F.row_number().over(Window.orderBy(F.desc_nulls_last("recency_days"), "customer_id"))
    ).withColumn("f_want", F.row_number().over(Window.orderBy("frequency_orders", "customer_id")))
    bad = brute.filter((F.col("r_rank") != F.col("r_want")) | (F.col("f_rank") != F.col("f_want"))).count()
    assert bad == 0


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 13, 100, 101])
def test_tiles_match_sql_ntile(spark, n):
    df = spark.range(1, n + 1).withColumn("rank", F.col("id"))
    got = df.select("id", tile_from_rank(F.col("rank"), n).alias("tile"), F.ntile(5).over(Window.orderBy("id")).alias("want"))
    assert got.filter(F.col("tile") != F.col("want")).count() == 0


def test_ntile_scores_match_window_ntile_under_skew(spark):
    df = _skewed_customers(spark)
    scored = scoring.score_ntile_metrics(df, rows_per_bucket=29)
    want = (
        df.withColumn("r_want", F.ntile(5).over(Window.orderBy(F.desc_nulls_last("recency_days"), "customer_id")))
        .withColumn("f_want", F.ntile(5).over(Window.orderBy("frequency_orders", "customer_id")))
        .withColumn("m_want", F.ntile(5).over(Window.orderBy("monetary_value", "customer_id")))
    )
    joined = scored.join(want.select("customer_id", "r_want", "f_want", "m_want"), "customer_id")
    assert joined.count() == df.count()
    bad = joined.filter(
        (F.col("r_score") != F.col("r_want")) | (F.col("f_score") != F.col("f_want")) | (F.col("m_score") != F.col("m_want"))
    ).count()
    assert bad == 0
    sizes = [r["count"] for r in scored.groupBy("f_score").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_scores_do_not_depend_on_partitioning(spark):
    df = _skewed_customers(spark)
    a = scoring.score_ntile_metrics(df.repartition(1), rows_per_bucket=50)
    b = scoring.score_ntile_metrics(df.repartition(11, "monetary_value"), rows_per_bucket=50)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def edges_below(values, value) -> int:
    """How many of the four inner fifth edges, interpolated between sorted values, lie below ``value``."""
    ordered = sorted(values)
    below = 0
    for fifth in range(1, 5):
        low, part = divmod(fifth * (len(ordered) - 1), 5)
        edge = ordered[low] + (ordered[min(low + 1, len(ordered) - 1)] - ordered[low]) * part / 5
        below += value > edge + 1e-9
    return below


def test_quantile_scores_follow_interpolated_edges(spark, data_root):
    clean = clean_lines_quantile(spark, os.path.join(data_root, "sf0.01"))
    result = scoring.score_customers_quantile(clean, rows_per_bucket=40)
    got = result.scored.toPandas().set_index("customer_id").sort_index()
    rfm = got[["recency", "frequency", "monetary"]].astype(float)
    places = {customer: i for i, customer in enumerate(sorted(rfm.index, key=lambda c: (rfm.at[c, "frequency"], c)))}
    for customer, row in got.iterrows():
        assert row["r_score"] == 5 - edges_below(rfm["recency"], rfm.at[customer, "recency"])
        assert row["m_score"] == 1 + edges_below(rfm["monetary"], rfm.at[customer, "monetary"])
        assert row["f_score"] == 1 + edges_below(range(len(rfm)), places[customer])
    assert (got["rfm_sum"] == got["r_score"] + got["f_score"] + got["m_score"]).all()


def test_quantile_scoring_rejects_repeated_edges(spark):
    import datetime as dt

    t = dt.datetime(2011, 1, 1)
    rows = [("1", f"{100 + i}", t, 1, 1.0) for i in range(10)]
    raw = spark.createDataFrame(rows, "invoice_no string, customer_id string, invoice_ts timestamp, quantity bigint, unit_price double")
    from rfmforge.sources.tables import to_transactions

    with pytest.raises(scoring.QuantileEdgeError):
        scoring.score_customers_quantile(to_transactions(raw))


def _rule_label(rules, r, f, m):
    scores = {"r": r, "f": f, "m": m}
    for label, conditions in rules:
        if all((scores[k] >= t) if op == ">=" else (scores[k] <= t) for k, (op, t) in conditions.items()):
            return label
    raise AssertionError("rule lists end with a catch-all")


@pytest.mark.parametrize("rules", [QUANTILE_SEGMENT_RULES, NTILE_SEGMENT_RULES])
def test_segment_labels_for_all_125_triples(spark, rules):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = {
        (row.r, row.f, row.m): row.label
        for row in df.select("r", "f", "m", segment_label(rules, F.col("r"), F.col("f"), F.col("m")).alias("label")).collect()
    }
    assert got == {t: _rule_label(rules, *t) for t in triples}


def test_elapsed_day_recency_counts_whole_days(spark):
    import datetime as dt

    rows = [
        ("1", "a", dt.datetime(2011, 1, 1, 23, 0), 1, 1.0),
        ("2", "b", dt.datetime(2011, 1, 3, 1, 0), 1, 1.0),
    ]
    raw = spark.createDataFrame(rows, "invoice_no string, customer_id string, invoice_ts timestamp, quantity bigint, unit_price double")
    from rfmforge.sources.tables import to_transactions

    rfm = {r.customer_id: r.recency for r in metrics.customer_rfm_quantile(to_transactions(raw)).collect()}
    # anchor = 2011-01-04 01:00; a: 2 days 2 hours -> 2, b: exactly 1 day -> 1
    assert rfm == {"a": 2, "b": 1}


def test_small_kept_tables_have_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        kept = scoring.persisted(spark.range(100).groupBy("id").count())
        assert kept.count() == 100
        assert kept.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        kept.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
