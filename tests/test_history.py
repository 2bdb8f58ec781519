"""Past segments, returns, outcomes and cohorts against SQL; saved boundaries, own settings and baskets against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
from rfmforge.config import NTILE
from rfmforge.operators import baskets
from rfmforge.plans import baskets as basket_jobs
from rfmforge.plans import customers, history, history_sql, lines, segments, settings

CASES = {
    "monthly_segment_history": (history.monthly_segment_history, history_sql.MONTHLY_SEGMENT_HISTORY_SQL),
    "segment_retention_curve": (history.segment_retention_curve, history_sql.SEGMENT_RETENTION_CURVE_SQL),
    "segment_outcomes": (history.segment_outcomes, history_sql.SEGMENT_OUTCOMES_SQL),
    "cohort_value_report": (history.cohort_value_report, history_sql.COHORT_VALUE_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    query, sql = CASES[name]
    df = query(spark, tables)
    names, want = compare.duckdb_rows(sql, tables)
    assert df.columns == names
    got = [tuple(r) for r in df.collect()]
    assert want and compare.same(got, want), compare.diff(got, want)


def test_a_recomputed_date_leaves_others_alone(spark, small, tmp_path):
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    folder, cut = str(tmp_path / "history"), str(tmp_path / "cut")
    history.write_history(spark, small, folder, [january, february])
    before = history.read_history(spark, folder)
    before = {day: sorted(map(str, before.where(F.col("as_of") == day).collect())) for day in (january, february)}
    for name in ("invoice_lines", "playbook_revisions"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        (table.where("customer_id like '%1.0'") if name == "invoice_lines" else table).write.parquet(f"{cut}/{name}.parquet")
    history.write_history(spark, cut, folder, [february])
    after = history.read_history(spark, folder)
    assert sorted(map(str, after.where(F.col("as_of") == january).collect())) == before[january]
    assert 0 < after.where(F.col("as_of") == february).count() < len(before[february])


def test_saved_edges_are_interpolated_and_final(spark, odd, tmp_path):
    until = dt.date(2023, 1, 1)
    path = settings.save_score_edges(spark, odd, until, str(tmp_path))
    edges = settings.read_score_edges(spark, path)
    seen = lines.clean_lines_quantile(spark, odd).where(F.col("invoice_ts") < F.lit("2023-01-01").cast("timestamp_ntz")).toPandas()
    people = seen.groupby("customer_id").agg(last=("invoice_ts", "max"), frequency=("invoice_no", "nunique"), monetary=("line_total", "sum"))
    people = people[people["monetary"].astype(float).round(2) > 0]
    people["recency"] = (seen["invoice_ts"].max() + dt.timedelta(days=1) - people["last"]).dt.days
    for metric in ("recency", "frequency", "monetary"):
        want = np.quantile(people[metric].astype(float), [0.2, 0.4, 0.6, 0.8])
        assert np.allclose([float(e) for e in edges[metric]], want, atol=0.01)
    everyone = settings.score_with_saved_edges(spark, odd, until)
    assert everyone.count() == customers.score_customers_quantile(spark, odd).count()
    rows = spark.createDataFrame([("1", 10**6, 0, 0), ("2", 0, 10**6, 10**9)], "customer_id string, recency long, frequency long, monetary int")
    assert [tuple(r)[4:7] for r in settings.score_by_saved_edges(rows, edges).orderBy("customer_id").collect()] == [(1, 1, 1), (5, 5, 5)]


def test_own_settings_include_the_usual_ones(spark, small):
    *rules, (otherwise, _) = NTILE.rules
    got = settings.custom_segment_report(spark, small, bins=5, prefixes=("C",), rules=tuple(rules), otherwise=otherwise)
    want = segments.segment_summary_ntile(spark, small).select(got.columns)
    assert compare.same([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert {r["segment"] for r in settings.custom_segment_report(spark, small).collect()} <= {"Core", "Slipping away", "Newcomers", "Others"}


def plain_recommendations(sales: list[tuple[str | None, str, str]], people: set[str]) -> set[tuple]:
    """From (basket, customer, product) rows, pair by pair."""
    held: dict[str, set] = {}
    for basket, _, product in sales:
        if basket is not None:
            held.setdefault(basket, set()).add(product)
    together = Counter(pair for products in held.values() for a, b in combinations(products, 2) for pair in ((a, b), (b, a)))
    found = set()
    for customer in people:
        owned = {p for _, c, p in sales if c == customer}
        scores = Counter()
        for (a, b), n in together.items():
            if a in owned and b not in owned:
                scores[b] += n
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:5]
        found |= {(customer, rank, product, score) for rank, (product, score) in enumerate(best, 1)}
    return found


def test_recommendations_match_pair_by_pair(spark, monkeypatch):
    """One basket holds almost every product, and several blocks and shards meet."""
    monkeypatch.setattr(baskets, "PRODUCTS", 15)
    monkeypatch.setattr(baskets, "CUSTOMERS", 7)
    rng = random.Random(1)
    sales = [(f"b{i % 60}", f"c{i % 20}", f"{int(rng.random() ** 2 * 70):02d}") for i in range(400)]
    sales += [("large", "c1", f"{p:02d}") for p in range(60)] + [(None, "c2", "03"), ("lone", "c99", "99")] + sales[:30]
    table = spark.createDataFrame(sales, "basket string, customer_id string, stock_code string")
    pairs = baskets.bought_together(table.where("basket is not null").select("basket", "stock_code"), chunk=8)
    got = baskets.recommend(table.select("customer_id", "stock_code"), pairs)
    assert {tuple(r) for r in got.collect()} == plain_recommendations(sales, {c for _, c, _ in sales})


def test_cross_sell_over_the_tables(spark, small):
    got = {tuple(r) for r in basket_jobs.cross_sell_recommendations(spark, small).collect()}
    loyal = {r["customer_id"] for r in customers.score_customers_quantile(spark, small).where("segment = 'Loyal Customers'").collect()}
    kept = spark.read.parquet(f"{small}/invoice_lines.parquet").where("customer_id <> '' and not coalesce(startswith(invoice_no, 'C'), false) and quantity > 0 and round(unit_price, 4) > 0 and not isnan(unit_price)")
    sales = [(r[0], str(int(float(r[1]))), r[2]) for r in kept.select("invoice_no", "customer_id", "stock_code").collect() if r[2][0].isdigit()]
    assert got and got == plain_recommendations(sales, loyal)
