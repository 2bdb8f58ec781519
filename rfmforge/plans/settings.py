"""Scoring under settings that the caller brings: saved score boundaries, bins, prefixes and rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, QUANTILE, SCORE_BINS
from ..functions.columns import count_exceeding, has_customer, is_cancellation, round_ratio, segment_label, to_cents
from ..operators import cleaning, metrics, scoring
from ..operators.history import midnight
from ..session import shared_work_dir
from ..sinks.versioned import write_run
from ..sources.tables import scan_invoice_lines
from .lines import clean_lines_quantile

METRICS = {"r": "recency", "f": "frequency", "m": "monetary"}
EDGES = "metric string, edge int, value decimal(38,4)"


def save_score_edges(spark: SparkSession, tables_dir: str, until: dt.date, edges_dir: str) -> str:
    """Store the score boundaries of the customers as they were at ``until``; return the new table's path.

    A boundary lies at an equal share of the sorted values, interpolated, for
    each of recency, frequency and spend.
    """
    seen = clean_lines_quantile(spark, tables_dir).where(F.col("invoice_ts") < midnight(until))
    people = scoring.persisted(scoring.quantile_candidates(seen)[0])
    edges = scoring.interpolated_edges_many(scoring.quantile_ranks(people), people, METRICS)
    rows = [(METRICS[name], i, value) for name, values in edges.items() for i, value in enumerate(values[1:-1], 1)]
    if not rows:
        raise scoring.QuantileEdgeError(f"no customer with spend before {until}, so there are no score boundaries")
    return write_run(spark.createDataFrame(rows, EDGES).coalesce(1), edges_dir)


def read_score_edges(spark: SparkSession, path: str) -> dict[str, list[Decimal]]:
    """Stored boundaries by metric, a few for each."""
    edges: dict[str, list[Decimal]] = {}
    for row in spark.read.schema(EDGES).parquet(path).orderBy("metric", "edge").collect():
        edges.setdefault(row["metric"], []).append(row["value"])
    return edges


def score_by_saved_edges(customers: DataFrame, edges: dict[str, list[Decimal]]) -> DataFrame:
    """Scores and segment of customers from their own three values and stored boundaries alone."""
    above = {name: count_exceeding(F.col(metric), edges[metric]) for name, metric in METRICS.items()}
    scored = customers.select("customer_id", *METRICS.values(), (SCORE_BINS - above["r"]).alias("r_score"), (above["f"] + 1).alias("f_score"), (above["m"] + 1).alias("m_score"))
    return scored.withColumn("segment", segment_label(QUANTILE.rules, F.col("r_score"), F.col("f_score"), F.col("m_score")))


def score_with_saved_edges(spark: SparkSession, tables_dir: str, until: dt.date = dt.date(2023, 1, 1), edges_dir: str | None = None) -> DataFrame:
    """Save the boundaries of the time before ``until``, then score today's customers against them."""
    path = save_score_edges(spark, tables_dir, until, edges_dir or shared_work_dir(spark, "rfmforge", "score-edges"))
    customers, _ = scoring.quantile_candidates(clean_lines_quantile(spark, tables_dir))
    return score_by_saved_edges(customers, read_score_edges(spark, path))


EXAMPLE_RULES = (("Core", {"r": (">=", 9), "m": (">=", 9)}), ("Slipping away", {"r": ("<=", 3), "m": (">=", 8)}), ("Newcomers", {"r": (">=", 8), "f": ("<=", 3)}))


def custom_segment_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    bins: int = 10,
    prefixes: tuple[str, ...] = ("C", "c"),
    rules: tuple[tuple[str, dict[str, tuple[str, int]]], ...] = EXAMPLE_RULES,
    otherwise: str = "Others",
) -> DataFrame:
    """Customers, revenue and mean spend per segment under the caller's own settings.

    Scores run from 1 to ``bins``.  An invoice is cancelled if its number starts
    with one of ``prefixes``.  The first of ``rules`` (label, {score: (">=" or
    "<=", limit)}) that holds gives the label; ``otherwise`` is for the rest.
    """
    tx = scan_invoice_lines(spark, tables_dir).where(has_customer(F.col("customer_id")) & F.col("invoice_no").isNotNull())
    for prefix in prefixes:
        tx = tx.where(~is_cancellation(F.col("invoice_no"), prefix))
    rfm = scoring.persisted(metrics.customer_rfm_ntile(cleaning.keep_positive_lines(tx), as_of))
    scored = scoring.with_ntile_scores(rfm, scoring.ntile_ranks(rfm), bins)
    label = segment_label((*rules, (otherwise, {})), F.col("r_score"), F.col("f_score"), F.col("m_score"))
    sums = scored.groupBy(label.alias("segment")).agg(F.count("*").alias("total_customers"), F.sum("monetary_value").cast("decimal(38,2)").alias("total_revenue"))
    return sums.withColumn("avg_customer_value", round_ratio(to_cents(F.col("total_revenue")), F.col("total_customers") * 100, 2, half_even=False))
