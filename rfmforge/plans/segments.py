"""Jobs reporting on segments: summaries, shares, rankings, actions and comparisons."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions.columns import integer_customer_id
from ..operators import scoring, summary
from ..operators.joins import join_small
from ..sources.tables import read_table
from .customers import quantile_scores, score_customers_ntile
from .lines import clean_lines_ntile


def ntile_segment_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """SQL-style segment report: customers, shares, revenue and means per segment."""
    return summary.ntile_segment_report(score_customers_ntile(spark, tables_dir, as_of))


def quantile_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script-style segment report: counts, revenue, means and shares per segment."""
    return summary.quantile_segment_report(quantile_scores(spark, tables_dir).scored)


def segment_summary_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ntile segments without shares."""
    return summary.segment_summary_ntile(score_customers_ntile(spark, tables_dir)).drop("cents")


def segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and revenue shares of each quantile segment."""
    return quantile_segment_report(spark, tables_dir).select("segment", "customer_share_pct", "revenue_share_pct")


def segment_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and revenue percentages of each ntile segment over the grouped rows."""
    return ntile_segment_report(spark, tables_dir).select("segment", "customer_pct", "revenue_pct")


def rank_segments_by_revenue(spark: SparkSession, tables_dir: str, profiles: tuple[str, ...] = ("quantile", "ntile")) -> DataFrame:
    """Segment positions by revenue for each profile."""
    reports = {"quantile": quantile_segment_report, "ntile": ntile_segment_report}
    return reduce(DataFrame.unionByName, [summary.rank_segments(reports[name](spark, tables_dir), name) for name in profiles])


def top_segments_share(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Combined share of the top ``n`` quantile segments (the Pareto finding)."""
    return summary.top_segments_share(quantile_scores(spark, tables_dir).scored, n)


def revenue_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share per quantile segment with a one-decimal label, in revenue order."""
    return summary.revenue_contribution(quantile_segment_report(spark, tables_dir))


def attach_segment_actions(spark: SparkSession, tables_dir: str, profiles: tuple[str, ...] = ("quantile", "ntile")) -> DataFrame:
    """Every scored customer of each profile with its segment's playbook action (exact label match)."""
    playbook = read_table(spark, tables_dir, "segment_playbook").select(
        "segment", "action", "owner_team", F.col("priority").cast("int").alias("priority")
    )
    parts = []
    for name in profiles:
        scored = quantile_scores(spark, tables_dir).scored if name == "quantile" else score_customers_ntile(spark, tables_dir)
        customers = scored.select(F.lit(name).alias("profile"), "customer_id", "segment")
        parts.append(join_small(customers, playbook, "segment", "left"))
    return reduce(DataFrame.unionByName, parts).select(
        "profile", "customer_id", "segment", "action", "owner_team", "priority"
    )


def profile_segment_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and quantile revenue by (quantile segment, ntile segment), matched on the normalised number."""
    q = quantile_scores(spark, tables_dir).scored.select(
        F.col("customer_id").alias("key"), F.col("segment").alias("quantile_segment"), "monetary"
    )
    n = score_customers_ntile(spark, tables_dir).select(
        integer_customer_id(F.col("customer_id")).alias("key"), F.col("segment").alias("ntile_segment")
    )
    matched = q.join(n, "key", "full_outer")
    return matched.groupBy("quantile_segment", "ntile_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.coalesce(F.col("monetary"), F.lit(0))).cast("decimal(38,2)").alias("revenue_quantile"),
    )


def segment_migration(
    spark: SparkSession,
    tables_dir: str,
    from_date: dt.date = dt.date(2023, 1, 1),
    to_date: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """How ntile segments change between two as-of dates, each scored on the lines seen by then."""
    clean = clean_lines_ntile(spark, tables_dir)

    def scored_at(day: dt.date) -> DataFrame:
        seen = clean.filter(F.col("invoice_ts") < F.lit(day).cast("timestamp_ntz"))
        return scoring.score_customers_ntile(seen, day)

    before = scored_at(from_date).select("customer_id", F.col("segment").alias("from_segment"))
    after = scored_at(to_date).select("customer_id", F.col("segment").alias("to_segment"), "monetary_value")
    moved = after.join(before, "customer_id", "left")
    return moved.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary_value").cast("decimal(38,2)").alias("revenue_to"),
    )
