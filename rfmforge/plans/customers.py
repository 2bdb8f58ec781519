"""Jobs producing one row per customer: metrics, scores, codes and labels."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions.columns import qcut_rank_score, round_money
from ..operators import metrics, scoring
from ..operators.ranking import DEFAULT_ROWS_PER_BUCKET, GlobalRanks
from ..operators.scoring import QuantileScores
from ..session import shared_work_dir
from ..sinks.versioned import write_run
from ..sources.tables import raw_invoice_lines
from .lines import clean_lines, clean_lines_ntile, clean_lines_quantile


def reference_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The script profile's anchor: latest clean purchase time plus 24 hours."""
    clean = clean_lines_quantile(spark, tables_dir)
    return clean.agg((F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz").alias("anchor_ts"))


def recency_elapsed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from each customer's last clean purchase to the anchor."""
    totals = scoring.persisted(metrics.customer_totals(clean_lines_quantile(spark, tables_dir)))
    anchor = metrics.anchor_timestamp(totals, "last_purchase")
    return totals.select("customer_id", "last_purchase", metrics.elapsed_days("last_purchase", anchor).alias("recency"))


def recency_calendar_days(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calendar days from each stored customer's last clean purchase date to ``as_of``."""
    totals = metrics.customer_totals(clean_lines_ntile(spark, tables_dir))
    return totals.select("customer_id", metrics.calendar_days("last_purchase", as_of).alias("recency_days"))


def invoice_frequency(spark: SparkSession, tables_dir: str, profiles: tuple[str, ...] = ("quantile", "ntile")) -> DataFrame:
    """Distinct invoices per customer under each profile's cleaning."""
    parts = []
    for name in profiles:
        totals = metrics.customer_totals(clean_lines(spark, tables_dir, name))
        parts.append(totals.select(F.lit(name).alias("profile"), "customer_id", F.col("frequency").cast("bigint").alias("frequency")))
    return reduce(DataFrame.unionByName, parts)


def monetary_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact spend per customer rounded half to even to cents."""
    return customer_rfm_quantile(spark, tables_dir).select("customer_id", "monetary")


def monetary_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact spend per stored customer number rounded half up to cents."""
    return customer_rfm_ntile(spark, tables_dir).select("customer_id", "monetary_value")


def purchase_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last clean purchase per stored customer number."""
    return customer_rfm_ntile(spark, tables_dir).select("customer_id", "first_purchase", "last_purchase")


def customer_rfm_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script-profile raw metrics per customer, before any customer is dropped."""
    return metrics.customer_rfm_quantile(clean_lines_quantile(spark, tables_dir))


def customer_rfm_ntile(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """SQL-profile raw metrics per stored customer number."""
    return metrics.customer_rfm_ntile(clean_lines_ntile(spark, tables_dir), as_of)


def keep_positive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script-profile customers whose rounded spend is above zero."""
    return metrics.keep_positive_customers(customer_rfm_quantile(spark, tables_dir))


def quantile_scores(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> QuantileScores:
    """Script-profile scoring with its rejects and edges."""
    return scoring.score_customers_quantile(clean_lines_quantile(spark, tables_dir), rows_per_bucket)


def score_customers_quantile(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Script-profile scored customers (fails on repeated quantile edges).

    Customers without any purchase time are not scored.  If there are any, they
    are written to ``rejected_dir`` (by default in the shared working folder),
    and the log gives their number.
    """
    scores = quantile_scores(spark, tables_dir)
    if scores.rejected_count:
        path = write_run(scores.rejected, rejected_dir or shared_work_dir(spark, "rfmforge", "rejected-customers"))
        scoring.report_rejected(scores, path)
    return scores.scored


def score_customers_ntile(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """SQL-profile scored customers."""
    return scoring.score_customers_ntile(clean_lines_ntile(spark, tables_dir), as_of)


def recency_quantile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency scores; fails only on repeated recency edges."""
    candidates, _ = scoring.quantile_candidates(clean_lines_quantile(spark, tables_dir))
    return scoring.score_by_edges(candidates, "recency")


def monetary_quantile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend scores; fails only on repeated spend edges."""
    candidates, _ = scoring.quantile_candidates(clean_lines_quantile(spark, tables_dir))
    return scoring.score_by_edges(candidates, "monetary")


def frequency_ordinal_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct 1..n rank by invoice count, ties by customer number as text."""
    candidates, _ = scoring.quantile_candidates(clean_lines_quantile(spark, tables_dir))
    return scoring.frequency_ordinal_rank(scoring.persisted(candidates))


def frequency_quantile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile bins over ordinal frequency ranks."""
    candidates, _ = scoring.quantile_candidates(clean_lines_quantile(spark, tables_dir))
    candidates = scoring.persisted(candidates)
    ranked = scoring.frequency_ordinal_rank(candidates)
    n = candidates.count()
    if n < 2:
        raise scoring.QuantileEdgeError(f"quantile scoring needs at least two customers, found {n}")
    return ranked.withColumn("f_score", qcut_rank_score(F.col("rank"), n))


def quantile_bin_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six interpolated edges of recency and spend, flagging repeats; never fails."""
    candidates, _ = scoring.quantile_candidates(clean_lines_quantile(spark, tables_dir))
    candidates = scoring.persisted(candidates)
    ranks = scoring.quantile_ranks(candidates)
    rows = []
    both = scoring.interpolated_edges_many(ranks, candidates, {"r": "recency", "m": "monetary"})
    for metric, name in (("recency", "r"), ("monetary", "m")):
        edges = both[name]
        for j, edge in enumerate(edges):
            rows.append((metric, j, float(edge), sum(1 for e in edges if e == edge) > 1))
    schema = "metric string, j int, edge double, duplicate boolean"
    return spark.createDataFrame(rows, schema)


def _ntile_score(spark: SparkSession, tables_dir: str, value: str, score: str) -> DataFrame:
    return score_customers_ntile(spark, tables_dir).select("customer_id", value, score)


def recency_ntile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ntile_score(spark, tables_dir, "recency_days", "r_score")


def frequency_ntile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ntile_score(spark, tables_dir, "frequency_orders", "f_score")


def monetary_ntile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ntile_score(spark, tables_dir, "monetary_value", "m_score")


def rfm_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-digit score codes of both profiles."""
    q = quantile_scores(spark, tables_dir).scored.select(F.lit("quantile").alias("profile"), "customer_id", F.col("rfm_score").alias("rfm_cell"))
    n = score_customers_ntile(spark, tables_dir).select(F.lit("ntile").alias("profile"), "customer_id", "rfm_cell")
    return q.unionByName(n)


def rfm_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantile_scores(spark, tables_dir).scored.select("customer_id", "rfm_sum")


def rfm_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_customers_ntile(spark, tables_dir).select("customer_id", "avg_rfm_score")


def quantile_segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantile_scores(spark, tables_dir).scored.select("customer_id", "r_score", "f_score", "m_score", "segment")


def ntile_segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_customers_ntile(spark, tables_dir).select("customer_id", "r_score", "f_score", "m_score", "segment")


def order_customers_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored customers numbered in export order: customer number compared as text."""
    scored = scoring.persisted(quantile_scores(spark, tables_dir).scored.select("customer_id"))
    ranks = GlobalRanks(scored, {"id": []})
    return ranks.with_rank(scored, "id", "position").select("position", "customer_id")



def dataset_profile(spark: SparkSession, tables_dir: str, profiles: tuple[str, ...] = ("quantile", "ntile")) -> DataFrame:
    """One row per profile: raw and clean rows and columns, distinct and scored customers, revenue.

    Scored customers are the rows scoring keeps (for the script profile,
    customers with positive rounded spend and a purchase time; for the SQL
    profile, every customer), and revenue is the sum of their rounded spend.
    Each profile reads the lines once, reduced to one row per customer.
    """
    raw = raw_invoice_lines(spark, tables_dir)
    raw_rows = raw.count()
    rows = []
    for name in profiles:
        script = name == "quantile"
        clean = clean_lines(spark, tables_dir, name)
        people = clean.groupBy("customer_id").agg(F.count("*").alias("lines"), F.sum("line_total").alias("spend"), F.max("invoice_ts").alias("last"))
        money = round_money(F.col("spend"), half_even=script)
        scored = (money > 0) & F.col("last").isNotNull() if script else F.lit(True)
        totals = people.agg(F.coalesce(F.sum("lines"), F.lit(0)), F.count("*"), F.count_if(scored), F.coalesce(F.sum(F.when(scored, money)), F.lit(0)).cast("decimal(38,2)"))
        clean_rows, customers, scored_customers, revenue = totals.first()
        rows.append((name, raw_rows, len(raw.columns), clean_rows, len(clean.columns), customers, scored_customers, revenue))
    schema = (
        "profile string, raw_rows bigint, raw_columns int, clean_rows bigint, clean_columns int, "
        "distinct_customers bigint, scored_customers bigint, total_revenue decimal(38,2)"
    )
    return spark.createDataFrame(rows, schema)
