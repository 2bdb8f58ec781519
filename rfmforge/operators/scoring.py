"""1-5 scores, cell codes and segment labels for both profiles.

``ntile`` scores are equal-count tiles of exact global ranks.  ``quantile``
scores bin values against interpolated quantile edges (recency and spend) or
bin the ordinal rank (frequency).  Edges are order statistics fetched from a
few range buckets, so no step needs all customers in one task; only the 12
edge values and the bucket counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, NTILE, QUANTILE, SCORE_BINS
from ..functions.columns import (
    count_exceeding,
    rank_bin_starts,
    round_ratio,
    score_cell,
    segment_label,
    tile_starts,
)
from .metrics import customer_rfm_ntile, customer_rfm_quantile, keep_positive_customers
from .ranking import DEFAULT_ROWS_PER_BUCKET, GlobalRanks, OrderKey


log = logging.getLogger(__name__)


class QuantileEdgeError(ValueError):
    """Raised when quantile scoring cannot proceed: repeated edges or too few customers."""


NTILE_ORDERINGS = {
    "r": [OrderKey("recency_days", descending=True, nulls_last=True)],
    "f": [OrderKey("frequency_orders")],
    "m": [OrderKey("monetary_value")],
}

QUANTILE_ORDERINGS = {
    "r": [OrderKey("recency")],
    "f": [OrderKey("frequency")],
    "m": [OrderKey("monetary")],
}

MERGE_KEPT = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def persisted(df: DataFrame) -> DataFrame:
    """Keep a customer-grain table for the several passes that score it.

    Small partitions are merged, which Spark leaves out for kept tables by default;
    else every pass over a small table has as many tasks as a large shuffle.
    Lost blocks are recomputed from lineage, so a lost executor only costs time.
    """
    conf = df.sparkSession.conf
    before = conf.get(MERGE_KEPT)
    conf.set(MERGE_KEPT, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(MERGE_KEPT, before)


def ntile_ranks(rfm: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> GlobalRanks:
    """Exact ranks of the three equal-count tile orderings."""
    return GlobalRanks(rfm, NTILE_ORDERINGS, rows_per_bucket=rows_per_bucket)


def with_ntile_scores(rfm: DataFrame, ranks: GlobalRanks, bins: int = SCORE_BINS) -> DataFrame:
    """Add r_score, f_score and m_score as equal-count tiles of the exact ranks."""
    tiles = ranks.bins(rfm, {name: tile_starts(ranks.n, bins) for name in ("r", "f", "m")})
    return rfm.withColumns({f"{name}_score": tile.cast("int") for name, tile in tiles.items()})


def score_customers_ntile(
    clean: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """SQL-profile scored customers: metrics, tile scores, cell, average score, segment."""
    return score_ntile_metrics(customer_rfm_ntile(clean, as_of), rows_per_bucket)


def score_ntile_metrics(rfm: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Tile scores, cell, average score and segment for SQL-profile customer metrics."""
    rfm = persisted(rfm)
    ranks = ntile_ranks(rfm, rows_per_bucket)
    scored = with_ntile_scores(rfm, ranks)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency_orders",
        "monetary_value",
        "r_score",
        "f_score",
        "m_score",
        score_cell(r, f, m).alias("rfm_cell"),
        round_ratio(r + f + m, F.lit(3), 2, half_even=False).alias("avg_rfm_score"),
        segment_label(NTILE.rules, r, f, m).alias("segment"),
    )


def interpolation_positions(n: int, bins: int = SCORE_BINS) -> list[tuple[int, int]]:
    """For each edge j = 0..bins: (lower 0-based position, remainder of j(n-1) mod bins)."""
    return [divmod(j * (n - 1), bins) for j in range(bins + 1)]


def interpolated_edges(ranks: GlobalRanks, df: DataFrame, name: str, column: str, bins: int = SCORE_BINS) -> list[Decimal]:
    """Exact edges at zero-based positions j(n-1)/bins, linearly interpolated, j = 0..bins."""
    return interpolated_edges_many(ranks, df, {name: column}, bins)[name]


def interpolated_edges_many(ranks: GlobalRanks, df: DataFrame, columns: dict[str, str], bins: int = SCORE_BINS) -> dict[str, list[Decimal]]:
    """``interpolated_edges`` for several orderings (name -> column), fetched in one job."""
    n = ranks.n
    if n == 0:
        return {name: [] for name in columns}
    spots = interpolation_positions(n, bins)
    wanted = set()
    for lo, rem in spots:
        wanted.add(lo)
        if rem:
            wanted.add(lo + 1)
    values = ranks.values_at(df, {name: (column, sorted(wanted)) for name, column in columns.items()})
    out: dict[str, list[Decimal]] = {}
    for name in columns:
        edges = []
        for lo, rem in spots:
            low = Decimal(values[name][lo])
            if rem:
                high = Decimal(values[name][lo + 1])
                edges.append(low + (high - low) * Decimal(rem) / Decimal(bins))
            else:
                edges.append(low)
        out[name] = edges
    return out


@dataclass
class QuantileScores:
    """Scored customers of the script profile plus what scoring left out."""

    scored: DataFrame
    rejected: DataFrame
    rejected_count: int
    customers: int
    recency_edges: list[Decimal]
    monetary_edges: list[Decimal]


def quantile_candidates(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers eligible for quantile scoring, and those rejected for having no purchase time."""
    positive = keep_positive_customers(customer_rfm_quantile(clean))
    return positive.filter(F.col("recency").isNotNull()), positive.filter(F.col("recency").isNull())


def quantile_ranks(candidates: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> GlobalRanks:
    return GlobalRanks(candidates, QUANTILE_ORDERINGS, rows_per_bucket=rows_per_bucket)


def check_edges(metric: str, edges: list[Decimal]) -> None:
    if len(set(edges)) != len(edges):
        raise QuantileEdgeError(f"{metric} quantile edges repeat, so bins are not unique: {[str(e) for e in edges]}")


def score_customers_quantile(clean: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> QuantileScores:
    """Script-profile scoring.

    Customers with rounded spend <= 0 are dropped; those without any purchase
    time are rejected (returned separately, with a count).  Fails with
    ``QuantileEdgeError`` when fewer than two customers remain or when the
    recency or spend edges repeat, before anything is written.
    """
    # Both customer counts come from one aggregate over the persisted customer table.
    positive = persisted(keep_positive_customers(customer_rfm_quantile(clean)))
    has_time = F.col("recency").isNotNull()
    counts = positive.agg(F.count_if(has_time).alias("n"), F.count_if(~has_time).alias("rejected")).first()
    candidates, rejected = positive.filter(has_time), positive.filter(~has_time)
    ranks = GlobalRanks(candidates, QUANTILE_ORDERINGS, rows_per_bucket=rows_per_bucket, n=int(counts["n"]))
    n = ranks.n
    if n < 2:
        raise QuantileEdgeError(f"quantile scoring needs at least two customers, found {n}")
    edges = interpolated_edges_many(ranks, candidates, {"r": "recency", "m": "monetary"})
    r_edges, m_edges = edges["r"], edges["m"]
    check_edges("recency", r_edges)
    check_edges("monetary", m_edges)
    r_score = (SCORE_BINS - count_exceeding(F.col("recency"), r_edges[1:-1])).cast("int")
    f_score = ranks.bins(candidates, {"f": rank_bin_starts(n, SCORE_BINS)})["f"].cast("int")
    m_score = (1 + count_exceeding(F.col("monetary"), m_edges[1:-1])).cast("int")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    scored = (
        candidates.select("customer_id", "recency", "frequency", "monetary", r_score.alias("r_score"), f_score.alias("f_score"), m_score.alias("m_score"))
        .select(
            "customer_id",
            "recency",
            "frequency",
            "monetary",
            "r_score",
            "f_score",
            "m_score",
            score_cell(r, f, m).alias("rfm_score"),
            (r + f + m).cast("int").alias("rfm_sum"),
            segment_label(QUANTILE.rules, r, f, m).alias("segment"),
        )
    )
    return QuantileScores(
        scored=scored,
        rejected=rejected,
        rejected_count=int(counts["rejected"]),
        customers=n,
        recency_edges=r_edges,
        monetary_edges=m_edges,
    )


def report_rejected(scores: QuantileScores, path: str) -> None:
    """Log how many customers scoring left out, and where they are listed."""
    if scores.rejected_count:
        log.warning("%d customers have no purchase time and are not scored; they are listed in %s", scores.rejected_count, path)


def score_by_edges(candidates: DataFrame, metric: str) -> DataFrame:
    """customer_id, ``metric`` (recency or monetary) and its 1-5 score by interpolated quantile edges.

    Fails only when this metric's own edges repeat.  Recent customers and high
    spenders get 5.
    """
    name = metric[0]
    candidates = persisted(candidates)
    ranks = GlobalRanks(candidates, {name: QUANTILE_ORDERINGS[name]})
    if ranks.n < 2:
        raise QuantileEdgeError(f"quantile scoring needs at least two customers, found {ranks.n}")
    edges = interpolated_edges(ranks, candidates, name, metric)
    check_edges(metric, edges)
    above = count_exceeding(F.col(metric), edges[1:-1])
    score = SCORE_BINS - above if metric == "recency" else 1 + above
    return candidates.select("customer_id", metric, score.cast("int").alias(f"{name}_score"))


def frequency_ordinal_rank(candidates: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct rank 1..n by invoice count, ties by customer number as text."""
    ranks = GlobalRanks(candidates, {"f": QUANTILE_ORDERINGS["f"]}, rows_per_bucket=rows_per_bucket)
    return ranks.with_rank(candidates, "f", "rank").select("customer_id", "frequency", "rank")
