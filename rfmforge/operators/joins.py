"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def join_small(big: DataFrame, lookup: DataFrame, on, how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``lookup``, broadcasting the lookup only when it has at most ``limit`` rows.

    The row count is checked on the lookup itself (one small job), so the
    broadcast size is proven rather than assumed.  Larger lookups fall back to
    a shuffled join that Spark plans (sort-merge, with AQE skew handling).
    """
    rows = lookup.limit(limit + 1).count()
    side = F.broadcast(lookup) if rows <= limit else lookup
    return big.join(side, on, how)
