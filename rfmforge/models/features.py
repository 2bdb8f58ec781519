"""Log features and standardisation of recency, frequency and spend.

Means and population deviations are one aggregate over all customers; only
those six numbers reach the driver and come back as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_FEATURES = ("recency", "frequency", "monetary")
LOG_FEATURES = ("log_recency", "log_frequency", "log_monetary")
Z_FEATURES = ("z_recency", "z_frequency", "z_monetary")


def log_features(scored: DataFrame, keep=("customer_id",)) -> DataFrame:
    """ln(1 + x) of each customer's raw recency, frequency and spend (not of the scores)."""
    return scored.select(
        *keep,
        *[F.log1p(F.col(raw).cast("double")).alias(out) for raw, out in zip(RAW_FEATURES, LOG_FEATURES)],
    )


def feature_moments(df: DataFrame, columns) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over all rows."""
    return _moments_and_count(df, columns)[0]


def _moments_and_count(df: DataFrame, columns) -> tuple[dict[str, tuple[float, float]], int]:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in columns}, int(row["__rows"])


def standardize(df: DataFrame, columns=LOG_FEATURES, outputs=Z_FEATURES, keep=("customer_id",)) -> DataFrame:
    """Centre each column and divide by its population deviation; a constant column becomes 0."""
    return standardize_counted(df, columns, outputs, keep)[0]


def standardize_counted(df: DataFrame, columns=LOG_FEATURES, outputs=Z_FEATURES, keep=("customer_id",)) -> tuple[DataFrame, int]:
    """``standardize`` plus the row count, taken in the same aggregate as the moments."""
    moments, rows = _moments_and_count(df, columns)
    scaled = []
    for c, out in zip(columns, outputs):
        mean, sd = moments[c]
        if mean is None or not sd:
            scaled.append(F.lit(0.0).alias(out))
        else:
            scaled.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(out))
    return df.select(*keep, *scaled), rows
