"""Principal components of the scaled features.

The covariance matrix (d x d, here 3 x 3) is one aggregate of sums and cross
products; its eigen-decomposition is done on the driver with NumPy, and the
projection goes back to the executors as literal coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Components:
    """Unit eigenvectors (rows, largest eigenvalue first), eigenvalues and means."""

    vectors: np.ndarray
    values: np.ndarray
    means: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        total = float(self.values.sum())
        return self.values / total if total > 0 else np.zeros_like(self.values)


def covariance(df: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Population covariance matrix and means of the feature columns, in one pass."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        return np.zeros((d, d)), np.zeros(d), 0
    sums = np.array([row[f"s{i}"] for i in range(d)], dtype=float)
    means = sums / n
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - means[i] * means[j]
    return cov, means, n


def principal_components(df: DataFrame, features: list[str]) -> Components:
    """Eigenvectors of the covariance, largest eigenvalue first, each with its largest-magnitude entry positive."""
    cov, means, _ = covariance(df, features)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order].T.copy()
    for row in vectors:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    return Components(vectors=vectors, values=values, means=means)


def project(df: DataFrame, features: list[str], comps: Components, count: int = 2, names=("pca1", "pca2"), keep=("customer_id",)) -> DataFrame:
    """Coordinates on the first ``count`` components: z . v (features are already centred)."""
    cols = []
    for c in range(count):
        expr = None
        for f, w in zip(features, comps.vectors[c]):
            term = F.col(f) * F.lit(float(w))
            expr = term if expr is None else expr + term
        cols.append(expr.alias(names[c]))
    return df.select(*keep, *cols)
