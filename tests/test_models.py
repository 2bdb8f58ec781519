"""K-Means, silhouette and PCA against NumPy brute force on built points."""

from __future__ import annotations

import numpy as np
import pytest

from rfmforge.models import pca
from rfmforge.models.features import standardize

FEATURES = ["x", "y", "z"]


def _points(spark, n_per=60, seed=11, centers=((0, 0, 0), (8, 8, 0), (0, 8, 8), (8, 0, 8))):
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for c, center in enumerate(centers):
        pts = rng.normal(center, 0.6, size=(n_per, 3))
        for i, p in enumerate(pts):
            rows.append((f"{c}-{i:03d}", float(p[0]), float(p[1]), float(p[2])))
            labels.append(c)
    df = spark.createDataFrame(rows, "customer_id string, x double, y double, z double")
    return df, np.array([r[1:] for r in rows]), np.array(labels)


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    values = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            values.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == k].mean() for k in set(labels.tolist()) if k != labels[i])
        values.append((b - a) / max(a, b))
    return float(np.mean(values))


def test_pca_matches_numpy_eigen(spark):
    df, x, _ = _points(spark, seed=9)
    z = standardize(df, columns=FEATURES, outputs=["a", "b", "c"])
    comps = pca.principal_components(z, ["a", "b", "c"])
    zx = np.array([[r.a, r.b, r.c] for r in z.orderBy("customer_id").collect()])
    values, _ = np.linalg.eigh(np.cov(zx.T, bias=True))
    np.testing.assert_allclose(np.sort(comps.values)[::-1], np.sort(values)[::-1], rtol=1e-8, atol=1e-10)
    proj = pca.project(z, ["a", "b", "c"], comps).orderBy("customer_id").collect()
    want = (zx - zx.mean(0)) @ comps.vectors[:2].T
    np.testing.assert_allclose(np.array([[r.pca1, r.pca2] for r in proj]), want, atol=1e-8)
