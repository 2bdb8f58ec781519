"""Clustering jobs: scaled features, K-Means, PCA, silhouettes and cluster reports.

All of them start from the script-profile scored customers.  The scaled
feature table is persisted once per job because K-Means reads it once per
round; centroids and components are small and travel as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import features as feats
from ..models import kmeans, pca
from ..models.separation import separation
from ..models.silhouette import silhouette, silhouettes
from .customers import quantile_scores

Z = list(feats.Z_FEATURES)
MONETARY_INDEX = Z.index("z_monetary")

# Starting centroids in scaled (recency, frequency, monetary) space used by the
# deterministic clustering queries.
DEFAULT_CENTROIDS = [[-1.0, 1.0, 1.0], [0.0, 0.0, 0.0], [1.0, -1.0, -1.0], [1.0, 1.0, -1.0]]


# Customers per task of the persisted feature table.  K-Means reads it once per round, and every
# task starts a Python worker, so the task count follows the number of customers
# instead of the shuffle setting: one task for a small shop, thousands for a large one.
POINTS_PER_TASK = 20_000


def _persist_points(points: DataFrame, rows: int) -> DataFrame:
    """Merge (without a shuffle) into about rows / POINTS_PER_TASK partitions and persist."""
    tasks = max(1, math.ceil(rows / POINTS_PER_TASK))
    return points.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def scaled_points(scored: DataFrame) -> DataFrame:
    """Standardised log features of scored customers, persisted for repeated passes."""
    return _persist_points(*feats.standardize_counted(feats.log_features(scored)))


def log_rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.log_features(quantile_scores(spark, tables_dir).scored)


def standardize_rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.standardize(feats.log_features(quantile_scores(spark, tables_dir).scored))


@dataclass
class Clustering:
    """A fitted clustering with clusters renumbered by scaled monetary centroid, highest first."""

    centroids: list[list[float]]
    inertia: float
    rounds: int


def fit_best(points: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> Clustering:
    best = kmeans.fit(points, Z, ks=(k,), restarts=restarts, seed=seed)[k]
    order = kmeans.order_by_feature(best.centroids, MONETARY_INDEX)
    return Clustering([best.centroids[j] for j in order], best.inertia, best.rounds)


def cluster_summary(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Members and inertia per centroid index (empty ones included)."""
    assigned = kmeans.assign(points, Z, centroids)
    stats = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), F.sum("d2").alias("inertia"))
    spark = points.sparkSession
    index = spark.range(len(centroids)).select(F.col("id").cast("int").alias("cluster"))
    return index.join(F.broadcast(stats), "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        F.coalesce(F.col("inertia"), F.lit(0.0)).alias("inertia"),
    )


def _centroid_frame(spark: SparkSession, centroids: list[list[float]]) -> DataFrame:
    rows = [(j, *[float(v) for v in c]) for j, c in enumerate(centroids)]
    return spark.createDataFrame(rows, "cluster int, z_recency double, z_frequency double, z_monetary double")


def fit_kmeans(spark: SparkSession, tables_dir: str, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Best of ``restarts`` seeded K-Means fits: one row per cluster with centroid, members and inertia."""
    points = scaled_points(quantile_scores(spark, tables_dir).scored)
    model = fit_best(points, k, restarts, seed)
    summary = cluster_summary(points, model.centroids)
    return _centroid_frame(spark, model.centroids).join(summary, "cluster").select(
        "cluster", "members", *Z, "inertia"
    ).orderBy("cluster")


def assign_nearest_centroid(spark: SparkSession, tables_dir: str, centroids=None) -> DataFrame:
    """Nearest given centroid (ties to the lowest index) and its Euclidean distance per customer."""
    points = standardize_rfm_features(spark, tables_dir)
    assigned = kmeans.assign(points, Z, centroids or DEFAULT_CENTROIDS)
    return assigned.select("customer_id", "cluster", F.sqrt("d2").alias("distance"))


def cluster_inertia(spark: SparkSession, tables_dir: str, centroids=None) -> DataFrame:
    """Members and inertia per given centroid plus a total row (cluster null)."""
    points = standardize_rfm_features(spark, tables_dir)
    per = cluster_summary(points, centroids or DEFAULT_CENTROIDS)
    total = per.agg(F.lit(None).cast("int").alias("cluster"), F.sum("members").cast("bigint").alias("members"), F.sum("inertia").alias("inertia"))
    return per.unionByName(total)


def kmeans_from_given_centroids(spark: SparkSession, tables_dir: str, centroids=None) -> DataFrame:
    """Lloyd rounds from fixed starting centroids until no assignment changes (at most 300)."""
    points = scaled_points(quantile_scores(spark, tables_dir).scored)
    run = kmeans.from_centroids(points, Z, centroids or DEFAULT_CENTROIDS)
    summary = cluster_summary(points, run.centroids)
    return (
        _centroid_frame(spark, run.centroids)
        .join(summary, "cluster")
        .select("cluster", *Z, "members", "inertia", F.lit(run.rounds).cast("int").alias("rounds"))
        .orderBy("cluster")
    )


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = scaled_points(quantile_scores(spark, tables_dir).scored)
    comps = pca.principal_components(points, Z)
    return pca.project(points, Z, comps)


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total variance of the first two components, with chart labels."""
    points = standardize_rfm_features(spark, tables_dir)
    ratios = pca.principal_components(points, Z).ratios
    rows = [(c + 1, float(ratios[c]), f"PC{c + 1} ({ratios[c] * 100:.1f}% variance)") for c in range(2)]
    return spark.createDataFrame(rows, "component int, ratio double, label string")


def clustered_customers(scored: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster and principal coordinates for every scored customer, in one pass over the points."""
    points = scaled_points(scored)
    model = fit_best(points, k, restarts, seed)
    comps = pca.principal_components(points, Z)
    near = kmeans.nearest(Z, model.centroids)
    coords = pca.project(points, Z, comps, keep=("customer_id", *Z))
    return coords.select("customer_id", near["cluster"].cast("int").alias("cluster"), "pca1", "pca2")


def cluster_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-Means cluster (k=4, best of 10) and two principal coordinates per scored customer."""
    return clustered_customers(quantile_scores(spark, tables_dir).scored)


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_customers(spark, tables_dir).select("customer_id", "pca1", "pca2", "cluster")


def _scored_with_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = quantile_scores(spark, tables_dir).scored.persist(StorageLevel.MEMORY_AND_DISK)
    return scored.join(clustered_customers(scored), "customer_id")


def cluster_segment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue by (cluster, rule segment)."""
    return _scored_with_clusters(spark, tables_dir).groupBy("cluster", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(38,2)").alias("revenue")
    )


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean raw recency, frequency and spend per cluster."""
    return _scored_with_clusters(spark, tables_dir).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.sum("monetary").cast("decimal(38,2)").alias("revenue"),
    )


def _segment_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = quantile_scores(spark, tables_dir).scored
    logs = feats.log_features(scored, keep=("customer_id", "segment"))
    return feats.standardize(logs, keep=("customer_id", "segment")).persist(StorageLevel.MEMORY_AND_DISK)


def silhouette_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the quantile rule segments in scaled space."""
    result = silhouette(_segment_points(spark, tables_dir), Z, "segment")
    return result.select("silhouette", "customers", "labels")


def silhouette_sampled(spark: SparkSession, tables_dir: str, m: int = 20_000) -> DataFrame:
    """Silhouette estimated from about ``m`` hash-chosen customers scored against everyone."""
    result = silhouette(_segment_points(spark, tables_dir), Z, "segment", sample=m)
    return result.select("silhouette", "sampled", "customers")


def segment_separation(spark: SparkSession, tables_dir: str, error: float = 0.02) -> DataFrame:
    """How clearly each rule segment stands apart: its mean silhouette, surely between ``low`` and ``high``.

    The row without a segment is for all customers.  Unlike ``silhouette_euclidean``
    this compares customers with groups of others, so its cost grows with their number only.
    """
    rows = [(segment, n, (low + high) / 2, low, high) for segment, n, low, high in separation(_segment_points(spark, tables_dir), Z, "segment", error)]
    return spark.createDataFrame(rows, "segment string, customers bigint, silhouette double, low double, high double")


def sweep_k(spark: SparkSession, tables_dir: str, ks=range(2, 9), restarts: int = 10, seed: int = 42, sample: int | None = None) -> DataFrame:
    """Elbow data: best-of-restarts inertia and Euclidean silhouette for each k.

    All k x restarts fits advance together, one pass per round; the silhouettes
    of all k share one pass of distances, exact unless ``sample`` bounds the customers scored.
    """
    points = scaled_points(quantile_scores(spark, tables_dir).scored)
    best = kmeans.fit(points, Z, ks=tuple(ks), restarts=restarts, seed=seed)
    labelled = points.select(
        "customer_id", *Z, *[kmeans.nearest(Z, best[k].centroids)["cluster"].alias(f"k{k}") for k in ks]
    )
    sil = silhouettes(labelled, Z, [f"k{k}" for k in ks], sample=sample)
    rows = [(k, float(best[k].inertia), best[k].rounds) for k in ks]
    fits = spark.createDataFrame(rows, "k int, inertia double, rounds int")
    which = spark.createDataFrame([(i, k) for i, k in enumerate(ks)], "which int, k int")
    return (
        fits.join(which, "k")
        .join(sil, "which")
        .select("k", "inertia", "silhouette", "sampled", "rounds")
        .orderBy("k")
    )
