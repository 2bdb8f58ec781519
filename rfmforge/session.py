"""Spark session settings and the shared working folder.

Jobs that write side tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``; nothing falls back to a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rfmforge", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC session time, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if the cluster names one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared checkpoint folder; fails when none is configured."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder (for example on HDFS or object storage)"
        )
    return "/".join([base.rstrip("/"), *parts])
