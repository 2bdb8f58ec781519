"""Who will buy again soon?"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.returns import fit_returns, forecast_error, return_chances, return_features
from ..operators.history import midnight
from ..session import shared_work_dir
from ..sinks.versioned import new_run_id, write_run
from .lines import clean_lines_quantile

log = logging.getLogger(__name__)
WINDOW = 90
PERIODS = 5


def save_return_model(spark: SparkSession, tables_dir: str, until: dt.date, model_dir: str, days: int = WINDOW, periods: int = PERIODS) -> str:
    """Learn from the last ``periods`` windows of ``days`` that ended by ``until``; return the stored model's path."""
    seen = clean_lines_quantile(spark, tables_dir).where(F.col("invoice_ts") < midnight(until))
    known = return_features(seen, until - dt.timedelta(days=days), periods, days).persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{model_dir.rstrip('/')}/model={new_run_id()}"
    fit_returns(known).save(path)
    known.unpersist()
    return path


def forecast_returns(spark: SparkSession, tables_dir: str, model_path: str, score_date: dt.date, days: int = WINDOW) -> DataFrame:
    """Every customer known by ``score_date``, the chance of a purchase in the next ``days``, and whether there was one.

    A model can score any later date, without being fitted again, for the ``days`` it was fitted with.
    """
    customers = return_features(clean_lines_quantile(spark, tables_dir), score_date, 1, days)
    return return_chances(PipelineModel.load(model_path), customers).select("customer_id", "probability", "returned")


def customer_return_forecast(spark: SparkSession, tables_dir: str, score_date: dt.date = dt.date(2023, 10, 1), out_dir: str | None = None) -> DataFrame:
    """Fit a model on the time before ``score_date`` and forecast who buys in the 90 days from then on.

    The model, the forecast and its error are stored under ``out_dir`` (default: the shared
    work folder).  The error counts only if the lines reach to the end of the 90 days.
    """
    folder = (out_dir or shared_work_dir(spark, "rfmforge", "returns")).rstrip("/")
    model = save_return_model(spark, tables_dir, score_date, f"{folder}/models")
    scored = forecast_returns(spark, tables_dir, model, score_date)
    forecast = spark.read.schema(scored.schema).parquet(write_run(scored, f"{folder}/forecasts"))
    error = forecast_error(forecast).withColumn("score_date", F.lit(score_date))
    path = write_run(error, f"{folder}/errors")
    log.info("error of the forecast for %s: %s", score_date, spark.read.schema(error.schema).parquet(path).first())
    return forecast
