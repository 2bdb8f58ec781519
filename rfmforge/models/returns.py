"""Chance of a customer's return, by logistic regression on recency, frequency and spend."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.history import customer_states

FEATURES = ["recency", "orders", "spend", "recent_orders"]


def return_features(clean: DataFrame, last: dt.date, periods: int, days: int) -> DataFrame:
    """What was known of every customer on ``last`` and on ``periods`` - 1 earlier dates, ``days`` apart.

    Columns: as_of, customer_id, the features, and whether the customer bought
    within ``days`` from as_of on.  Features use only lines before as_of.
    """
    dates = [last - dt.timedelta(days=days * i) for i in range(periods + 1)]
    # A customer has one row per date since the first purchase.
    earlier = F.lag("frequency_orders", 1, 0).over(Window.partitionBy("customer_id").orderBy("as_of"))
    states = customer_states(clean, dates).withColumn("recent", F.col("frequency_orders") - earlier)
    measures = ("recency_days", "frequency_orders", "monetary_value", "recent")
    logs = [F.log1p(F.col(measure).cast("double")).alias(feature) for measure, feature in zip(measures, FEATURES, strict=True)]
    back = F.col("next_purchase") < F.date_add("as_of", days).cast("timestamp_ntz")
    return states.where(F.col("as_of") > F.lit(min(dates))).select("as_of", "customer_id", *logs, F.coalesce(back, F.lit(False)).alias("returned"))


def fit_returns(known: DataFrame) -> PipelineModel:
    """A model of ``returned`` by the features; both outcomes need not occur, but some row must."""
    if known.isEmpty():
        raise ValueError("no customer has an outcome to learn from")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(known.withColumn("label", F.col("returned").cast("double")))
    return PipelineModel([assembler, LogisticRegression(regParam=0.001, tol=1e-8).fit(rows)])


def return_chances(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """``customers`` with the ``probability`` of a return."""
    scored = model.transform(customers)
    return scored.select(*[c for c in customers.columns if c not in FEATURES], vector_to_array("probability")[1].alias("probability"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Customers, mean squared error, and the error of giving everyone the average chance."""
    hit = F.col("returned").cast("double")
    return forecast.agg(F.count("*").alias("customers"), F.avg((F.col("probability") - hit) ** 2).alias("squared_error"), F.var_pop(hit).alias("error_of_average"))
