"""Jobs over a directory tree of store files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions.columns import integer_customer_id, round_ratio, to_cents
from ..operators import cleaning
from ..operators.group_tiles import group_metrics, score_within_groups
from ..sources.directory import load_stores
from ..sources.tables import to_transactions


def store_directory_report(spark: SparkSession, directory: str, as_of: dt.date = DEFAULT_AS_OF, spellings: dict[str, str] | None = None) -> DataFrame:
    """Customers and revenue of each store's segments, with their percentages of the store.

    ``directory`` holds one folder per store.  Each store's customers are scored
    among themselves, so other stores never change its rows; a customer of two
    stores is scored in each.  ``spellings`` maps further header spellings to
    column names.
    """
    lines = load_stores(spark, directory, spellings).withColumn("unit_price", F.col("unit_price").cast("double"))
    return segments_by_store(to_transactions(lines, "store"), as_of)


def segments_by_store(transactions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The report of ``store_directory_report`` over transactions with a ``store``."""
    clean = cleaning.keep_clean(transactions, "ntile").withColumn("customer_id", integer_customer_id(F.col("customer_id")))
    scored = score_within_groups(group_metrics(clean, "store", as_of), "store")
    sums = scored.groupBy("store", "segment").agg(F.count("*").alias("total_customers"), F.sum("monetary_value").cast("decimal(38,2)").alias("total_revenue"))
    store = Window.partitionBy("store")
    cents = to_cents(F.col("total_revenue"))
    return sums.select(
        "store",
        "segment",
        "total_customers",
        round_ratio(F.col("total_customers") * 100, F.sum("total_customers").over(store), 2, half_even=False).alias("customer_pct"),
        "total_revenue",
        round_ratio(cents * 100, F.sum(cents).over(store), 2, half_even=False).alias("revenue_pct"),
    )
