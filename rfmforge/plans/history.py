"""Jobs that follow customers through time: past segments, returns, outcomes and cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import integer_customer_id, round_money, round_ratio
from ..operators.history import actions_at, customer_states, midnight, month_starts, segment_history
from ..operators.joins import join_small
from ..session import shared_work_dir
from ..sinks.versioned import newest_partitions, write_run
from ..sources.tables import read_table
from .lines import clean_lines_ntile, clean_lines_quantile

HISTORY = "customer_id string, recency_days int, frequency_orders long, monetary_value decimal(38,2), rfm_cell string, segment string, action string, owner_team string, as_of date"


def normalized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL-style clean lines with one spelling per customer number."""
    return clean_lines_ntile(spark, tables_dir).withColumn("customer_id", integer_customer_id(F.col("customer_id")))


def _percent(part: Column, whole: Column) -> Column:
    return round_ratio(part * 100, whole, 2, half_even=False)


def write_history(spark: SparkSession, tables_dir: str, history_dir: str, dates: list[dt.date]) -> None:
    """Compute the segments of all customers as of each of ``dates`` and add them to the table in ``history_dir``.

    The table is divided by as_of.  Readers then see the new rows of these dates;
    all other dates stay as they are.
    """
    seen = normalized_lines(spark, tables_dir).where(F.col("invoice_ts") < midnight(max(dates)))
    actions = actions_at(read_table(spark, tables_dir, "playbook_revisions"), dates)
    rows = join_small(segment_history(seen, dates), actions, ["as_of", "segment"])
    columns = [field.split()[0] for field in HISTORY.split(", ")]
    write_run(rows.select(columns).hint("rebalance", "as_of"), history_dir, partition_by=("as_of",))


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The table of ``write_history``: for each as_of, the rows that were written last."""
    newest = newest_partitions(spark, history_dir, "as_of")
    if not newest:
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).option("basePath", history_dir).parquet(*newest).drop("run")


def monthly_segment_history(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2024, 1, 1), history_dir: str | None = None) -> DataFrame:
    """Segment of every customer at every month start, with the action in force for that segment then."""
    folder = history_dir or shared_work_dir(spark, "rfmforge", "segment-history")
    dates = month_starts(first, last)
    write_history(spark, tables_dir, folder, dates)
    columns = ["as_of", *(field.split()[0] for field in HISTORY.split(", ")[:-1])]
    return read_history(spark, folder).where(F.col("as_of").isin(dates)).select(columns)


def segment_retention_curve(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2023, 12, 1), until: dt.date = dt.date(2024, 1, 1), windows: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Share of each segment's customers who buy again within so many days of a month start.

    A month start counts for a window only if the whole window was observed
    (ended by ``until``): nobody is called lost before the time is up.
    """
    seen = normalized_lines(spark, tables_dir).where(F.col("invoice_ts") < midnight(until))
    scored = segment_history(seen, month_starts(first, last))
    waits = scored.withColumn("days", F.explode(F.array(*map(F.lit, windows)))).withColumn("end", F.date_add("as_of", F.col("days")))
    observed = waits.where(F.col("end") <= F.lit(until))
    back = F.col("next_purchase") < F.col("end").cast("timestamp_ntz")
    sums = observed.groupBy("segment", "days").agg(F.count("*").alias("customers"), F.count_if(back).alias("returned"))
    return sums.withColumn("return_pct", _percent(F.col("returned"), F.col("customers")))


def segment_outcomes(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2023, 7, 1), until: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """What became of each segment: who came back between ``as_of`` and ``until``, and what they spent."""
    lines = normalized_lines(spark, tables_dir).where(F.col("invoice_ts") < midnight(until))
    then = segment_history(lines.where(F.col("invoice_ts") < midnight(as_of)), [as_of]).select("customer_id", "segment", "monetary_value")
    later = lines.where(F.col("invoice_ts") >= midnight(as_of)).groupBy("customer_id", "invoice_no").agg(F.sum("line_total").alias("spend"))
    later = later.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("spend").alias("spend"))
    sums = then.join(later, "customer_id", "left").groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("monetary_value").cast("decimal(38,2)").alias("earlier_revenue"),
        F.count("orders").alias("returning_customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("later_orders"),
        round_money(F.coalesce(F.sum("spend"), F.lit(0)), half_even=False).alias("later_revenue"),
    )
    rate = _percent(F.col("returning_customers"), F.col("customers")).alias("return_rate_pct")
    return sums.select("segment", "customers", "earlier_revenue", "returning_customers", rate, "later_orders", "later_revenue")


def cohort_value_report(spark: SparkSession, tables_dir: str, until: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """For the customers won in each month: how many still buy, and what they have spent so far, month by month."""
    lines = clean_lines_quantile(spark, tables_dir).where(F.col("invoice_ts") < midnight(until))
    months = lines.groupBy("customer_id", F.trunc("invoice_ts", "month").alias("month")).agg(F.sum("line_total").alias("spend"))
    won = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = months.join(won, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("active_customers"), F.sum("spend").alias("spend"))
    final = F.trunc(F.lit(until - dt.timedelta(days=1)), "month")
    # One row per pair of months is left, so a window over a cohort is short.
    grid = won.groupBy("cohort").agg(F.count("*").alias("customers")).withColumn("month", F.explode(F.sequence("cohort", final, F.expr("interval 1 month"))))
    so_far = F.sum(F.coalesce("spend", F.lit(0))).over(Window.partitionBy("cohort").orderBy("month"))
    units = (so_far * 10**7).cast("decimal(38,0)")
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("month_number"),
        "customers",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        round_money(F.coalesce("spend", F.lit(0)), half_even=True).alias("revenue"),
        round_ratio(units, F.col("customers") * 10**7, 2, half_even=True).alias("value_per_customer"),
    )
