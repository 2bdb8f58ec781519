"""Setting cancelled units against earlier sales, latest sale first.

Sales and cancellations of one product by one customer work like a pile: a sale
adds its units on top, a cancellation takes units off.  So a unit is kept if the
pile never again sinks below it, which running sums and minima tell without
following single units.  Cancelled units that find the pile empty match no sale.

All lines of one customer and product are put in order together, which moves
each line once.  For customers with very many lines, the running values are
taken within days first and then carried from day to day, so that no task orders
more than one day of such a customer's lines of one product, or one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["customer_id", "stock_code"]
DAY = [*PRODUCT, "day"]
ORDER = ["at", "cancels", "invoice_no"]


def _change() -> Column:
    """What a row adds to its pile."""
    return F.when(F.col("cancels"), -F.col("units")).otherwise(F.col("units"))


def _earlier_days(value: Column, newest_first: bool = False) -> Column:
    """An aggregate over a product's days before this one, or after it."""
    day = F.col("day").desc() if newest_first else F.col("day")
    return value.over(Window.partitionBy(*PRODUCT).orderBy(day).rowsBetween(Window.unboundedPreceding, -1))


def settle_cancellations(moves: DataFrame, crowded: Sequence[str] = ()) -> DataFrame:
    """``moves`` with ``settled``: a sale's cancelled units, or the units a cancellation took from sales.

    Needs customer_id, stock_code, at (time), invoice_no, cancels (boolean) and
    units (above zero), all without nulls, and keeps other columns.  A
    cancellation can take from sales at its own time; of sales at one time the
    greatest invoice_no goes first.  ``crowded`` names the few customers with too
    many rows for one task.
    """
    if not crowded:
        return _settled_at_once(moves)
    many = F.col("customer_id").isin(*crowded)
    return _settled_at_once(moves.where(~many)).unionByName(_settled_by_day(moves.where(many)))


def _settled_at_once(moves: DataFrame) -> DataFrame:
    own = Window.partitionBy(*PRODUCT)
    so_far = own.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    before = own.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    onwards = own.orderBy(*map(F.desc, ORDER)).rowsBetween(Window.unboundedPreceding, 0)
    summed = moves.withColumn("sum", F.sum(_change()).over(so_far)).withColumn("low", F.least(F.lit(0), F.min("sum").over(before)))
    # The plain sum falls below its earlier lowest value by exactly the units that match no sale.
    missing = F.least("low", "sum")
    piled = summed.withColumns({"pile": F.col("sum") - missing, "unmatched": F.col("low") - missing})
    taken = F.least(F.col("units"), F.col("pile") - F.min("pile").over(onwards))
    settled = F.when(F.col("cancels"), F.col("units") - F.col("unmatched")).otherwise(taken)
    return piled.select(*moves.columns, settled.cast("bigint").alias("settled"))


def _settled_by_day(moves: DataFrame) -> DataFrame:
    so_far = Window.partitionBy(*DAY).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*DAY).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    daily = moves.withColumn("day", F.to_date("at")).withColumn("sum", F.sum(_change()).over(so_far)).withColumn("low", F.min("sum").over(before))

    days = daily.groupBy(*DAY).agg(F.sum(_change()).alias("total"), F.min("sum").alias("lowest"))
    days = days.withColumn("start", F.coalesce(_earlier_days(F.sum("total")), F.lit(0)))
    # The plain sum falls below its earlier lowest value by exactly the units that match no sale.
    days = days.select(*DAY, "start", F.least(F.lit(0), _earlier_days(F.min(F.col("start") + F.col("lowest")))).alias("missing"))
    missing_before = F.least("missing", F.col("start") + F.col("low"))
    missing = F.least("missing", F.col("start") + F.col("low"), F.col("start") + F.col("sum"))
    piled = daily.join(days, DAY).withColumns({"pile": F.col("start") + F.col("sum") - missing, "unmatched": missing_before - missing}).drop("sum", "low", "start", "missing")

    later_days = piled.groupBy(*DAY).agg(F.min("pile").alias("lowest"))
    later_days = later_days.select(*DAY, _earlier_days(F.min("lowest"), newest_first=True).alias("later"))
    onwards = Window.partitionBy(*DAY).orderBy(*map(F.desc, ORDER)).rowsBetween(Window.unboundedPreceding, 0)
    sinks_to = F.least(F.col("rest_of_day"), F.col("later"))
    taken = F.least(F.col("units"), F.col("pile") - sinks_to)
    settled = F.when(F.col("cancels"), F.col("units") - F.col("unmatched")).otherwise(taken)
    low = piled.withColumn("rest_of_day", F.min("pile").over(onwards)).join(later_days, DAY)
    return low.select(*moves.columns, settled.cast("bigint").alias("settled"))
