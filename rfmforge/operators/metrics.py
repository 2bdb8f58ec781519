"""Per-customer recency, frequency and monetary metrics.

The distinct-invoice count is computed as a two-level aggregate: lines are
first reduced to one row per (customer, invoice) and then to one row per
customer.  Both levels combine map-side, so a customer holding a large share
of all lines (a wholesaler) is pre-aggregated in every task before anything
crosses the network, and no task ever sees that customer's raw lines alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, Profile, profile as as_profile
from ..functions.columns import round_money

MICROS_PER_DAY = 86_400_000_000


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per (customer_id, invoice_no): exact spend, first and last line time."""
    return clean.groupBy("customer_id", "invoice_no").agg(
        F.sum("line_total").alias("spend"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def customer_totals(clean: DataFrame) -> DataFrame:
    """One row per customer: distinct invoices, exact spend, first and last purchase time."""
    return totals_of_invoices(invoice_totals(clean))


def totals_of_invoices(invoices: DataFrame) -> DataFrame:
    """``customer_totals`` from rows of ``invoice_totals``."""
    return invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").alias("spend"),
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
    )


def anchor_timestamp(clean: DataFrame, time: str = "invoice_ts") -> dt.datetime | None:
    """Latest clean purchase time plus exactly one day (time of day kept); None if no time."""
    latest = clean.agg(F.max(time).alias("latest")).first()["latest"]
    if latest is None:
        return None
    return latest + dt.timedelta(days=1)


def ts_literal(value: dt.datetime | None):
    """A timestamp_ntz literal of a Python datetime, independent of any time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def elapsed_days(last: str, anchor: dt.datetime | None):
    """Whole 24-hour periods from ``last`` to the anchor time; null when either is missing."""
    micros = F.timestamp_diff("MICROSECOND", F.col(last), ts_literal(anchor))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def calendar_days(last: str, as_of: dt.date):
    """Calendar days from the date of ``last`` to ``as_of``; time of day ignored."""
    return F.datediff(F.lit(as_of), F.to_date(F.col(last))).cast("int")


def customer_rfm_quantile(clean: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """Script-profile metrics per customer: elapsed-day recency, invoices, half-even spend.

    ``anchor`` defaults to the latest clean purchase plus one day.  It is taken
    from the customers' last purchases, so the lines are read once.
    """
    totals = customer_totals(clean)
    if anchor is None:
        totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
        anchor = anchor_timestamp(totals, "last_purchase")
    return totals.select(
        "customer_id",
        elapsed_days("last_purchase", anchor).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        round_money(F.col("spend"), half_even=True).alias("monetary"),
    )


def customer_rfm_ntile(clean: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """SQL-profile metrics per stored customer number, with first and last purchase."""
    return ntile_metrics_from_totals(customer_totals(clean), as_of)


def ntile_metrics_from_totals(totals: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """SQL-profile metrics from per-customer totals (frequency, exact spend, first and last purchase)."""
    return totals.select(
        "customer_id",
        calendar_days("last_purchase", as_of).alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency_orders"),
        round_money(F.col("spend"), half_even=False).alias("monetary_value"),
        F.col("first_purchase"),
        F.col("last_purchase"),
    )


def customer_rfm(clean: DataFrame, profile: str | Profile, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The profile's raw metrics per customer."""
    prof = as_profile(profile)
    if prof.name == "quantile":
        return customer_rfm_quantile(clean)
    return customer_rfm_ntile(clean, as_of)


def keep_positive_customers(rfm: DataFrame, money: str = "monetary") -> DataFrame:
    """Customers whose rounded spend is above zero, as the script drops them before scoring."""
    return rfm.filter(F.col(money) > 0)
