"""What is left of each sale after later cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import has_customer, integer_customer_id, is_cancellation, line_total, positive, price_decimal, quantity_decimal, round_money, round_ratio
from ..operators.cancellations import settle_cancellations
from ..session import shared_work_dir
from ..sinks.versioned import write_run
from ..sources.tables import raw_invoice_lines
from .reports import lines_of_last_exports

MOVES = "customer_id string, invoice_no string, stock_code string, at timestamp_ntz, units bigint, revenue decimal(38,7), settled bigint"
UNITS = 10**7  # of the smallest part of a line total
CROWDED = 1_000_000  # lines of a customer from which they are settled day by day


def write_settled_moves(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Settle every cancellation and write the outcome as a new run under ``out_dir``; return its path.

    ``part=sales`` has one row per customer, invoice and product, with its
    cancelled units in ``settled``.  ``part=unmatched`` has the cancellations that
    asked for more units than earlier sales had left, with the units found.
    """
    cancels = is_cancellation(F.col("invoice_no"))
    quantity, price = quantity_decimal(F.col("quantity")), price_decimal(F.col("unit_price"))
    known = F.col("invoice_no").isNotNull() & F.col("invoice_ts").isNotNull() & has_customer(F.col("customer_id"))
    moved = known & F.when(cancels, quantity < 0).otherwise(positive(quantity) & positive(price))
    customer = integer_customer_id(F.col("customer_id")).alias("customer_id")
    raw = raw_invoice_lines(spark, tables_dir)
    crowded = raw.where(moved).groupBy(customer).count().where(F.col("count") > CROWDED).collect()
    lines = lines_of_last_exports(raw).where(moved).select(
        customer,
        "invoice_no",
        "source_file",
        "stock_code",
        cancels.alias("cancels"),
        F.abs("quantity").alias("units"),
        F.col("invoice_ts").alias("at"),
        line_total(quantity, price).alias("line_total"),
    )
    # A sale counts from its first line on; each time of a cancellation stands for itself.
    own_time = F.when(F.col("cancels"), F.col("at")).alias("own_time")
    # All lines of an invoice have one source_file here; they already lie together by the two.
    moves = lines.groupBy("customer_id", "invoice_no", "source_file", "stock_code", "cancels", own_time).agg(
        F.min("at").alias("at"), F.sum("units").alias("units"), F.sum("line_total").cast("decimal(38,7)").alias("revenue")
    )
    settled = settle_cancellations(moves.drop("own_time", "source_file"), [r["customer_id"] for r in crowded])
    told = settled.where(~F.col("cancels") | (F.col("settled") < F.col("units")))
    part = F.when(F.col("cancels"), "unmatched").otherwise("sales").alias("part")
    return write_run(told.select(*[field.split()[0] for field in MOVES.split(", ")], part), out_dir, partition_by=("part",))


def read_settled_moves(spark: SparkSession, path: str, part: str) -> DataFrame:
    """The ``sales`` or the ``unmatched`` cancellations of a run of ``write_settled_moves``."""
    return spark.read.schema(f"{MOVES}, part string").parquet(path).where(F.col("part") == part).drop("part")


def sales_after_cancellations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sale of a product with its revenue before and after cancellations.

    Cancellations that match no sale are kept beside the sales (``write_settled_moves``).
    """
    path = write_settled_moves(spark, tables_dir, out_dir or shared_work_dir(spark, "rfmforge", "cancellations"))
    kept = (F.col("revenue") * UNITS).cast("decimal(38,0)") * (F.col("units") - F.col("settled"))
    return read_settled_moves(spark, path, "sales").select(
        "customer_id",
        "invoice_no",
        "stock_code",
        "units",
        round_money(F.col("revenue"), half_even=True).alias("revenue"),
        F.col("settled").alias("cancelled_units"),
        round_ratio(kept, F.col("units").cast("decimal(20,0)") * UNITS, 2, half_even=True).alias("kept_revenue"),
    )
