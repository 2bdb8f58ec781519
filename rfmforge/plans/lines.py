"""Jobs over invoice lines: typed scan, cleaning steps, funnel and quarantine.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing runs until the caller acts on it, except the quarantine
job, which writes its side table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PROFILES
from ..functions.columns import line_total, price_decimal
from ..operators import cleaning
from ..session import shared_work_dir
from ..sinks.versioned import write_run
from ..sources.tables import raw_invoice_lines, scan_invoice_lines


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines in transaction columns and types, no row dropped."""
    return scan_invoice_lines(spark, tables_dir)


def lines_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that carry a customer number."""
    return cleaning.drop_anonymous_lines(scan_invoice_lines(spark, tables_dir))


def lines_with_integer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a customer, customer numbers rewritten as integer text."""
    return cleaning.normalize_customer_ids(lines_with_customer(spark, tables_dir))


def lines_without_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose invoice does not start with 'C'; a missing invoice becomes 'nan' and stays."""
    return cleaning.drop_cancelled_invoices(scan_invoice_lines(spark, tables_dir), keep_null=True)


def positive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with positive quantity and unit price."""
    return cleaning.keep_positive_lines(scan_invoice_lines(spark, tables_dir))


def clean_lines(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    """Clean lines of one profile."""
    return cleaning.clean_lines(scan_invoice_lines(spark, tables_dir), profile)


def clean_lines_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script-style cleaning with integer-text customer numbers."""
    return clean_lines(spark, tables_dir, "quantile")


def clean_lines_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL-style cleaning, customer numbers as stored."""
    return clean_lines(spark, tables_dir, "ntile")


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's exact quantity * price, negative and zero totals included."""
    raw = raw_invoice_lines(spark, tables_dir)
    price = price_decimal(F.col("unit_price"))
    return raw.select(
        "invoice_no",
        "stock_code",
        F.col("quantity").cast("bigint").alias("quantity"),
        price.alias("unit_price"),
        line_total(F.col("quantity"), price).alias("line_total"),
    )


def cleaning_funnel(spark: SparkSession, tables_dir: str, profiles: tuple[str, ...] = ("quantile", "ntile")) -> DataFrame:
    """Cleaning funnel counts, one block of measures per profile."""
    raw = raw_invoice_lines(spark, tables_dir)
    return cleaning.cleaning_funnels(raw, profiles)


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None, profiles: tuple[str, ...] = tuple(PROFILES)) -> DataFrame:
    """Write every line removed by any of the profiles' cleaning, with its first broken rule, and read it back.

    The side table is written as a new committed run under ``out_dir``
    (default: the session's shared checkpoint folder).
    """
    raw = raw_invoice_lines(spark, tables_dir)
    rejected = cleaning.rejected_lines_of(raw, profiles)
    target = out_dir or shared_work_dir(spark, "rfmforge", "quarantine")
    # Partitioned by profile and reason on write, without a shuffle: a reason
    # can hold an eighth of all lines, so it must not be funnelled into one task.
    path = write_run(rejected, target, "parquet", partition_by=("profile", "reason"))
    # With no line removed there is no file to take the schema from.
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)
