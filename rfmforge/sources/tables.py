"""Scans of the landed tables.

Tables are Parquet datasets under one folder, one dataset per table name.
Every reader selects only the columns its caller needs, so Spark prunes the
scan and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import line_total, price_decimal, quantity_decimal

TRANSACTION_COLUMNS = ("invoice_no", "customer_id", "invoice_ts", "quantity", "unit_price", "line_total")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a named Parquet table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def to_transactions(raw: DataFrame, *others: str) -> DataFrame:
    """Typed transaction columns of raw invoice lines, one row per input row; ``others`` stay as they are.

    quantity becomes decimal(12,3); the double price is rounded to 4 places
    as decimal(19,4), NaN becoming null; line_total is their exact product.
    """
    quantity = quantity_decimal(F.col("quantity"))
    price = price_decimal(F.col("unit_price"))
    return raw.select(
        F.col("invoice_no").cast("string").alias("invoice_no"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("invoice_ts").cast("timestamp_ntz").alias("invoice_ts"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        line_total(quantity, price).alias("line_total"),
        *others,
    )


def scan_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed invoice line table in transaction columns and types; no row dropped."""
    return to_transactions(read_table(spark, tables_dir, "invoice_lines"))


def raw_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed invoice line table exactly as stored."""
    return read_table(spark, tables_dir, "invoice_lines")
