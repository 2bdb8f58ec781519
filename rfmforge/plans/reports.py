"""Jobs that set scored customers against countries, score codes, returns, revisions and repeated exports."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import profile as as_profile
from ..functions.columns import integer_customer_id, line_total, price_decimal, quantity_decimal, round_money, round_ratio, score_cell, segment_label
from ..operators.cleaning import with_reject_reason
from ..session import shared_work_dir
from ..sinks.versioned import write_run
from ..sources.tables import raw_invoice_lines, read_table
from .customers import customer_rfm_quantile, quantile_scores, score_customers_ntile
from .lines import clean_lines_quantile, lines_with_integer_ids

log = logging.getLogger(__name__)
UNITS = 10**7  # of the smallest part of a line total


def _percent(part: Column, whole: Column) -> Column:
    """Whole numbers as a percentage, halves to the even hundredth."""
    return round_ratio(part * 100, whole, 2, half_even=True)


def rfm_cell_distribution(spark: SparkSession, tables_dir: str, profiles: tuple[str, ...] = ("quantile", "ntile")) -> DataFrame:
    """Customers and revenue of each of the 125 score codes per profile, empty codes included."""
    digits = spark.createDataFrame(list(product(range(1, 6), repeat=3)), "r int, f int, m int")
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    parts = []
    for name in profiles:
        if name == "quantile":
            scored = quantile_scores(spark, tables_dir).scored.select(F.col("rfm_score").alias("rfm_cell"), F.col("monetary").alias("money"))
        else:
            scored = score_customers_ntile(spark, tables_dir).select("rfm_cell", F.col("monetary_value").alias("money"))
        sums = scored.groupBy("rfm_cell").agg(F.count("*").alias("customers"), F.sum("money").alias("revenue"))
        cells = digits.select(F.lit(name).alias("profile"), score_cell(r, f, m).alias("rfm_cell"), segment_label(as_profile(name).rules, r, f, m).alias("segment"))
        filled = [F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")]
        parts.append(cells.join(sums, "rfm_cell", "left").select("profile", "rfm_cell", "segment", *filled))
    return reduce(DataFrame.unionByName, parts)


def country_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per country and segment, with shares within the country.

    A customer counts in every country where it has a clean line.
    """
    kept = with_reject_reason(raw_invoice_lines(spark, tables_dir), "quantile").where("reason is null")
    total = line_total(quantity_decimal(F.col("quantity")), price_decimal(F.col("unit_price")))
    spent = kept.groupBy("country", integer_customer_id(F.col("customer_id")).alias("customer_id")).agg(F.sum(total).alias("spend"))
    segments = quantile_scores(spark, tables_dir).scored.select("customer_id", "segment")
    sums = spent.join(segments, "customer_id").groupBy("country", "segment").agg(F.count("*").alias("customers"), F.sum("spend").alias("spend"))
    country = Window.partitionBy("country")
    units = (F.col("spend") * UNITS).cast("decimal(38,0)")
    return sums.select(
        "country",
        "segment",
        "customers",
        _percent(F.col("customers"), F.sum("customers").over(country)).cast("double").alias("customer_share_pct"),
        round_money(F.col("spend"), half_even=True).alias("revenue"),
        _percent(units, F.sum(units).over(country)).cast("double").alias("revenue_share_pct"),
    )


def unscored_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer that quantile scoring leaves out, with the first reason that applies.

    The list is written under ``out_dir`` (default: the shared work folder) and
    read back; the number of customers per reason goes to the log.
    """
    everyone = lines_with_integer_ids(spark, tables_dir).groupBy("customer_id").agg(F.count("*").alias("raw_lines"))
    clean = clean_lines_quantile(spark, tables_dir).groupBy("customer_id").agg(F.count("*").alias("clean_lines"))
    metrics = customer_rfm_quantile(spark, tables_dir).select("customer_id", "recency", F.col("monetary").cast("decimal(38,2)").alias("monetary"))
    reason = F.when(F.col("clean_lines").isNull(), "no_clean_line").when(F.col("monetary") <= 0, "no_spend").when(F.col("recency").isNull(), "no_purchase_time")
    known = everyone.join(clean, "customer_id", "left").join(metrics, "customer_id", "left").withColumn("reason", reason)
    left_out = known.where("reason is not null").select("customer_id", "reason", "raw_lines", F.coalesce("clean_lines", F.lit(0)).cast("bigint").alias("clean_lines"), "monetary")
    path = write_run(left_out, out_dir or shared_work_dir(spark, "rfmforge", "unscored"))
    written = spark.read.schema(left_out.schema).parquet(path)
    for row in written.groupBy("reason").count().orderBy("reason").collect():
        log.info("customers not scored, %s: %d", row["reason"], row["count"])
    return written


def drop_reexported_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines with each invoice kept only from the last export that carried it."""
    raw = raw_invoice_lines(spark, tables_dir)
    return lines_of_last_exports(raw).unionByName(raw.where("invoice_no is null"))


def lines_of_last_exports(raw: DataFrame) -> DataFrame:
    """The lines of ``raw`` that have an invoice and come from the last export that carried it."""
    last = raw.where("invoice_no is not null").groupBy("invoice_no").agg(F.max(F.struct("loaded_at", "source_file")).alias("last"))
    last = last.select("invoice_no", "last.source_file")
    return raw.join(last, ["invoice_no", "source_file"], "left_semi").select(raw.columns)


def net_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's gross spend, refunds and what is left; a null segment holds returns of nobody scored."""
    scored = quantile_scores(spark, tables_dir).scored.select("customer_id", "segment", "monetary")
    sales = clean_lines_quantile(spark, tables_dir).select("invoice_no", "customer_id").distinct()
    owners = sales.join(scored, "customer_id").groupBy("invoice_no").agg(F.min(F.struct("customer_id", "segment")).alias("owner"))
    returned = read_table(spark, tables_dir, "returned_goods").select("sale_invoice_no", "refund_cents")
    back = returned.join(owners, returned["sale_invoice_no"] == owners["invoice_no"], "left").groupBy(F.col("owner.segment").alias("segment"))
    back = back.agg(F.count("*").alias("returned_items"), F.sum("refund_cents").alias("cents"))
    gross = scored.groupBy("segment").agg(F.count("*").alias("total_customers"), F.sum("monetary").alias("gross"))
    both = gross.withColumnRenamed("segment", "own").join(back, F.col("own").eqNullSafe(F.col("segment")), "full")
    amount = F.coalesce(F.col("gross"), F.lit(0)).cast("decimal(38,2)")
    cents = F.coalesce(F.col("cents"), F.lit(0)).cast("decimal(30,0)")
    refunds = (cents / 100).cast("decimal(38,2)")
    return both.select(
        F.coalesce("own", "segment").alias("segment"),
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        amount.alias("gross_revenue"),
        F.coalesce("returned_items", F.lit(0)).cast("bigint").alias("returned_items"),
        refunds.alias("refunds"),
        (amount - refunds).cast("decimal(38,2)").alias("net_revenue"),
        _percent(cents, (F.col("gross") * 100).cast("decimal(38,0)")).cast("decimal(38,2)").alias("refund_rate_pct"),
    )


def segment_playbook_history(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2022, 9, 1)) -> DataFrame:
    """Each segment's revision in force at the start of ``as_of``; nulls where there was none yet."""
    revisions = read_table(spark, tables_dir, "playbook_revisions")
    fields = ("revised_at", "revision_id", "action", "owner_team", "priority")
    before = F.col("revised_at") < F.lit(as_of.isoformat()).cast("timestamp_ntz")
    latest = revisions.groupBy("segment").agg(F.max(F.when(before, F.struct(*fields))).alias("last"))
    return latest.select("segment", "last.action", "last.owner_team", "last.priority", "last.revised_at")
