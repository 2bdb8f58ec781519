"""Cleaning of invoice lines for the two scoring profiles.

All steps are narrow (filter and project), so a whole cleaning run fuses
into the scan stage without a shuffle.  The same ordered rule list drives
cleaning, the cleaning funnel and the quarantine of rejected lines, so the
three can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MISSING_INVOICE_TEXT, Profile, profile as as_profile
from ..functions.columns import (
    has_customer,
    integer_customer_id,
    is_cancellation,
    line_total,
    positive,
    price_decimal,
    quantity_decimal,
)
from ..sources.tables import TRANSACTION_COLUMNS

# Reasons a line is removed, in the order they are tested.
REJECT_REASONS = ("no_customer", "cancelled", "quantity_not_positive", "price_not_positive")


def drop_anonymous_lines(tx: DataFrame) -> DataFrame:
    """Lines that carry a customer number (not null, not empty text; blanks kept)."""
    return tx.filter(has_customer(F.col("customer_id")))


def normalize_customer_ids(tx: DataFrame) -> DataFrame:
    """Rewrite customer numbers as integer text ('12345.0' -> '12345'); fails on non-numbers."""
    return tx.withColumn("customer_id", integer_customer_id(F.col("customer_id")))


def drop_cancelled_invoices(tx: DataFrame, prefix: str = "C", keep_null: bool = True) -> DataFrame:
    """Drop lines of invoices starting with ``prefix`` (case matters).

    With ``keep_null`` a missing invoice number is kept and written as 'nan',
    as the script does; otherwise such lines are dropped, as the SQL does.
    """
    invoice = F.col("invoice_no")
    if keep_null:
        return tx.filter(invoice.isNull() | ~is_cancellation(invoice, prefix)).withColumn(
            "invoice_no", F.coalesce(invoice, F.lit(MISSING_INVOICE_TEXT))
        )
    return tx.filter(invoice.isNotNull() & ~is_cancellation(invoice, prefix))


def keep_positive_lines(tx: DataFrame) -> DataFrame:
    """Lines whose quantity and unit price are both above zero (nulls fail)."""
    return tx.filter(positive(F.col("quantity")) & positive(F.col("unit_price")))


def clean_lines(tx: DataFrame, profile: str | Profile) -> DataFrame:
    """Clean transaction rows for one profile, adding nothing but keeping line_total.

    ``quantile``: drop guests and cancellations (a missing invoice becomes 'nan'
    and stays), keep positive lines, normalise customer numbers.
    ``ntile``: keep lines with a customer, positive quantity and price and a
    present, non-cancelled invoice; customer numbers stay as stored.
    """
    return keep_clean(tx, profile).select(*TRANSACTION_COLUMNS)


def keep_clean(tx: DataFrame, profile: str | Profile) -> DataFrame:
    """``clean_lines`` with all columns of ``tx``.

    Customer numbers are rewritten last: text that is not a number stops the job
    only on a line that is kept.
    """
    prof = as_profile(profile)
    out = drop_cancelled_invoices(drop_anonymous_lines(tx), keep_null=prof.keep_null_invoice)
    out = keep_positive_lines(out)
    return normalize_customer_ids(out) if prof.normalize_ids else out


def reject_reason(profile: str | Profile, invoice_no: Column, customer_id: Column, quantity: Column, unit_price: Column) -> Column:
    """The first cleaning rule a line breaks, or null for a line that is kept."""
    prof = as_profile(profile)
    cancelled = is_cancellation(invoice_no)
    if not prof.keep_null_invoice:
        cancelled = invoice_no.isNull() | cancelled
    else:
        cancelled = F.coalesce(cancelled, F.lit(False))
    return (
        F.when(~has_customer(customer_id) | customer_id.isNull(), F.lit("no_customer"))
        .when(cancelled, F.lit("cancelled"))
        .when(~positive(quantity), F.lit("quantity_not_positive"))
        .when(~positive(unit_price), F.lit("price_not_positive"))
    )


def with_reject_reason(raw: DataFrame, profile: str | Profile) -> DataFrame:
    """Raw invoice lines with a ``reason`` column naming the first broken rule (null if kept)."""
    return raw.withColumn(
        "reason",
        reject_reason(
            profile,
            F.col("invoice_no"),
            F.col("customer_id"),
            quantity_decimal(F.col("quantity")),
            price_decimal(F.col("unit_price")),
        ),
    )


def rejected_lines(raw: DataFrame, profile: str | Profile) -> DataFrame:
    """Every raw line that cleaning removes, with its first broken rule."""
    return rejected_lines_of(raw, [profile])


def rejected_lines_of(raw: DataFrame, profiles) -> DataFrame:
    """Lines removed by each of several profiles, with the first broken rule, from one scan.

    A line removed by two profiles appears once per profile.
    """
    profs = [as_profile(p) for p in profiles]
    quantity = quantity_decimal(F.col("quantity"))
    price = price_decimal(F.col("unit_price"))
    verdicts = F.array(
        *[
            F.struct(
                F.lit(p.name).alias("profile"),
                reject_reason(p, F.col("invoice_no"), F.col("customer_id"), quantity, price).alias("reason"),
            )
            for p in profs
        ]
    )
    return (
        raw.select("*", F.inline(verdicts))
        .filter(F.col("reason").isNotNull())
        .select(
            "profile",
            "reason",
            "invoice_no",
            "stock_code",
            F.col("quantity").cast("bigint").alias("quantity"),
            F.col("invoice_ts").cast("timestamp_ntz").alias("invoice_ts"),
            F.col("unit_price").cast("double").alias("unit_price"),
            "customer_id",
            "source_file",
        )
    )


def cleaning_funnel(raw: DataFrame, profile: str | Profile) -> DataFrame:
    """Counts of the cleaning funnel in one pass: raw rows, drops per first reason, clean totals.

    One row per measure, in funnel order, values as decimals.
    """
    return cleaning_funnels(raw, [profile])


def _funnel_view(prof: Profile) -> Column:
    """One line as seen by one profile: first broken rule, customer, invoice and total."""
    quantity = quantity_decimal(F.col("quantity"))
    price = price_decimal(F.col("unit_price"))
    reason = reject_reason(prof, F.col("invoice_no"), F.col("customer_id"), quantity, price)
    # Only kept lines are normalised: a rejected line may hold text that is not a number.
    customer = F.when(reason.isNull(), integer_customer_id(F.col("customer_id"))) if prof.normalize_ids else F.col("customer_id")
    invoice = F.coalesce(F.col("invoice_no"), F.lit(MISSING_INVOICE_TEXT)) if prof.keep_null_invoice else F.col("invoice_no")
    return F.struct(
        F.lit(prof.name).alias("profile"),
        reason.alias("reason"),
        customer.alias("customer_id"),
        invoice.alias("invoice_no"),
        line_total(quantity, price).alias("line_total"),
    )


def cleaning_funnels(raw: DataFrame, profiles) -> DataFrame:
    """Cleaning funnels of several profiles from a single scan of the raw lines.

    Each line is projected once per profile and the counts are grouped by
    profile, so the table is read once however many profiles are compared.
    One row per (profile, measure), profiles in the given order, measures in
    funnel order, values as decimals.
    """
    profs = [as_profile(p) for p in profiles]
    staged = raw.select(F.inline(F.array(*[_funnel_view(p) for p in profs])))
    kept = F.col("reason").isNull()
    totals = staged.groupBy("profile").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
        F.count_if(kept).alias("clean_rows"),
        F.count_distinct(F.when(kept, F.col("customer_id"))).alias("customers"),
        F.count_distinct(F.when(kept, F.col("invoice_no"))).alias("invoices"),
        F.sum(F.when(kept, F.col("line_total"))).alias("revenue"),
    )
    measures = ["raw_rows", *REJECT_REASONS, "clean_rows", "customers", "invoices", "revenue"]
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ord"),
                    F.lit(m).alias("measure"),
                    F.coalesce(F.col(m).cast("decimal(38,7)"), F.lit(0).cast("decimal(38,7)")).alias("value"),
                )
                for i, m in enumerate(measures)
            ]
        )
    )
    order = F.array_position(F.array(*[F.lit(p.name) for p in profs]), F.col("profile"))
    # An empty table still reports zero counts for every profile.
    every = raw.sparkSession.createDataFrame([(p.name,) for p in profs], "profile string")
    complete = every.join(totals, "profile", "left")
    return (
        complete.select("profile", stacked)
        .orderBy(order, "ord")
        .select("profile", "measure", "value")
    )
