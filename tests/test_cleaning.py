"""Cleaning rules on hand-built invoice lines, including awkward values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from rfmforge.operators import cleaning
from rfmforge.sources.tables import to_transactions

RAW_SCHEMA = "invoice_no string, customer_id string, invoice_ts timestamp, quantity bigint, unit_price double"
T = dt.datetime(2011, 5, 1, 10, 30)

# Made-up invoice lines covering every cleaning rule.
ROWS = [
    ("1001", "12345.0", T, 2, 1.25),  # kept; id rewritten to 12345
    ("1001", " 12345", T, 1, 3.0),  # kept; same customer after trimming
    ("1002", None, T, 1, 1.0),  # no customer
    ("1003", "", T, 1, 1.0),  # empty customer text
    ("C1004", "777", T, 1, 1.0),  # cancellation
    ("c1005", "777", T, 1, 1.0),  # lower-case c is not a cancellation
    ("1006", "777", T, 0, 1.0),  # zero quantity
    ("1007", "777", T, -3, 1.0),  # negative quantity
    ("1008", "777", T, 1, 0.0),  # zero price
    ("1009", "777", T, 1, float("nan")),  # NaN price
    (None, "888", T, 1, 2.0),  # missing invoice: kept as 'nan' by the script profile only
    ("1010", "888", None, 1, 2.0),  # missing time is still a clean line
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_quantile_cleaning(raw):
    out = cleaning.clean_lines(to_transactions(raw), "quantile").collect()
    got = sorted((r.invoice_no, r.customer_id, r.line_total) for r in out)
    assert got == sorted(
        [
            ("1001", "12345", Decimal("2.5")),
            ("1001", "12345", Decimal("3")),
            ("c1005", "777", Decimal("1")),
            ("nan", "888", Decimal("2")),
            ("1010", "888", Decimal("2")),
        ]
    )


def test_ntile_cleaning_keeps_ids_as_stored(raw):
    out = cleaning.clean_lines(to_transactions(raw), "ntile").collect()
    got = sorted((r.invoice_no, r.customer_id) for r in out)
    assert got == sorted([("1001", "12345.0"), ("1001", " 12345"), ("c1005", "777"), ("1010", "888")])


@pytest.mark.parametrize("profile", ["quantile", "ntile"])
def test_funnel_and_quarantine_agree_with_cleaning(spark, raw, profile):
    clean = cleaning.clean_lines(to_transactions(raw), profile)
    rejected = cleaning.rejected_lines(raw.withColumn("stock_code", raw.invoice_no).withColumn("source_file", raw.invoice_no), profile)
    funnel = {r.measure: r.value for r in cleaning.cleaning_funnel(raw, profile).collect()}
    assert funnel["raw_rows"] == len(ROWS)
    assert funnel["clean_rows"] == clean.count()
    assert rejected.count() + clean.count() == len(ROWS)
    per_reason = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    for reason in cleaning.REJECT_REASONS:
        assert funnel[reason] == per_reason.get(reason, 0)


def test_reasons_follow_rule_order(spark, raw):
    reasons = {
        (r.invoice_no, r.quantity): r.reason
        for r in cleaning.rejected_lines(
            raw.withColumn("stock_code", raw.invoice_no).withColumn("source_file", raw.invoice_no), "ntile"
        ).collect()
    }
    assert reasons[("1002", 1)] == "no_customer"
    assert reasons[("C1004", 1)] == "cancelled"
    assert reasons[(None, 1)] == "cancelled"
    assert reasons[("1006", 0)] == "quantity_not_positive"
    assert reasons[("1009", 1)] == "price_not_positive"


def test_non_numeric_customer_number_stops_the_job(spark):
    bad = spark.createDataFrame([("1", "ABC", T, 1, 1.0)], RAW_SCHEMA)
    with pytest.raises(PySparkException, match="customer number is not a number"):
        cleaning.clean_lines(to_transactions(bad), "quantile").collect()


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([("1", "1", T, 3, 0.1), ("2", "1", T, 7, 1.2345)], RAW_SCHEMA)
    totals = sorted(r.line_total for r in to_transactions(df).collect())
    assert totals == [Decimal("0.3"), Decimal("8.6415")]
