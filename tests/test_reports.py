"""Country, score code, returns, playbook and left-out customer reports, checked in pandas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from rfmforge.plans import customers, lines, reports, segments
from rfmforge.sources.tables import read_table


def test_cells_add_up_to_the_segment_reports(spark, small):
    cells = reports.rfm_cell_distribution(spark, small).toPandas()
    assert len(cells) == 250
    sums = cells.groupby(["profile", "segment"])[["customers", "revenue"]].sum()
    for row in segments.quantile_segment_report(spark, small).collect():
        assert sums.loc[("quantile", row["segment"]), "customers"] == row[1]
    assert sums.loc["ntile", "customers"].sum() == customers.score_customers_ntile(spark, small).count()


def test_country_shares(spark, small):
    report = reports.country_segment_report(spark, small).toPandas()
    for _, own in report.groupby("country", dropna=False):
        assert own["customer_share_pct"].sum() == pytest.approx(100, abs=0.05)
        assert own["revenue_share_pct"].sum() == pytest.approx(100, abs=0.05)
    scored = customers.score_customers_quantile(spark, small).toPandas()["customer_id"]
    clean = lines.clean_lines_quantile(spark, small).toPandas()
    spent = clean[clean["customer_id"].isin(set(scored))]["line_total"].sum()
    assert abs(report["revenue"].sum() - spent) < Decimal("0.01") * len(report)


@pytest.mark.parametrize("table", ["small", "odd"])
def test_everyone_is_scored_or_listed(spark, table, request):
    folder = request.getfixturevalue(table)
    out = reports.unscored_customers(spark, folder).toPandas()
    scored = set(customers.score_customers_quantile(spark, folder).toPandas()["customer_id"])
    everyone = set(lines.lines_with_integer_ids(spark, folder).toPandas()["customer_id"])
    assert scored.isdisjoint(out["customer_id"]) and scored | set(out["customer_id"]) == everyone
    assert ((out["clean_lines"] == 0) == (out["reason"] == "no_clean_line")).all()


def test_last_export_of_each_invoice(spark, odd):
    raw = read_table(spark, odd, "invoice_lines").toPandas()
    got = reports.drop_reexported_invoices(spark, odd).toPandas()
    newest: dict[str, tuple] = {}
    for invoice, loaded, file in zip(raw["invoice_no"], raw["loaded_at"], raw["source_file"], strict=True):
        if invoice is not None:
            newest[invoice] = max(newest.get(invoice, (loaded, file)), (loaded, file))
    want = [i is None or newest[i][1] == f for i, f in zip(raw["invoice_no"], raw["source_file"], strict=True)]
    pd.testing.assert_series_equal(
        got["description"].fillna("").sort_values(ignore_index=True), raw[want]["description"].fillna("").sort_values(ignore_index=True)
    )


def test_returns_add_up(spark, small):
    report = reports.net_revenue_report(spark, small).toPandas()
    returned = read_table(spark, small, "returned_goods").toPandas()
    assert report["returned_items"].sum() == len(returned)
    assert int(report["refunds"].sum() * 100) == int(returned["refund_cents"].sum())
    assert report["total_customers"].sum() == customers.score_customers_quantile(spark, small).count()


def test_playbook_as_of_a_date(spark, small):
    revisions = read_table(spark, small, "playbook_revisions").toPandas()
    got = reports.segment_playbook_history(spark, small).toPandas().set_index("segment")
    assert set(got.index) == set(revisions["segment"])
    for segment, own in revisions.groupby("segment"):
        own = own[own["revised_at"] < dt.datetime(2022, 9, 1)].sort_values(["revised_at", "revision_id"])
        assert got.at[segment, "action"] == (own["action"].iloc[-1] if len(own) else None)


EXPORT_ROW = "file_path string, sheet string, row_number long, invoice string, stock_code string, description string, quantity string, invoice_date string, price string, customer_id string, country string"


def test_quarantine_of_nothing(spark, small, tmp_path):
    one = read_table(spark, small, "invoice_lines").where("customer_id is not null and invoice_no rlike '^[0-9]' and quantity > 0 and unit_price > 0")
    one.limit(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    assert lines.quarantine_rejected_lines(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
