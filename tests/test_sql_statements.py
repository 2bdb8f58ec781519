"""Each query with a SQL statement of what it returns must match DuckDB on the same tables.

The statements live next to the query code; DuckDB runs them over views named
like the tables, and rows are compared as multisets after normalising types.
"""

from __future__ import annotations

import os

import pytest

import compare
from rfmforge.plans import customers, customers_sql, lines, lines_sql, segments, segments_sql

CASES = {
    "scan_invoice_lines": (lines.scan_lines, lines_sql.SCAN_INVOICE_LINES_SQL),
    "line_totals": (lines.line_totals, lines_sql.LINE_TOTALS_SQL),
    "clean_lines_ntile": (lines.clean_lines_ntile, lines_sql.CLEAN_LINES_NTILE_SQL),
    "clean_lines_quantile": (lines.clean_lines_quantile, lines_sql.CLEAN_LINES_QUANTILE_SQL),
    "cleaning_funnel": (lines.cleaning_funnel, lines_sql.CLEANING_FUNNEL_SQL),
    "customer_rfm_ntile": (customers.customer_rfm_ntile, customers_sql.CUSTOMER_RFM_NTILE_SQL),
    "customer_rfm_quantile": (customers.customer_rfm_quantile, customers_sql.CUSTOMER_RFM_QUANTILE_SQL),
    "score_customers_ntile": (customers.score_customers_ntile, customers_sql.SCORE_CUSTOMERS_NTILE_SQL),
    "score_customers_quantile": (customers.score_customers_quantile, customers_sql.SCORE_CUSTOMERS_QUANTILE_SQL),
    "dataset_profile": (customers.dataset_profile, customers_sql.DATASET_PROFILE_SQL),
    "ntile_segment_report": (segments.ntile_segment_report, segments_sql.NTILE_SEGMENT_REPORT_SQL),
    "quantile_segment_report": (segments.quantile_segment_report, segments_sql.QUANTILE_SEGMENT_REPORT_SQL),
    "segment_migration": (segments.segment_migration, segments_sql.SEGMENT_MIGRATION_SQL),
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    query, sql = CASES[name]
    df = query(spark, tables)
    got = [tuple(r) for r in df.collect()]
    names, want = compare.duckdb_rows(sql, tables)
    assert df.columns == names
    assert compare.same(got, want), compare.diff(got, want)


@pytest.mark.parametrize("name", ["score_customers_ntile", "score_customers_quantile", "quantile_segment_report"])
def test_matches_sql_statement_at_larger_scale(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.01")
    query, sql = CASES[name]
    got = [tuple(r) for r in query(spark, tables).collect()]
    _, want = compare.duckdb_rows(sql, tables)
    assert compare.same(got, want), compare.diff(got, want)
