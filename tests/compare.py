"""Helpers to compare a Spark result with the SQL statement of what it returns, run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "export_files", "segment_playbook", "playbook_revisions", "lineitem", "orders", "part")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", format(value.normalize(), "f") if value == value.to_integral_value() else str(value.normalize()))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", repr(round(value, 9)))
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def normalized(rows) -> Counter:
    out = Counter()
    for row in rows:
        out[tuple(_norm(v) for v in row)] += 1
    return out


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"


def same(spark_rows, sql_rows) -> bool:
    return normalized(spark_rows) == normalized(sql_rows)
