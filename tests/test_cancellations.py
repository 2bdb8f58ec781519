"""Cancelled units set against sales, compared with taking them one cancellation at a time."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from rfmforge.operators.cancellations import settle_cancellations
from rfmforge.plans import cancellations, reports

CENT = Decimal("0.01")


def plain_settlement(rows) -> tuple[dict, int]:
    """Sales by key as [time, units, revenue, cancelled], and the units that match no sale."""
    sales, cancelled = {}, []
    for r in rows:
        if r["invoice_no"] is None or r["invoice_ts"] is None or not r["customer_id"]:
            continue
        customer = str(int(float(r["customer_id"])))
        if r["invoice_no"].startswith("C"):
            if r["quantity"] < 0:
                cancelled.append((r["invoice_ts"], customer, r["stock_code"], -r["quantity"]))
        elif r["quantity"] > 0 and not math.isnan(r["unit_price"]) and round(r["unit_price"], 4) > 0:
            sale = sales.setdefault((customer, r["invoice_no"], r["stock_code"]), [r["invoice_ts"], 0, Decimal(0), 0])
            sale[0] = min(sale[0], r["invoice_ts"])
            sale[1] += r["quantity"]
            sale[2] += r["quantity"] * Decimal(repr(r["unit_price"])).quantize(Decimal("0.0001"))
    own = defaultdict(list)
    for (customer, invoice, product), sale in sales.items():
        own[customer, product].append((sale[0], invoice, sale))
    unmatched = 0
    for at, customer, product, units in sorted(cancelled):
        for when, _, sale in sorted(own[customer, product], key=lambda s: s[:2], reverse=True):
            if when <= at:
                taken = min(units, sale[1] - sale[3])
                sale[3] += taken
                units -= taken
        unmatched += units
    return sales, unmatched


def compared(spark, folder: str, out: str) -> tuple[dict, int]:
    """Check the job against ``plain_settlement``; return its kept revenues and the unmatched units."""
    sales, unmatched = plain_settlement(reports.drop_reexported_invoices(spark, folder).collect())
    path = cancellations.write_settled_moves(spark, folder, out)
    left = cancellations.read_settled_moves(spark, path, "unmatched").agg(F.sum(F.col("units") - F.col("settled"))).first()[0]
    assert (left or 0) == unmatched
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cancellations.sales_after_cancellations(spark, folder, out).collect()}
    want = {
        key: (units, money.quantize(CENT, ROUND_HALF_EVEN), gone, (money * (units - gone) / units).quantize(CENT, ROUND_HALF_EVEN))
        for key, (_, units, money, gone) in sales.items()
    }
    assert got == want
    return {key: row[3] for key, row in got.items()}, unmatched


def test_tables_match_one_by_one(spark, odd, tmp_path):
    kept, unmatched = compared(spark, odd, str(tmp_path))
    assert kept and unmatched


def test_crowded_customers_settle_alike_and_others_move_once(spark):
    """Made-up sales and cancellations of two customers, settled day by day for none, one or both of them."""
    drawn = [F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)) for seed, n in enumerate((2, 3, 200, 3, 9))]
    moves = spark.range(600).select(
        drawn[0].cast("string").alias("customer_id"),
        drawn[1].cast("string").alias("stock_code"),
        F.timestamp_add("HOUR", drawn[2], F.lit("2023-01-01").cast("timestamp_ntz")).alias("at"),
        F.col("id").cast("string").alias("invoice_no"),
        (drawn[3] == 0).alias("cancels"),
        (1 + drawn[4]).alias("units"),
    )
    settled = settle_cancellations(moves)
    want = sorted(settled.collect())
    assert any(0 < r["settled"] < r["units"] for r in want)
    assert all(sorted(settle_cancellations(moves, crowded).collect()) == want for crowded in (["1"], ["0", "1"]))
    assert settled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_crowded_days_and_ties(spark, odd, tmp_path):
    """Few products, customers and times, so that sales and cancellations meet often, within and across days."""
    table = spark.read.parquet(f"{odd}/invoice_lines.parquet").where("invoice_no is not null").limit(3000)

    def draw(n: int, seed: int):
        return F.pmod(F.xxhash64("invoice_no", "stock_code", "quantity", "description", F.lit(seed)), F.lit(n))

    crowded = table.withColumns(
        {
            "customer_id": draw(3, 1).cast("string"),
            "invoice_ts": F.timestamp_add("HOUR", 8 * draw(60, 2), F.lit("2023-01-01").cast("timestamp_ntz")),
            "quantity": F.when(draw(5, 3) < 2, -1 - draw(9, 4)).otherwise(1 + draw(5, 4)),
            "invoice_no": F.concat(F.when(draw(5, 3) < 2, "C").otherwise(""), draw(500, 6).cast("string")),
            "stock_code": draw(4, 5).cast("string"),
            "source_file": F.lit("one"),
        }
    )
    crowded.write.parquet(f"{tmp_path}/a/invoice_lines.parquet")
    kept, unmatched = compared(spark, f"{tmp_path}/a", f"{tmp_path}/out")
    assert unmatched
    # One more cancellation never raises what is kept of any sale.
    written = spark.read.parquet(f"{tmp_path}/a/invoice_lines.parquet")
    late = written.where("quantity < 0").limit(1).withColumns({"invoice_no": F.lit("C-late"), "quantity": F.lit(-40).cast("long")})
    written.unionByName(late).write.parquet(f"{tmp_path}/b/invoice_lines.parquet")
    less, _ = compared(spark, f"{tmp_path}/b", f"{tmp_path}/out")
    assert all(less[key] <= value for key, value in kept.items())
