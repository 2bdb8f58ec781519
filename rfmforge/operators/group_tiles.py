"""Equal-count tiles inside many groups at once, exact however large one group is.

A window per group would put a group with most of the rows into one task.
Instead all orderings of all groups are range-partitioned together, so that a
large group spans many partitions and a partition holds many small groups.  Row
counts per partition say in which partition each tile begins; only those
partitions are numbered, and a row's tile follows from comparing its own key
with the few keys at which the tiles of its group begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, NTILE, SCORE_BINS
from ..functions.columns import score_cell, segment_label
from .joins import join_small
from .metrics import calendar_days
from .scoring import persisted

KEY_TYPE = "decimal(38,2)"


def _key(value: Column, tie: str) -> Column:
    """Sorts by ``value``, nulls last, then by ``tie``; equal for all orderings in type."""
    return F.struct(value.isNull().alias("missing"), F.coalesce(value.cast(KEY_TYPE), F.lit(0).cast(KEY_TYPE)).alias("value"), F.col(tie).alias("tie"))


def tile_beginnings(rows: DataFrame, group: str, orderings: dict[str, Column], tie: str = "customer_id", tiles: int = SCORE_BINS) -> DataFrame:
    """(``group``, one column per ordering): the keys at which tiles 2, 3, … of each group begin.

    ``rows`` must be unique on ``group`` and ``tie``.
    """
    listed = F.inline(F.array(*[F.struct(F.lit(name).alias("ordering"), _key(value, tie).alias("key")) for name, value in orderings.items()]))
    placed = persisted(rows.select(group, listed).repartitionByRange(group, "ordering", "key").withColumn("part", F.spark_partition_id()))
    each = [group, "ordering"]
    before = Window.partitionBy(*each).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*each, "part").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))).withColumn("all", F.sum("rows").over(Window.partitionBy(*each)))
    # The first (all % tiles) tiles hold one row more than the others.
    begins = F.transform(F.sequence(F.lit(1), F.lit(tiles - 1)), lambda t: t * F.expr(f"`all` div {tiles}") + F.least(t.cast("long"), F.col("all") % tiles))
    inside = F.filter(begins, lambda b: (b >= F.col("start")) & (b < F.col("start") + F.col("rows")))
    wanted = counts.select(*each, "part", F.transform(inside, lambda b: b - F.col("start") + 1).alias("places")).where(F.size("places") > 0)
    place = F.row_number().over(Window.partitionBy(*each, "part").orderBy("key")).cast("long")
    hits = join_small(placed, wanted, [*each, "part"], "inner").withColumn("place", place).where(F.array_contains("places", F.col("place")))
    return hits.groupBy(group).agg(*[F.array_sort(F.collect_list(F.when(F.col("ordering") == name, F.col("key")))).alias(name) for name in orderings])


def with_group_tiles(rows: DataFrame, group: str, orderings: dict[str, Column], tie: str = "customer_id", tiles: int = SCORE_BINS) -> DataFrame:
    """Add a column per ordering: the row's tile (from 1) within its group, as SQL ``NTILE`` assigns it.

    ``orderings`` maps a new column to a number that sorts ascending with nulls
    last; ties go by ``tie``.  A row's tiles depend on its own group only.
    """
    begins = tile_beginnings(rows, group, {f"_{name}": value for name, value in orderings.items()}, tie, tiles)
    joined = join_small(rows, begins, group)

    def tile(name: str, value: Column) -> Column:
        # A group of one row has no second tile, and so no row in ``begins``.
        return (F.coalesce(F.size(F.filter(f"_{name}", lambda begin: begin <= _key(value, tie))), F.lit(0)) + 1).cast("int")

    return joined.withColumns({name: tile(name, value) for name, value in orderings.items()}).drop(*begins.columns[1:])


def score_within_groups(rfm: DataFrame, group: str) -> DataFrame:
    """Tile scores, score code and segment of customers, each scored among its group's customers only.

    ``rfm`` has ``group``, customer_id, recency_days, frequency_orders and
    monetary_value; its other columns stay.
    """
    orderings = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency_orders"), "m_score": F.col("monetary_value")}
    scored = with_group_tiles(persisted(rfm), group, orderings)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.withColumns({"rfm_cell": score_cell(r, f, m), "segment": segment_label(NTILE.rules, r, f, m)})


def group_metrics(clean: DataFrame, group: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """SQL-profile metrics per ``group`` and customer: recency_days, frequency_orders and monetary_value."""
    invoices = clean.groupBy(group, "customer_id", "invoice_no").agg(F.sum("line_total").alias("spend"), F.max("invoice_ts").alias("last"))
    totals = invoices.groupBy(group, "customer_id").agg(F.count("*").alias("frequency_orders"), F.sum("spend").alias("spend"), F.max("last").alias("last"))
    return totals.select(group, "customer_id", calendar_days("last", as_of).alias("recency_days"), "frequency_orders", F.round("spend", 2).cast("decimal(38,2)").alias("monetary_value"))
