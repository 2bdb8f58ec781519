"""Exact global ranks without a single-partition window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` sends every row to one
task.  Instead, each ordering gets range buckets:

1. Sample the sort keys once and freeze bucket boundaries as literals.  The
   customer number is the last sort key, so boundaries split even a value
   shared by a third of all customers.
2. Count the rows of every bucket (one small aggregate for all orderings)
   and turn the counts into cumulative offsets on the driver; there are at
   most a few hundred buckets.
3. rank = offset of the bucket + ``row_number()`` inside the bucket.

Buckets hold about ``rows_per_bucket`` rows each, so work per task is
bounded however many customers there are.  Because boundaries are literals,
re-running a stage after a lost executor gives the same buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 512
SAMPLES_PER_BUCKET = 64
SAMPLE_SEED = 20240101


@dataclass(frozen=True)
class OrderKey:
    """One sort key: a column, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _normalized(keys: list[OrderKey], tie: str) -> list[Column]:
    """Null-free columns whose ascending lexicographic order is the requested order."""
    out: list[Column] = []
    for key in keys:
        col = F.col(key.column)
        out.append(F.when(col.isNull(), 1 if key.nulls_last else 0).otherwise(0 if key.nulls_last else 1))
        value = -col if key.descending else col
        out.append(F.coalesce(value, F.lit(0)))
    out.append(F.col(tie))
    return out


def _less_than(cols: list[Column], bound: tuple) -> Column:
    """Lexicographic ``cols < bound``."""
    expr = None
    for col, value in reversed(list(zip(cols, bound))):
        lit = F.lit(value)
        expr = (col < lit) if expr is None else ((col < lit) | ((col == lit) & expr))
    return expr


def _bucket_of(cols: list[Column], bounds: list[tuple], lo: int, hi: int) -> Column:
    """Bucket index in [lo, hi] by binary search over the frozen boundaries."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(_less_than(cols, bounds[mid]), _bucket_of(cols, bounds, lo, mid)).otherwise(
        _bucket_of(cols, bounds, mid + 1, hi)
    )


@dataclass
class _Ordering:
    name: str
    keys: list[OrderKey]
    cols: list[Column]
    bucket: Column
    counts: list[int]
    offsets: list[int]


class GlobalRanks:
    """Exact 1..n ranks of the rows of ``df`` under one or more orderings.

    ``df`` is read several times (count, sample, bucket counts); persist it
    first.  Rows must be unique on the tie column (the customer number).
    """

    def __init__(
        self,
        df: DataFrame,
        orderings: dict[str, list[OrderKey]],
        tie: str = "customer_id",
        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
        n: int | None = None,
    ):
        self.tie = tie
        self.n = df.count() if n is None else n
        per_bucket = max(rows_per_bucket, math.ceil(self.n / MAX_BUCKETS), 1)
        self.buckets = max(1, math.ceil(self.n / per_bucket))
        cols = {name: _normalized(keys, tie) for name, keys in orderings.items()}
        bounds = self._sample_bounds(df, cols) if self.buckets > 1 else {name: [] for name in orderings}
        bucket_cols = {
            name: (_bucket_of(cols[name], bounds[name], 0, len(bounds[name])) if bounds[name] else F.lit(0))
            for name in orderings
        }
        if self.buckets > 1:
            counts = self._bucket_counts(df, bucket_cols)
        else:
            # One bucket holds every row: its count is n, no pass needed.
            counts = {(name, 0): self.n for name in orderings}
        self.orderings: dict[str, _Ordering] = {}
        for name, keys in orderings.items():
            size = len(bounds[name]) + 1
            per = [counts.get((name, b), 0) for b in range(size)]
            offs = [0]
            for c in per[:-1]:
                offs.append(offs[-1] + c)
            self.orderings[name] = _Ordering(name, keys, cols[name], bucket_cols[name], per, offs)

    def _sample_bounds(self, df: DataFrame, cols: dict[str, list[Column]]) -> dict[str, list[tuple]]:
        fraction = min(1.0, SAMPLES_PER_BUCKET * self.buckets / max(self.n, 1))
        names = list(cols)
        sample = (
            df.sample(withReplacement=False, fraction=fraction, seed=SAMPLE_SEED)
            .select(*[F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols[name])]).alias(name) for name in names])
            .collect()
        )
        bounds: dict[str, list[tuple]] = {}
        for name in names:
            keys = sorted(tuple(row[name]) for row in sample)
            if len(keys) < self.buckets:
                bounds[name] = []
                continue
            picked = []
            for b in range(1, self.buckets):
                candidate = keys[(b * len(keys)) // self.buckets]
                if not picked or candidate > picked[-1]:
                    picked.append(candidate)
            bounds[name] = picked
        return bounds

    @staticmethod
    def _bucket_counts(df: DataFrame, bucket_cols: dict[str, Column]) -> dict[tuple[str, int], int]:
        pairs = F.inline(
            F.array(*[F.struct(F.lit(name).alias("ordering"), col.alias("bucket")) for name, col in bucket_cols.items()])
        )
        rows = df.select(pairs).groupBy("ordering", "bucket").count().collect()
        return {(r["ordering"], int(r["bucket"])): int(r["count"]) for r in rows}

    def bucket(self, name: str) -> Column:
        """The bucket index of a row under one ordering."""
        return self.orderings[name].bucket

    def rank(self, name: str) -> Column:
        """Window expression giving the exact 1-based rank under one ordering.

        The rank column must be added with ``with_rank`` (it needs the bucket
        column to partition the window).
        """
        ordering = self.orderings[name]
        offsets = F.array(*[F.lit(o).cast("long") for o in ordering.offsets])
        window = Window.partitionBy(F.col(f"_bucket_{name}")).orderBy(*ordering.cols)
        return F.element_at(offsets, F.col(f"_bucket_{name}") + 1) + F.row_number().over(window)

    def with_rank(self, df: DataFrame, name: str, rank_col: str) -> DataFrame:
        """Add the exact rank under ``name`` as ``rank_col``."""
        staged = df.withColumn(f"_bucket_{name}", self.bucket(name))
        return staged.withColumn(rank_col, self.rank(name).cast("long")).drop(f"_bucket_{name}")

    def values_at(self, df: DataFrame, requests: dict[str, tuple[str, list[int]]]) -> dict[str, dict[int, str]]:
        """Values of one column at 0-based positions, for several orderings in one job.

        ``requests`` maps an ordering name to (column, positions); values come
        back as text so orderings over columns of different types share a pass.
        """
        parts = []
        wanted_by: dict[str, dict[tuple[int, int], list[int]]] = {}
        for name, (column, positions) in requests.items():
            wanted = self._locate(name, positions)
            wanted_by[name] = wanted
            parts.append(
                self._ranked_hits(df, name, wanted).select(
                    F.lit(name).alias("_ordering"), "_bucket", "_local", F.col(column).cast("string").alias("_value")
                )
            )
        out: dict[str, dict[int, str]] = {name: {} for name in requests}
        for row in reduce(DataFrame.unionByName, parts).collect():
            for pos in wanted_by[row["_ordering"]][(int(row["_bucket"]), int(row["_local"]))]:
                out[row["_ordering"]][pos] = row["_value"]
        return out

    def bins(self, df: DataFrame, starts: dict[str, list[int]]) -> dict[str, Column]:
        """Bin (from 1) of a row under each ordering, where bin i + 2 starts at 0-based position ``starts[i]``.

        Only the keys at those positions are looked up, in one job.  A row's
        bin then follows from comparing its own key with them, so adding it
        needs neither a shuffle nor a rank of every row.
        """
        parts, wanted_by = [], {}
        for name, positions in starts.items():
            wanted_by[name] = self._locate(name, [p for p in positions if p < self.n])
            if wanted_by[name]:
                keys = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(self.orderings[name].cols)])
                parts.append(self._ranked_hits(df, name, wanted_by[name]).select("_bucket", "_local", keys.alias(f"_key_{name}")))
        found: dict[str, dict[int, tuple]] = {name: {} for name in starts}
        if parts:
            for row in reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).collect():
                name = next(n for n in starts if f"_key_{n}" in row and row[f"_key_{n}"] is not None)
                for position in wanted_by[name][(int(row["_bucket"]), int(row["_local"]))]:
                    found[name][position] = tuple(row[f"_key_{name}"])
        bounds = {name: [found[name][p] for p in sorted(positions) if p < self.n] for name, positions in starts.items()}
        return {name: _bucket_of(self.orderings[name].cols, keys, 0, len(keys)) + 1 for name, keys in bounds.items()}

    def _locate(self, name: str, positions: list[int]) -> dict[tuple[int, int], list[int]]:
        """(bucket, 1-based place inside it) of each wanted 0-based position."""
        ordering = self.orderings[name]
        wanted: dict[tuple[int, int], list[int]] = {}
        for pos in sorted(set(positions)):
            if pos < 0 or pos >= self.n:
                raise IndexError(f"position {pos} outside 0..{self.n - 1}")
            b = max(i for i, off in enumerate(ordering.offsets) if off <= pos and ordering.counts[i] > 0)
            wanted.setdefault((b, pos - ordering.offsets[b] + 1), []).append(pos)
        return wanted

    def _ranked_hits(self, df: DataFrame, name: str, wanted: dict[tuple[int, int], list[int]]) -> DataFrame:
        """Rows at the wanted (bucket, place) pairs; only the buckets holding them are sorted."""
        ordering = self.orderings[name]
        target_buckets = sorted({b for b, _ in wanted})
        window = Window.partitionBy("_bucket").orderBy(*ordering.cols)
        hit = reduce(
            lambda acc, cond: acc | cond,
            [(F.col("_bucket") == b) & (F.col("_local") == local) for b, local in wanted],
        )
        return (
            df.withColumn("_bucket", ordering.bucket)
            .filter(F.col("_bucket").isin(target_buckets))
            .withColumn("_local", F.row_number().over(window))
            .filter(hit)
        )

    def rows_at(self, df: DataFrame, name: str, positions: list[int], columns: list[str]) -> dict[int, dict]:
        """Rows at the given 0-based positions of one ordering (order statistics).

        Only the buckets holding a wanted position are ranked, so this reads
        all rows once but sorts only a few buckets.
        """
        wanted = self._locate(name, positions)
        rows = self._ranked_hits(df, name, wanted).select("_bucket", "_local", *columns).collect()
        out: dict[int, dict] = {}
        for row in rows:
            for pos in wanted[(int(row["_bucket"]), int(row["_local"]))]:
                out[pos] = {c: row[c] for c in columns}
        return out
