"""Mean silhouette per label with guaranteed bounds, at a cost linear in the number of points.

Points are gathered into small cubes.  The mean distance from a point to the
members of a cube is at least its distance d to their centre, and at most
sqrt(d^2 + v), where v is their mean squared distance from that centre (both by
Jensen's inequality).  Far cubes are so known almost exactly, and cubes of equal
points exactly.  The cubes shrink until the bounds are as close as asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS_PER_BLOCK = 50_000
CELLS_PER_BLOCK = 10_000
ROWS_AT_ONCE = 128
EQUAL = 1e-12  # distances up to here are rounding noise between equal points


def _cells(points: DataFrame, features: list[str], label: str, width: float) -> DataFrame:
    """Centre, size and mean squared distance from the centre of each label's points in each cube."""
    cube = [F.floor(F.col(f) / F.lit(width)).alias(f"c{i}") for i, f in enumerate(features)]
    spread = sum((F.var_pop(f) for f in features), F.lit(0.0))
    return points.groupBy(F.col(label).alias("label"), *cube).agg(*[F.avg(f).alias(f) for f in features], F.count("*").alias("n"), spread.alias("spread"))


def _distance_sums(features: list[str], labels: list):
    """Least and greatest sum of distances from each point to each label's points, for one block of cells."""

    def run(points: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        own, centres = points[features].to_numpy(float), cells[features].to_numpy(float)
        members = (cells["label"].to_numpy()[:, None] == np.array(labels, dtype=object)) * cells["n"].to_numpy(float)[:, None]
        spread = cells["spread"].to_numpy(float)
        low, high = np.zeros((len(own), len(labels))), np.zeros((len(own), len(labels)))
        for start in range(0, len(own), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            squares = sum((own[part, f, None] - centres[:, f]) ** 2 for f in range(len(features)))
            for sums, distances in ((low, np.sqrt(squares)), (high, np.sqrt(squares + spread))):
                sums[part] = np.where(distances > EQUAL, distances, 0.0) @ members
        return pd.DataFrame({"id": points["id"], "label": points["label"], "low": list(low), "high": list(high)})

    return run


def _score(own: Column, other: Column) -> Column:
    """Silhouette of mean distances to a point's own and nearest other label."""
    top = F.greatest(own, other)
    return F.when(top == 0, 0.0).otherwise((other - own) / top)


def _each(blocks: int) -> Column:
    """One row for every block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _one_of(hashed: Column, blocks: int) -> Column:
    """The block of a row, of the same type as in ``_each``: Spark sends equal keys of different types to different tasks."""
    return F.pmod(hashed, F.lit(blocks)).cast("int")


def _bounds(points: DataFrame, cells: DataFrame, features: list[str], label: str, key: str, sizes: dict) -> DataFrame:
    """(label, low, high): bounds of every point's silhouette."""
    labels = list(sizes)
    point_blocks, cell_blocks = math.ceil(sum(sizes.values()) / POINTS_PER_BLOCK), math.ceil(cells.count() / CELLS_PER_BLOCK)
    left = points.select(F.xxhash64(key).alias("id"), F.col(label).alias("label"), *features)
    left = left.withColumn("p", _one_of(F.col("id"), point_blocks)).withColumn("c", _each(cell_blocks))
    right = cells.withColumn("c", _one_of(F.xxhash64(*features), cell_blocks)).withColumn("p", _each(point_blocks))
    kind = points.schema[label].dataType.simpleString()
    sums = left.groupBy("p", "c").cogroup(right.groupBy("p", "c")).applyInPandas(_distance_sums(features, labels), f"id long, label {kind}, low array<double>, high array<double>")
    if cell_blocks > 1:
        added = [F.array(*[F.sum(F.col(name)[i]) for i in range(len(labels))]).alias(name) for name in ("low", "high")]
        sums = sums.groupBy("id", "label").agg(*added)

    def own_mean(name: str) -> Column:
        return F.coalesce(*[F.when(F.col("label") == value, F.col(name)[i] / max(1, n - 1)) for i, (value, n) in enumerate(sizes.items())])

    def other_mean(name: str) -> Column:
        means = [F.when(F.col("label") != value, F.col(name)[i] / n) for i, (value, n) in enumerate(sizes.items())]
        return F.least(*means)

    alone = F.col("label").isin([value for value, n in sizes.items() if n == 1])
    low, high = _score(own_mean("high"), other_mean("low")), _score(own_mean("low"), other_mean("high"))
    return sums.select("label", F.when(alone, 0.0).otherwise(low).alias("low"), F.when(alone, 0.0).otherwise(high).alias("high"))


def separation(points: DataFrame, features: list[str], label: str, error: float = 0.02, key: str = "customer_id", width: float = 0.5) -> list[tuple]:
    """(label, points, low, high) for each label and, with a null label, for all points.

    The mean silhouette surely lies between ``low`` and ``high``, which are at
    most ``error`` apart.  ``width`` is the first size of the cubes.  ``points`` is
    read several times, so persist it; ``key`` tells its rows apart.  Labels must
    not be null, and there must be two or more.
    """
    sizes = {r[0]: r[1] for r in points.groupBy(label).count().orderBy(label).collect()}
    if len(sizes) < 2:
        raise ValueError(f"silhouette needs at least two labels in {label}, found {len(sizes)}")
    while True:
        cells = _cells(points, features, label, width).persist()
        sums = _bounds(points, cells, features, label, key, sizes).groupBy("label").agg(F.sum("low"), F.sum("high")).collect()
        cells.unpersist()
        rows = [(value, sizes[value], low / sizes[value], high / sizes[value]) for value, low, high in sums]
        everyone = sum(sizes.values())
        rows.append((None, everyone, sum(r[1] * r[2] for r in rows) / everyone, sum(r[1] * r[3] for r in rows) / everyone))
        widest = max(high - low for _, _, low, high in rows)
        if widest <= error:
            return rows
        # The distance between the bounds falls with the square of the width.
        width *= min(0.7, 0.9 * math.sqrt(error / widest))
