"""Vectors of whole numbers, and comparing queries with all of them block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

QUERIES = 20_000  # in a block
LEAST_ROWS, MOST_ROWS = 4_000, 60_000  # vectors in a shard
EXACT = 2.0**53  # floating-point sums of whole numbers are exact up to here


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """(vec_id, numbers, *others): every component x as floor(``scale`` * x), one row per vec_id.

    Rows take no part if vec_id or any of ``others`` is null, if the vector is
    null or holds a null or non-finite component, or if it has another number of
    components than most.  Of rows that share a vec_id, the one with the smallest
    vector stays.  The result is stored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.dropna(subset=["vec_id", "embedding", *others]).where(finite)
    sizes = given.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = given.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(numbers.alias("numbers"), *others).alias("row"))
    return stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row of floats per vector; see ``products`` for when they are exact."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers, exact as long as they fit into 64 bits."""
    if len(vectors) and np.abs(vectors).max() * np.abs(query).sum() >= EXACT:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    return (vectors @ query).astype(np.int64)


def in_blocks(queries: DataFrame, vectors: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(block of queries, shard of vectors)`` for every block and shard; both have a unique vec_id.

    Every task holds one block and one shard, both of limited size.  A block
    takes many queries, so that vectors are copied seldom.
    """
    held = vectors.count()
    blocks = -(-queries.count() // QUERIES) or 1
    shards = -(-held // min(MOST_ROWS, max(LEAST_ROWS, held // 24))) or 1

    def dealt(rows: DataFrame, own: str, many: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("block", "shard")
    return asked.cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy("block", "shard")).applyInArrow(compare, schema)
