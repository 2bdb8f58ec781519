"""Exact search for the highest inner products by MaxScore.

Each dimension of the vectors is a query term, and its postings are the rows'
components there.  Over a shard's rows a term can add a bounded amount to a
query's score.  Terms are taken by falling bound.  The last ones, whose bounds
together stay below the lowest score still competitive, are non-essential: no
row becomes competitive through them alone.  Only the essential postings are
traversed for all rows; the others are probed for rows that can still compete.
Shards keep their best rows, and the best of those are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .whole_vectors import in_blocks, matrix, products

PROBE = 8  # terms added between two looks at who still competes


class Postings:
    """The components of a shard's rows by dimension; rows are in the order that settles ties."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.terms = np.ascontiguousarray(rows.T)
        self.low, self.high = rows.min(axis=0), rows.max(axis=0)

    def best(self, query: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, score) of the ``many`` highest inner products with ``query``, ties to the earlier row."""
        bounds = np.maximum(np.maximum(query * self.low, query * self.high), 0)
        terms = np.argsort(-bounds, kind="stable")
        # rest[i]: the most that terms from the i-th on can add; rounding is far below one.
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0) * (1 + 1e-12)
        least = self._lowest(np.arange(min(len(self.rows), 4 * many)), query, many)
        essential = min(len(terms), int(np.searchsorted(-rest, -least, side="right")))
        chosen = terms[:essential]
        score = query[chosen] @ self.terms[chosen]
        if len(score) > many:
            least = max(least, self._lowest(np.argpartition(-score, many)[:many], query, many))
        rows = np.nonzero(score + rest[essential] >= least)[0]
        score = score[rows]
        for at in range(essential, len(terms), PROBE):
            probed = terms[at : at + PROBE]
            score = score + query[probed] @ self.terms[probed][:, rows]
            competes = score + rest[min(at + PROBE, len(terms))] >= least
            rows, score = rows[competes], score[competes]
        score = products(self.rows[rows], query)
        top = np.argsort(-score, kind="stable")[:many]
        return rows[top], score[top]

    def _lowest(self, rows: np.ndarray, query: np.ndarray, many: int) -> float:
        """A score that the ``many``-th best row reaches at least, from the scores of some rows."""
        if len(rows) < many:
            return -np.inf
        return float(np.sort(products(self.rows[rows], query))[-many])


def highest_products(vectors: DataFrame, is_query: Column, many: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``many`` highest inner products with each row where ``is_query``.

    ``vectors`` has vec_id and numbers, as ``whole_vectors`` makes them.  A
    query's own row is no candidate; ties go to the smaller vec_id.  Where there
    are fewer candidates, all are returned.
    """

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            held = held.sort_by("vec_id")
            ids, postings = held.column("vec_id").to_numpy(), Postings(matrix(held.column("numbers")))
            for query_id, query in zip(asked.column("vec_id").to_pylist(), matrix(asked.column("numbers")), strict=True):
                rows, scores = postings.best(query, many + 1)
                found["query_id"].append(np.full(len(rows), query_id))
                found["vec_id"].append(ids[rows])
                found["score"].append(scores)
        return pa.table({name: np.concatenate(parts or [np.zeros(0, np.int64)]) for name, parts in found.items()})

    best = in_blocks(vectors.where(is_query), vectors, compare, "query_id long, vec_id long, score long").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= many).select("query_id", "rank", "vec_id", "score")
