"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Rows lie in buckets of similar length, each with one sorted list of values per
coordinate of their directions.  A row that reaches a wanted inner product must
lie within a certain angle of the anchor, smaller for buckets of short rows; in
each coordinate this leaves a range of feasible values.  The ranges of a few focus
coordinates, the anchor's largest, are cut from the sorted lists and
intersected, and exact products verify what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .whole_vectors import in_blocks, matrix, products

BUCKET = 2_000  # rows
FOCUS = 4  # coordinates whose feasible ranges are intersected
SLACK = 1e-9  # far above rounding errors in a direction


class LengthBuckets:
    """A shard's rows by falling length, cut into buckets with sorted coordinate lists."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        lengths = np.linalg.norm(rows, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.buckets = []
        for start in range(0, len(order), BUCKET):
            own = order[start : start + BUCKET]
            directions = rows[own] / np.maximum(lengths[own], 1e-300)[:, None]
            lists = np.argsort(directions, axis=0, kind="stable")
            self.buckets.append((own, lengths[own[0]], lists, np.take_along_axis(directions, lists, axis=0)))

    def reaching(self, query: np.ndarray, least: float, bucket: int) -> np.ndarray:
        """Rows of a bucket that may have an inner product of ``least`` or more with ``query``."""
        own, longest, lists, values = self.buckets[bucket]
        length = np.linalg.norm(query)
        # Rows of length 0 have no direction; they and weak demands leave nothing to prune.
        if least <= 0 or not length:
            return own
        cosine = least / (length * longest) if longest else np.inf
        if cosine > 1 + SLACK:
            return own[:0]
        angle = np.arccos(min(1.0, cosine))
        focus = np.argsort(-np.abs(query), kind="stable")[:FOCUS]
        hits = np.zeros(len(own), np.int64)
        for coordinate in focus:
            middle = np.arccos(np.clip(query[coordinate] / length, -1, 1))
            low, high = np.cos(min(np.pi, middle + angle)) - SLACK, np.cos(max(0.0, middle - angle)) + SLACK
            first, last = np.searchsorted(values[:, coordinate], [low, high])
            hits[lists[first:last, coordinate]] += 1
        return own[hits == len(focus)]


def _best(scores: np.ndarray, ids: np.ndarray, many: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:many]


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table({name: np.concatenate(parts) for name, parts in zip(names, columns, strict=True)})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, numbers and label, as ``whole_vectors`` makes them.
    An anchor's positives are the highest-scoring other rows of its label.  For each, the
    negatives are the highest-scoring rows of other labels among those with
    ``lowest_percent`` to 100 percent of the positive's score.  Ties go to the
    smaller vec_id.  A positive without negatives has no row.
    """

    def find_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            buckets, ids, labels = LengthBuckets(matrix(held.column("numbers"))), held.column("vec_id").to_numpy(), held.column("label").to_numpy()
            for anchor, label, query in zip(asked.column("vec_id").to_pylist(), asked.column("label").to_pylist(), matrix(asked.column("numbers")), strict=True):
                rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for bucket in range(len(buckets.buckets)):
                    least = scores[-1] - 0.5 if len(rows) == positives else -np.inf
                    near = buckets.reaching(query, least, bucket)
                    near = near[(labels[near] == label) & (ids[near] != anchor)]
                    rows, scores = np.append(rows, near), np.append(scores, products(buckets.rows[near], query))
                    top = _best(scores, ids[rows], positives)
                    rows, scores = rows[top], scores[top]
                found.append((np.full(len(rows), anchor), ids[rows], scores))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            buckets, ids, labels = LengthBuckets(matrix(held.column("numbers"))), held.column("vec_id").to_numpy(), held.column("label").to_numpy()
            for anchor, label, query, chosen in zip(asked.column("vec_id").to_pylist(), asked.column("label").to_pylist(), matrix(asked.column("numbers")), asked.column("positives").to_pylist(), strict=True):
                least = min(p["positive_score"] for p in chosen) * lowest_percent / 100 - 0.5
                near = np.concatenate([buckets.reaching(query, least, bucket) for bucket in range(len(buckets.buckets))])
                near = near[labels[near] != label]
                scores = products(buckets.rows[near], query)
                for positive in chosen:
                    score = positive["positive_score"]
                    rows = np.nonzero((100 * scores >= lowest_percent * score) & (scores <= score))[0]
                    rows = rows[_best(scores[rows], ids[near[rows]], negatives)]
                    same = np.ones(len(rows), np.int64)
                    found.append((same * anchor, same * positive["positive_id"], ids[near[rows]], same * score, scores[rows]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    anchors = vectors.where(is_anchor)
    best = in_blocks(anchors, vectors, find_positives, "anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    # A share of a negative score is above that score: such positives have no negatives.
    chosen = best.withColumn("rank", rank).where((F.col("rank") <= positives) & (F.col("positive_score") >= 0))
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(chosen, "vec_id"), "anchors")
    found = in_blocks(asked, vectors, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
