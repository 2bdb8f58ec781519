"""Nearest neighbours by cosine through a tree of k-means clusters.

The tree is fitted on a bounded sample, then every vector is filed in one of
its leaves.  A query visits leaves best bin first: a priority queue holds the
tree's nodes by their closeness to the query.  How many leaves a query visits
is calibrated: some queries are first answered exactly, and the visits widen
until the tree finds the wanted share of those answers.

Equal vectors are filed once, with their smallest ids, which is all that a
query's nearest neighbours can need of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

SHARD_ROWS = 20_000


@dataclass
class ClusterTree:
    """Node i has unit centre ``centres[i]`` and the nodes ``children[i]`` below it; leaves have none."""

    centres: np.ndarray
    children: list[list[int]]

    def leaves_of(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector, going down to the closest centre."""
        leaf, todo = np.zeros(len(units), np.int64), [(0, np.arange(len(units)))]
        while todo:
            node, rows = todo.pop()
            below = np.array(self.children[node])
            if not len(below):
                leaf[rows] = node
            elif len(rows):
                closest = np.argmax(units[rows] @ self.centres[below].T, axis=1)
                todo += [(int(child), rows[closest == i]) for i, child in enumerate(below)]
        return leaf

    def visits(self, unit: np.ndarray, most: int | None = None) -> list[int]:
        """Leaves in best-bin-first order, ``most`` at most."""
        queue, order = [(0.0, 0)], []
        while queue and (most is None or len(order) < most):
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if below:
                for distance, child in zip((1 - self.centres[below] @ unit).tolist(), below, strict=True):
                    heapq.heappush(queue, (distance, child))
            else:
                order.append(node)
        return order


def fit_tree(sample: np.ndarray, rows: int, leaf_rows: int, branches: int = 8, rounds: int = 8, seed: int = 7) -> ClusterTree:
    """Hierarchical k-means over unit vectors that stand for ``rows`` rows, down to about ``leaf_rows`` a leaf."""
    random = np.random.default_rng(seed)
    tree = ClusterTree(np.zeros((1, sample.shape[1])), [[]])
    centres, todo = [tree.centres[0]], [(0, np.arange(len(sample)))]
    while todo:
        node, own = todo.pop()
        if len(own) * rows <= leaf_rows * len(sample) or len(own) < 2 * branches:
            continue
        points = sample[own]
        middle = points[random.choice(len(points), branches, replace=False)]
        for _ in range(rounds):
            nearest = np.argmax(points @ middle.T, axis=1)
            sums = np.zeros_like(middle)
            np.add.at(sums, nearest, points)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            middle = np.where(norms > 0, sums / np.maximum(norms, 1e-12), middle)
        nearest = np.argmax(points @ middle.T, axis=1)
        groups = [own[nearest == i] for i in range(branches)]
        if max(map(len, groups)) == len(own):
            continue
        for centre, group in zip(middle, groups, strict=True):
            if len(group):
                tree.children[node].append(len(centres))
                tree.children.append([])
                todo.append((len(centres), group))
                centres.append(centre)
    tree.centres = np.array(centres)
    return tree


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(column: str = "embedding") -> Column:
    """Whether a vector has a direction: not null or all zero, and every component finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _best(queries: np.ndarray, vectors: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, cosine) of each query's ``many`` closest vectors, ties to the earlier row."""
    rows, columns, scores = [], [], []
    norms = np.linalg.norm(vectors, axis=1)
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        cosine = part @ vectors.T / (np.linalg.norm(part, axis=1)[:, None] * norms)
        top = np.argsort(-cosine, axis=1, kind="stable")[:, :many]
        rows.append(np.repeat(np.arange(start, start + len(part)), top.shape[1]))
        columns.append(top.ravel())
        scores.append(np.take_along_axis(cosine, top, axis=1).ravel())
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(scores)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 5, recall: float = 0.97, sample: int = 20_000, leaf_rows: int | None = None, calibration: int = 200
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest found to each row where ``is_query``, itself left out.

    ``vectors`` has vec_id and embedding.  ``score`` is the cosine in double
    precision; ties go to the smaller vec_id.  Rows without a usable vector or
    an id, or with another number of components than most, take no part.
    ``sample`` bounds the vectors that fit the tree, ``calibration`` those
    queries that set the visits for the wanted ``recall``.  A leaf holds about
    ``leaf_rows`` vectors, by default eight times the root of their number, so
    that the leaves a query visits grow more slowly than the vectors.
    """
    empty = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where(usable() & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == sizes["size"])
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = rows.select("vec_id", "embedding").withColumn("place", place).where(F.col("place") <= neighbours + 1)
    distinct = stored(few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("first", F.col("ids")[0]), "vectors")
    count = distinct.count()
    fitted = distinct.orderBy(F.xxhash64("first"), "first").limit(sample).select("embedding").toArrow()
    tree = fit_tree(_units(_matrix(fitted.column("embedding"))), count, leaf_rows or int(8 * count**0.5))

    def file(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves_of(_units(_matrix(batch.column("embedding"))))))

    filed = stored(distinct.mapInArrow(file, "embedding array<float>, ids array<long>, first long, leaf long"), "filed-vectors")
    asking = stored(rows.where("asks").select("vec_id", "embedding").join(distinct.select("embedding", "first"), "embedding").select(F.col("vec_id").alias("query_id"), "first"), "queries")
    queries = filed.join(asking.select("first").distinct(), "first", "left_semi").select("first", "embedding")
    most = _calibrated_visits(filed, queries, tree, neighbours, recall, calibration)
    shards = {r["leaf"]: -(-r["n"] // SHARD_ROWS) for r in filed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}

    def probe(batches):
        for batch in batches:
            units = _units(_matrix(batch.column("embedding")))
            cells = [(i, leaf, shard) for i, unit in enumerate(units) for leaf in tree.visits(unit, most) for shard in range(shards.get(leaf, 0))]
            at, leaf, shard = np.array(cells, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("first").take(pa.array(at)), batch.column("embedding").take(pa.array(at)), pa.array(leaf), pa.array(shard)], ["query", "vector", "leaf", "shard"])

    def cells(batches):
        for batch in batches:
            many = np.array([shards[leaf] for leaf in batch.column("leaf").to_pylist()], np.int64)
            yield batch.append_column("shard", pa.array(batch.column("first").to_numpy() % np.maximum(1, many)))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        held = held.sort_by("first")
        query, vector, score = _best(_matrix(asked.column("vector")), _matrix(held.column("embedding")), neighbours + 1)
        return pa.table({"query": asked.column("query").take(pa.array(query)), "score": pa.array(score), "ids": held.column("ids").take(pa.array(vector))})

    probes = queries.mapInArrow(probe, "query long, vector array<float>, leaf long, shard long")
    placed = filed.mapInArrow(cells, "embedding array<float>, ids array<long>, first long, leaf long, shard long")
    found = probes.groupBy("leaf", "shard").cogroup(placed.groupBy("leaf", "shard")).applyInArrow(compare, "query long, score double, ids array<long>")
    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0]))
    each = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("vec_id")))
    near = found.withColumn("place", order).where(F.col("place") <= neighbours + 1).groupBy("query").agg(F.array_sort(F.flatten(F.collect_list(each))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, neighbours)
    answers = asking.join(near, asking["first"] == near["query"]).select("query_id", F.posexplode(others).alias("at", "near"))
    return answers.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score"))


def _calibrated_visits(filed: DataFrame, queries: DataFrame, tree: ClusterTree, neighbours: int, recall: float, calibration: int) -> int:
    """Leaves to visit so that ``calibration`` queries find the ``recall`` share of their true neighbours."""
    chosen = queries.orderBy(F.xxhash64("first", F.lit(1)), "first").limit(calibration).toArrow()
    if not chosen.num_rows:
        return 1
    asked = _matrix(chosen.column("embedding"))

    def exact(batches):
        for batch in batches:
            if batch.num_rows:
                query, vector, score = _best(asked, _matrix(batch.column("embedding")), neighbours + 1)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), batch.column("leaf").take(pa.array(vector))], ["query", "score", "leaf"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = filed.mapInArrow(exact, "query long, score double, leaf long").withColumn("place", place).where(F.col("place") <= neighbours + 1).collect()
    orders = [{leaf: at for at, leaf in enumerate(tree.visits(unit))} for unit in _units(asked)]
    # The closest vector is the query itself, which the first leaf holds; it says nothing about recall.
    needed = np.sort([orders[r["query"]][r["leaf"]] + 1 for r in true if r["place"] > 1] or [1])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])
