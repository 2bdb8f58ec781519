"""Products bought together, and recommendations from them.

The counts of all pairs of products form one table, as large as the catalogue
needs however many baskets there are.  Long baskets are cut into chunks whose
pairs are spread over tasks, and pair counts are combined before they are
shuffled, so neither one basket nor one popular product is a single task's work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 200  # products
PRODUCTS = 1_000  # candidate products in a block
CUSTOMERS = 20_000  # in a shard


def bought_together(items: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(owned, stock_code, together): in how many baskets two products meet, in both directions.

    ``items`` has basket and stock_code; repeated rows change nothing.
    """
    baskets = items.distinct().groupBy("basket").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    starts = F.sequence(F.lit(1), F.size("codes"), F.lit(chunk))
    chunks = baskets.select("basket", F.transform(starts, lambda s: F.slice("codes", s, chunk)).alias("chunks"))
    left = chunks.select("basket", F.posexplode("chunks").alias("i", "left"), "chunks")
    pairs = left.select("basket", "i", "left", F.explode(F.slice("chunks", F.col("i") + 1, F.size("chunks"))).alias("right"))
    spread = pairs.repartition(F.xxhash64("basket", "left", "right"))
    met = spread.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")
    counts = met.groupBy("a", "b").agg(F.count("*").alias("together"))
    ways = F.array(F.struct(F.col("a").alias("owned"), F.col("b").alias("stock_code"), "together"), F.struct(F.col("b").alias("owned"), F.col("a").alias("stock_code"), "together"))
    return counts.select(F.inline(ways))


def _numbered(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct texts in order, and the place of each row's text among them; no text becomes a Python object."""
    coded = pa.concat_arrays(column.chunks).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy()]


def recommend(owned: DataFrame, together: DataFrame, many: int = 5) -> DataFrame:
    """(customer_id, rank, stock_code, score): the ``many`` best products that a customer doesn't own.

    ``owned`` has customer_id and stock_code.  A product's score adds up how
    often it meets each owned product; products that meet none are left out, and ties go
    by stock_code.  Shards of customers meet blocks of candidate products, each
    of limited size; a task adds up the scores of one block and keeps the best.
    """
    people = owned.distinct().groupBy("customer_id").agg(F.collect_list("stock_code").alias("codes"))
    blocks = -(-together.select("stock_code").distinct().count() // PRODUCTS) or 1
    shards = -(-people.count() // CUSTOMERS) or 1
    asked = people.withColumns({"shard": F.pmod(F.xxhash64("customer_id"), F.lit(shards)), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))})
    offered = together.withColumns({"block": F.pmod(F.xxhash64("stock_code"), F.lit(blocks)), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})

    def best(people: pa.Table, pairs: pa.Table) -> pa.Table:
        found: list[tuple[str, str, int]] = []
        if people.num_rows and pairs.num_rows:
            keys, key_of = _numbered(pairs.column("owned"))
            names, product = _numbered(pairs.column("stock_code"))
            order = np.argsort(key_of, kind="stable")
            product, together = product[order], pairs.column("together").to_numpy()[order]
            starts = np.searchsorted(key_of[order], np.arange(len(keys) + 1))
            codes = people.column("codes").combine_chunks()
            ends = np.cumsum(pc.list_value_length(codes).to_numpy())
            rows, places = (pc.fill_null(pc.index_in(codes.flatten(), known), -1).to_numpy() for known in (keys, names))
            for customer, own in zip(people.column("customer_id").to_pylist(), np.split(np.arange(ends[-1]), ends[:-1]), strict=True):
                scores = np.zeros(len(names), np.int64)
                for row in rows[own][rows[own] >= 0]:
                    met = slice(starts[row], starts[row + 1])
                    scores[product[met]] += together[met]
                scores[places[own][places[own] >= 0]] = 0
                top = np.argsort(-scores, kind="stable")[:many]
                found += [(customer, names[i].as_py(), int(scores[i])) for i in top.tolist() if scores[i] > 0]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({"customer_id": pa.array(columns[0], pa.string()), "stock_code": pa.array(columns[1], pa.string()), "score": pa.array(columns[2], pa.int64())})

    scored = asked.groupBy("shard", "block").cogroup(offered.groupBy("shard", "block")).applyInArrow(best, "customer_id string, stock_code string, score long")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= many).select("customer_id", "rank", "stock_code", "score")
