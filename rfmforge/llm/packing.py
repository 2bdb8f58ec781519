"""Best-fit packing of documents into fixed-length sequences, planned on a length histogram.

Best-fit decreasing needs only how many pieces there are of each length.  The
driver plans over those counts: a plan has a few runs per length, however many
documents there are.  Pieces then take the planned slots by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, text_slices, texts_of
from .encode import encoder, with_end

RANK_BUCKETS = 64
BUCKET_ROWS = 1_000_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Whole texts as token ids with ``end_id`` after each, cut only where longer than ``size``.

    One row per piece: doc_id, piece (from 0), start (its document's ids before
    it), length, and ids as little-endian 32-bit integers.  Null texts count as empty.
    """

    def cut(batches):
        for batch in text_slices(batches, "text"):
            ids, starts = with_end(*encoder(tokenizer).encode(texts_of(batch)), end_id)
            counts = np.diff(starts)
            pieces = -(-counts // size)
            of = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = starts[of] + piece * size
            length = np.minimum(size, starts[of + 1] - begin)
            ends = (4 * np.append(begin, starts[-1])).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(piece.astype(np.int64) * size), pa.array(length), data],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


@dataclass(frozen=True)
class Plan:
    """Runs of slots, by length and first rank: ``each`` pieces per sequence from ``sequence`` on, from ``offset`` on."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int

    @property
    def step(self) -> int:
        """Sequence i gets number i * step modulo their count; shares no divisor with it, so no number repeats."""
        return next(s for s in range(int(self.sequences * 0.618) + 1, 2 * self.sequences + 2) if math.gcd(s, self.sequences) == 1)

    def slots(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces with these lengths and ranks."""
        shift = np.int64(1) << 48
        run = np.searchsorted(self.length * shift + self.rank, length * shift + rank, side="right") - 1
        within = rank - self.rank[run]
        return self.sequence[run] + within // self.each[run], self.offset[run] + within % self.each[run] * length


def plan_packing(counts: dict[int, int], size: int) -> Plan:
    """Best-fit decreasing over ``counts`` (pieces by length, 1 to ``size``).

    Sequences with equal room are kept as ranges, so the work and the plan grow
    with the number of distinct lengths and not with the number of pieces.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    open_rooms = 0  # bit r is set while rooms[r] has sequences
    runs, made = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fitting = open_rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, many = rooms[room].pop()
                if not rooms[room]:
                    open_rooms &= ~(1 << room)
            else:
                room, first, many = size, made, -(-left // (size // length))
                made += many
            each = room // length
            full = min(many, left // each)
            parts = [(full, each)] if full else []
            if full < many and left > full * each:
                parts.append((1, left - full * each))
            for sequences, pieces in parts:
                runs.append((length, rank, first, pieces, size - room))
                rank, left = rank + sequences * pieces, left - sequences * pieces
                if rest := room - pieces * length:
                    rooms[rest].append((first, sequences))
                    open_rooms |= 1 << rest
                first, many = first + sequences, many - sequences
            if many:
                rooms[room].append((first, many))
                open_rooms |= 1 << room
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns, made)


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences of ``size`` as best fit finds.

    Needs doc_id, piece and length (1 to ``size``); other columns are kept.
    Numbers of sequences say nothing about what they hold, so that reading them
    in order mixes long and short pieces.  Ranks within a length are counted in hash buckets, so a length that a third
    of all pieces share is spread over many tasks.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, size)
    step = plan.step
    buckets = max(RANK_BUCKETS, sum(counts.values()) // BUCKET_ROWS)
    keyed = pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    ahead = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy("length", "__bucket").agg(F.count("*").alias("n")).select("length", "__bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__bucket").orderBy("doc_id", "piece")) - 1
    ranked = keyed.withColumn("__within", within).join(before, ["length", "__bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.slots(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence * step % plan.sequences, "offset": offset})

    placed = ranked.withColumn("__slot", slot("length", F.col("__before") + F.col("__within")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "__slot.sequence_id", "__slot.offset")
