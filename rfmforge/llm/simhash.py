"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most four bits, the two segments that differ least hold at most two of them.
So some word lies within one bit of both over those two segments, and both
fingerprints find it by flipping each single bit.  Decoding segments with the
perfect binary Golay code (23 bits to one of 4,096 codewords) turns the words
around a fingerprint into about ten keys per pair of segments.  Fingerprints
that share a key are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_slices, texts_of, whole_groups
from .components import connected_components

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 4
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code
_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a whole text: each bit that over half of its shingles' XXH64 values have."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    joined, starts = b" ".join(words), [0, *(ends[: len(words) - size] + 1).tolist()]
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashed), 65_536):
        bits = np.unpackbits(hashed[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, print): the fingerprint of every text as a signed 64-bit number; 0 for texts without words."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in texts_of(batch).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, print long")


class Golay:
    """Nearest codeword of 23-bit words: every word lies within three bits of exactly one."""

    def __init__(self):
        self.syndromes = np.array([self._rest(1 << bit) for bit in range(23)])
        flips = np.concatenate([[0], 1 << np.arange(23)])
        errors = np.unique(flips[:, None, None] ^ flips[None, :, None] ^ flips[None, None, :])
        errors = errors[np.bitwise_count(errors) <= 3]
        self.error = np.zeros(2048, np.int64)
        self.error[self._syndrome(errors)] = errors
        self.low, self.high = self._syndrome(np.arange(4096)), self._syndrome(np.arange(2048) << 12)

    @staticmethod
    def _rest(word: int) -> int:
        """Remainder of a polynomial over two elements by the generator."""
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    def _syndrome(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros_like(words)
        for bit, rest in enumerate(self.syndromes):
            out ^= (words >> bit & 1) * rest
        return out

    def index(self, words: np.ndarray) -> np.ndarray:
        """The twelve information bits of each word's codeword."""
        return (words ^ self.error[self.low[words & 4095] ^ self.high[words >> 12]]) >> 11


def golay_keys(prints: np.ndarray, golay: Golay) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key of the unsigned fingerprints, without repeats."""
    own, near = [], []
    for first, width in SEGMENTS:
        segment = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        own.append(golay.index(segment)[:, None])
        near.append(golay.index(segment[:, None] ^ (1 << np.arange(width))))
    rows, keys = [], []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        found = np.concatenate([own[i] << 12 | own[j], near[i] << 12 | own[j], own[i] << 12 | near[j]], axis=1)
        found.sort(axis=1)
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        rows.append(np.nonzero(new)[0])
        keys.append(found[new] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def links_within(prints: np.ndarray, group: np.ndarray, max_bits: int, all_pairs: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, inside each group, every two fingerprints at most ``max_bits`` apart.

    Rows of a group stand together.  In groups of up to ``all_pairs`` rows each
    close pair is one link.  Larger groups give a spanning forest: one link for
    each row at most, with the same reachability.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(group)])
    small = np.repeat(sizes <= all_pairs, sizes)
    left, right = [], []
    for step in range(1, min(all_pairs, int(sizes.max(initial=0)))):
        at = np.flatnonzero(small[:-step] & (group[step:] == group[:-step]))
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        left.append(prints[at])
        right.append(prints[at + step])
    for start, size in zip(starts[sizes > all_pairs], sizes[sizes > all_pairs], strict=True):
        todo = np.unique(prints[start : start + size])
        while len(todo):
            front, todo = [todo[0]], todo[1:]
            while front and len(todo):
                one = front.pop()
                close = np.bitwise_count(todo ^ one) <= max_bits
                if close.any():
                    reached, todo = todo[close], todo[~close]
                    left.append(np.full(len(reached), one))
                    right.append(reached)
                    front.extend(reached)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = 20_000) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints in ``prints`` at most ``max_bits`` (up to 4) apart.

    Keys that more than ``group_rows`` fingerprints share are cut into blocks,
    and each pair of blocks is compared by itself, so no task holds more than
    about that many rows of one key and no link is lost.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"keys find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")

    def keyed(batches):
        golay = Golay()
        for batch in batches:
            for start in range(0, batch.num_rows, 20_000):
                own = batch.column("print").slice(start, 20_000).to_numpy()
                row, key = golay_keys(own.view(np.uint64), golay)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row])], ["key", "print"])

    def linked(batches):
        for key, cell, prints in whole_groups(batches, 2):
            group = key * (1 << 30) + cell
            a, b = links_within(prints.view(np.uint64), group, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keys = stored(prints.select("print").distinct().mapInArrow(keyed, "key long, print long"), "print-keys")
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > group_rows)
    blocks = F.coalesce(F.ceil(2 * F.col("n") / group_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    spread = keys.join(crowded, "key", "left").withColumn("blocks", blocks).select("key", F.explode(cells).alias("cell"), "print").withColumn("cell", F.col("cell").cast("long"))
    return spread.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id): every row of ``docs`` with the smallest doc_id it is linked to.

    Rows are linked when their fingerprints differ in at most ``max_bits``
    bits, directly or through others.  Texts without words share fingerprint 0
    and are linked like any other.  Null ids are kept but never name a component
    that has other ids.
    """
    prints = stored(fingerprints(docs, shingle), "prints")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(similar_prints(prints, max_bits))
    rooted = firsts.join(roots, firsts["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: one with the smallest doc_id.

    Rows without a doc_id count as larger than all others, so one of them stays
    where the whole group has none.  Of rows that share a doc_id and a group, one
    stays.  Rows are told apart by a number, for which ``docs`` is stored once.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle, max_bits)
    named = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").drop("__row")
