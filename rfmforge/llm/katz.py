"""Language-model scores from a Katz backoff model of the corpus.

Every word and every pair of words in the training texts is counted, and the
counts are stored as tables.  Good-Turing discounting takes some mass from each
seen pair; each history's backoff weight hands exactly what is left to the words
never seen after it, so that the probabilities after any history add up to one.
The unseen word is one more word, with the mass that discounting words leaves.

A text's score is a sum that can be looked up in parts: the log probability of
each word, the backoff weight of each history, and for each pair seen in training
its gain over backing off.  The ``most`` most frequent words and pairs are in every
task's memory.  All others are looked up in a table dealt into ``PARTS`` parts by key.
``most`` decides only where a count is kept, never the score.

Pairs and lookups travel packed: a slice of texts sends one row to each part, with
its keys in order as compressed differences.  Frequent words have small numbers, and
equal histories lie together, so that a pair takes a few bytes.  Answers go back to
their slice by text, as counts wherever the slice can work out the rest from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .common import stored, text_slices, texts_of
from .words import Words, byte_hashes, mixed, split_words

BITS = 21  # of a word's number inside a pair's key
WORD = np.uint64(1 << 63)  # set in the keys of words, not in those of pairs
HASHED = 1 << 62  # set in the keys of pairs with a word that has no number
SLICE = 2 << 20  # bytes of text that a task takes at once; its pairs need about ten times that
PARTS = 512  # of the stored tables
FREQUENT = 1024  # histories whose pairs are spread over several parts
END = np.uint64(xxhash.xxh3_64_intdigest(b"")) | WORD  # the token after each text; no word is empty


@dataclass
class KatzModel:
    """What tasks keep in memory.

    Word i of ``words`` (sorted hashes) has number ``ranks[i]``, the most frequent
    word 0; all others have number ``len(words)``.  ``counts``, ``chance`` (of the
    word) and ``backoff`` (after it) go by number; the last two are in log10, and 0
    for the last number, whose words are looked up.
    """

    words: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    tokens: int
    vocabulary: int
    word_slope: float
    unseen: float
    chance: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    pair_slope: float

    def numbers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number, hash, whether first) of every token: each text's lower-cased words and its end."""
        hashes = np.r_[word_hashes(words), END]
        at, found = _places(self.words, hashes)
        number = np.full(len(hashes), len(self.words))
        number[found] = self.ranks[at[found]]
        codes = np.insert(words.codes, words.starts[1:], len(hashes) - 1)
        first = np.zeros(len(codes), bool)
        first[(words.starts + np.arange(len(words.starts)))[:-1]] = True
        return number[codes], hashes[codes], first

    def pairs_of(self, number: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(places of all tokens but first ones, and ``left`` and ``right`` of each with the token before it).

        Two numbers share ``left``, and ``right`` is 0.  A history without a number
        puts its hash in ``left``; a word without one puts its hash in ``right``.
        """
        at = np.flatnonzero(~first)
        history, word = number[at - 1], number[at]
        rare_history, rare_word = history == len(self.words), word == len(self.words)
        left = np.where(rare_history, hashes[at - 1].view(np.int64), history << BITS | np.where(rare_word, 0, word))
        return at, left, np.where(rare_word, hashes[at].view(np.int64), np.where(rare_history, word, 0))

    def word_chance(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their counts; 0 is the unseen word."""
        share = discounted(np.maximum(counts, 1), self.word_slope) / max(1, self.tokens)
        return np.log10(np.where(counts > 0, share, self.unseen))

    def gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What seen pairs of two numbers add, in log10, to backing off."""
        history, word = pairs >> BITS, pairs & ((1 << BITS) - 1)
        return np.log10(discounted(counts, self.pair_slope) / self.counts[history]) - self.backoff[history] - self.chance[word]

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their counts when half a use is added to each."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))


def _places(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in an ascending array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return at, ordered[at] == keys


def word_hashes(words: Words) -> np.ndarray:
    """The key of each distinct word, A-Z lower-cased."""
    return byte_hashes(pc.ascii_lower(words.distinct)) | WORD


def discounted(counts, slope: float):
    """Good-Turing count (r + 1) n(r + 1) / n(r) of a count r, where n(r) falls as r to the power ``slope``."""
    return counts * (1 + 1 / counts) ** (slope + 1)


def count_bins(counts: DataFrame) -> list[Row]:
    """Half-octave bins of the counts ``n``, each met ``many`` times: (bin, many, r), where r is the mean count."""
    own = F.floor(2 * F.log2("n") + 1e-9).alias("bin")
    return counts.groupBy(own).agg(F.sum("many").alias("many"), (F.sum(F.col("n") * F.col("many")) / F.sum("many")).alias("r")).collect()


def count_slope(bins: list[Row]) -> float:
    """Slope of log n(r) over log r, fitted on half-octave bins; below -1 so that it discounts."""
    width = [max(1, np.ceil(2 ** ((b["bin"] + 1) / 2)) - np.ceil(2 ** (b["bin"] / 2))) for b in bins]
    if len(bins) < 2:
        return -2.0
    x, y = np.log([b["r"] for b in bins]), np.log([b["many"] / w for b, w in zip(bins, width, strict=True)])
    return float(min(-1.1, np.polyfit(x, y, 1, w=np.sqrt([b["many"] for b in bins]))[0]))


def least_count(bins: list[Row], most: int) -> int:
    """The smallest bound on counts that at most ``most`` of them reach, among the bins' edges."""
    edge = max((b["bin"] for b in bins), default=0) + 1
    for b in sorted(bins, key=lambda b: -b["bin"]):
        most -= b["many"]
        if most < 0:
            break
        edge = b["bin"]
    return int(np.ceil(2 ** (edge / 2) - 1e-9))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key per pair: ``left`` for two numbers, else a 62-bit hash of both sides."""
    both = mixed(mixed(left.view(np.uint64)) + right.view(np.uint64)).view(np.int64)
    return np.where((left >= 0) & (right == 0), left, both & (HASHED - 1) | HASHED)


def part_of(keys: np.ndarray) -> np.ndarray:
    """The part of the tables that holds each key: one for all pairs of a history, 64 if the history is frequent."""
    history, word = keys >> BITS, keys & ((1 << BITS) - 1)
    spot = np.where(history < FREQUENT, history << 6 | word & 63, history << 6)
    spread = mixed(mixed(np.where((keys >= 0) & (keys < HASHED), spot, keys).view(np.uint64)))
    return (spread % np.uint64(PARTS)).astype(np.int32)


def packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed after all first bytes, all second bytes and so on are put together."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _dealt(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """(parts, each column's packed values by part) of rows in order of their keys; the first column as differences."""
    part = part_of(keys)
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    spans = list(pairwise([*cuts, len(part)]))
    first = [packed(np.diff(columns[0][a:b], prepend=0)) for a, b in spans]
    return part[cuts], [first, *([packed(c[a:b]) for a, b in spans] for c in columns[1:])]


def packed_answers(texts: np.ndarray, counts: np.ndarray, scores: np.ndarray) -> list[bytes]:
    """Packed columns of answers in order of their texts; answers with a count above 0 have no score."""
    order = np.argsort(texts, kind="stable")
    counts = counts[order]
    return [packed(np.diff(texts[order], prepend=0)), packed(counts), packed(scores[order][counts <= 0])]


def unpacked_answers(texts: bytes, counts: bytes, scores: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(texts, counts, scores) as given to ``packed_answers``, in order of texts; answers with a count above 0 score 0."""
    counts = unpacked(counts)
    score = np.zeros(len(counts))
    score[counts <= 0] = unpacked(scores, np.float64)
    return np.cumsum(unpacked(texts)), counts, score


def _pairs_in(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """(left, right, n) of each packed row."""
    for left, *others in zip(*(batch.column(c).to_pylist() for c in ("left", "right", "n")), strict=True):
        yield [np.cumsum(unpacked(left)), *map(unpacked, others)]


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All counts of one part as one packed row; sums are taken on the way, so that memory holds distinct pairs."""
    held, waiting, size = [np.zeros(0, np.int64)] * 3, [], 0

    def merged():
        left, right, n = (np.concatenate(c) for c in zip(held, *waiting, strict=True))
        order = np.lexsort((right, left))
        left, right, n = left[order], right[order], n[order]
        new = np.flatnonzero(np.r_[True, (np.diff(left) != 0) | (np.diff(right) != 0)])
        return [left[new], right[new], np.add.reduceat(n, new)]

    for batch in batches:
        part = batch.column("part")[:1]
        for pairs in _pairs_in(batch):
            waiting.append(pairs)
            size += len(pairs[0])
            if size > max(1_000_000, len(held[0])):
                held, waiting, size = merged(), [], 0
    if waiting:
        held = merged()
    left, right, n = held
    yield pa.RecordBatch.from_arrays([part, *(pa.array([packed(c)]) for c in (np.diff(left, prepend=0), right, n))], ["part", "left", "right", "n"])


def _in_memory(table: DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a small table, by ascending key."""
    rows = table.select("key", "n").toArrow()
    keys, counts = (rows.column(c).to_numpy().astype(np.int64) for c in ("key", "n"))
    order = np.argsort(keys.view(kind))
    return keys[order].view(kind), counts[order]


def _in_parts(names: list[str], *columns, rows: int = 50_000):
    """Batches of at most ``rows`` rows, so that what passes between Python and Spark stays small."""
    for start in range(0, len(columns[0]), rows):
        part = [c[start : start + rows] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], names)


def _counted_words(batches):
    for batch in text_slices(batches, "text"):
        words = split_words(texts_of(batch))
        keys = np.r_[word_hashes(words), END].view(np.int64)
        n = np.r_[np.bincount(words.codes, minlength=len(keys) - 1), batch.num_rows]
        yield from _in_parts(["key", "n"], keys, n)


def fit_katz(docs: DataFrame, most: int = 1 << 18) -> tuple[KatzModel, DataFrame]:
    """A model of all texts in ``docs``, and the table of what it doesn't hold in memory.

    The table's rows belong to a ``part``.  They either pack ``keys`` and ``counts``
    of pairs whose gain the model can work out, or have (key, n, plus): a rarer word
    with its backoff weight, or a pair with such a word and its gain.
    """
    if most > 1 << (BITS - 1):
        raise ValueError(f"most must be at most 2^{BITS - 1}")
    texts = docs.select("text")
    words = stored(texts.mapInArrow(_counted_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words", lean=True)
    bins = count_bins(words.withColumn("many", F.lit(1)))
    word_slope = count_slope(bins)
    kept = F.sum(discounted(F.col("n"), word_slope))
    tokens, vocabulary, kept = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(kept, F.lit(0.0))).first()
    # The end is never a history, so it has no weight to look up.
    numbered = (F.col("n") >= least_count(bins, most)) | (F.col("key") == int(END.view(np.int64)))
    known, uses = _in_memory(words.where(numbered), np.uint64)
    order = np.argsort(-uses, kind="stable")
    counts, ranks = uses[order], np.argsort(order)
    none, flat = np.zeros(0, np.int64), np.zeros(len(known) + 1)
    model = KatzModel(known, ranks, counts, tokens, vocabulary, word_slope, 1 - kept / max(1, tokens), flat, flat, none, none, -2.0)
    model.chance = np.r_[model.word_chance(counts), 0.0]

    def counted_pairs(batches):
        for batch in text_slices(batches, "text"):
            _, left, right = model.pairs_of(*model.numbers(split_words(texts_of(batch))))
            keys, at, n = np.unique(pair_keys(left, right), return_index=True, return_counts=True)
            parts, columns = _dealt(keys, [left[at], right[at], n])
            yield pa.RecordBatch.from_arrays([pa.array(parts), *(pa.array(c, pa.binary()) for c in columns)], ["part", "left", "right", "n"])

    sides = "part int, left binary, right binary, n binary"
    pairs = stored(texts.mapInArrow(counted_pairs, sides).groupBy("part").applyInArrow(_added_up, sides), "pairs", lean=True)

    def counts_of_counts(batches):
        for batch in batches:
            for _, _, n in _pairs_in(batch):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(n, return_counts=True))], ["n", "many"])

    bins = count_bins(pairs.mapInArrow(counts_of_counts, "n long, many long"))
    slope, least = count_slope(bins), least_count(bins, most)

    def with_rare_words(batches):
        for batch in batches:
            for left, right, n in _pairs_in(batch):
                rare = (left < 0) | (right < 0)
                yield from _in_parts(["left", "right", "n"], left[rare], right[rare], n[rare])

    rare_pairs = pairs.mapInArrow(with_rare_words, "left long, right long, n long")
    rare = words.where(~numbered).select(F.col("key").alias("right"), F.col("n").alias("uses"))
    rare_words = stored(rare_pairs.where("right < 0").join(rare, "right").select("left", "right", "n", "uses"), "rare-words", lean=True)
    counted = rare_pairs.where("right >= 0").withColumn("uses", F.lit(0).cast("long")).unionByName(rare_words)
    chance = model.chance

    def chances(left, right, uses):
        """Log10 probability of each pair's second word, by its number or its uses."""
        number = np.where(right < 0, len(chance) - 1, np.where(left < 0, right, left & ((1 << BITS) - 1)))
        return np.where(right < 0, np.log10(discounted(np.maximum(uses, 1), word_slope) / max(1, tokens)), chance[number])

    def by_history(left, right, n, uses):
        history, at = np.unique(np.where(left < 0, left, left >> BITS), return_inverse=True)
        sums = [np.bincount(at, v, len(history)) for v in (n, discounted(n, slope), 10 ** chances(left, right, uses))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (history, sums[0].astype(np.int64), *(s.astype(float) for s in sums[1:]))], ["history", "n", "taken", "below"])

    def followed_rare(batches):
        for batch in batches:
            yield by_history(*(c.to_numpy() for c in batch.columns))

    def followed(batches):
        for batch in batches:
            for left, right, n in _pairs_in(batch):
                known = right >= 0
                yield by_history(left[known], right[known], n[known], right[known])

    own = "history long, n long, taken double, below double"
    # Each stage has one Python step, so that an executor keeps one worker per core.
    sums = rare_words.mapInArrow(followed_rare, own).unionByName(pairs.mapInArrow(followed, own)).groupBy("history").agg(*[F.sum(c).alias(c) for c in ("n", "taken", "below")])
    # At least the unseen word never follows; the bound only keeps rounding from passing it.
    weight = F.log10((1 - F.col("taken") / F.col("n")) / F.greatest(1 - F.col("below"), F.lit(float(model.unseen))))
    histories = stored(sums.select("history", "n", weight.alias("backoff")), "histories", lean=True)
    weights = histories.where("history >= 0").select("history", "backoff").toArrow()
    backoff = flat.copy()
    backoff[weights.column("history").to_numpy()] = weights.column("backoff").to_numpy()
    model.backoff, model.pair_slope = backoff, slope

    def frequent_pairs(batches):
        for batch in batches:
            for left, right, n in _pairs_in(batch):
                held = (left >= 0) & (right == 0) & (n >= least)
                yield from _in_parts(["key", "n"], left[held], n[held])

    def other_pairs(batches):
        for batch in batches:
            for part, (left, right, n) in zip(batch.column("part"), _pairs_in(batch), strict=True):
                asked = (left >= 0) & (right == 0) & (n < least)
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array([packed(np.diff(left[asked], prepend=0))]), pa.array([packed(n[asked])])], ["part", "keys", "counts"])

    model.pairs, model.pair_counts = _in_memory(pairs.mapInArrow(frequent_pairs, "key long, n long"), np.int64)

    def gains(batches):
        for batch in batches:
            left, right, n, uses, times, weight = (c.to_numpy() for c in batch.columns)
            history = np.where(left < 0, 0, left >> BITS)
            times, weight = np.where(left < 0, times, counts[history]), np.where(left < 0, weight, backoff[history])
            plus = np.log10(discounted(n, slope) / times) - weight - chances(left, right, uses)
            keys = pair_keys(left, right)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part_of(keys), keys, n, plus)], ["part", "key", "n", "plus"])

    def placed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(part_of(batch.column("key").to_numpy())), *batch.columns], ["part", "key", "n", "plus"])

    single = "part int, key long, n long, plus double"
    rare = histories.where("history < 0")
    after_rare = counted.where("left < 0").join(rare.select(F.col("history").alias("left"), F.col("n").alias("times"), "backoff"), "left")
    after_known = rare_words.where("left >= 0").withColumns({"times": F.lit(0).cast("long"), "backoff": F.lit(0.0)})
    mixed_pairs = after_known.unionByName(after_rare.select(after_known.columns)).mapInArrow(gains, single)
    rare = rare.select(F.col("history").alias("key"), "n", F.col("backoff").alias("plus")).mapInArrow(placed, single)
    table = pairs.mapInArrow(other_pairs, "part int, keys binary, counts binary")
    return model, table.unionByName(mixed_pairs.unionByName(rare), allowMissingColumns=True)


def score_texts(docs: DataFrame, model: KatzModel, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: n_tokens, n_known, base_score (add-half word model) and score (Katz), in log10.

    A text's tokens are its words and one end; null texts have the end alone.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["id", "text", "n_tokens", "n_known", "base_score", "score"]
    own = f"struct<id:{kind},text:bigint,n_tokens:bigint,n_known:bigint,base_score:double,score:double>"
    other, none = len(model.words), np.zeros(0, np.int64)
    # What turns counts into chances, without the words and pairs.
    scale = replace(model, words=none, ranks=none, counts=none, chance=none, backoff=none, pairs=none, pair_counts=none)

    def asked(batches):
        """Per text one line with what memory answers; per slice and part of the table the keys to look up, with their texts."""
        word_base = np.r_[model.base(model.counts), 0.0]
        for batch in text_slices(batches, "text"):
            number, hashes, first = model.numbers(split_words(texts_of(batch)))
            begin, text = np.flatnonzero(first), np.cumsum(first) - 1
            at, left, right = model.pairs_of(number, hashes, first)
            pairs = pair_keys(left, right)
            place, held = _places(model.pairs, pairs)
            score = model.chance[number]
            score[at] += model.backoff[number[at - 1]]
            score[at[held]] += model.gain(pairs[held], model.pair_counts[place[held]])
            # Of two numbered words, the answer is the pair's count alone, which packs well.
            counted = at[~held & (pairs < HASHED)]
            score[counted] = -np.log10(model.counts[number[counted - 1]])
            sums = [np.add.reduceat(v, begin) for v in ((number < other).astype(np.int64), word_base[number], score)]
            lines = pa.StructArray.from_arrays([batch.column("id"), *map(pa.array, (np.arange(len(begin)), np.diff(np.r_[begin, len(number)]), *sums))], names)
            # A slice is known by its first row.
            row = batch.column("row")[0].as_py()
            empty = pa.nulls(len(lines), pa.binary())
            spread = part_of(np.full(len(lines), row))
            yield pa.RecordBatch.from_arrays([pa.array(spread), pa.array(np.full(len(lines), row)), empty, empty, lines], ["part", "row", "keys", "texts", "own"])
            rare = np.flatnonzero(number == other)
            wanted = np.r_[pairs[~held], hashes[rare].view(np.int64)]
            order = np.argsort(wanted)
            parts, (keys, texts) = _dealt(wanted[order], [wanted[order], text[np.r_[at[~held], rare][order]]])
            columns = [pa.array(parts), pa.array(np.full(len(parts), row)), pa.array(keys, pa.binary()), pa.array(texts, pa.binary()), pa.nulls(len(parts), lines.type)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "row", "keys", "texts", "own"])

    def answer(table, keys):
        """(count, score) of each key: n of a pair of numbered words, -1 - n of a word and its backoff weight, else 0 and what the key adds."""
        place, found = _places(table[0], keys)
        n, score = np.zeros(len(keys), np.int64), np.zeros(len(keys))
        n[found], score[found] = table[1][place[found]], table[2][place[found]]
        word, numbers = keys < 0, (keys >= 0) & (keys < HASHED)
        new = numbers & ~found
        history, second = keys[new] >> BITS, keys[new] & ((1 << BITS) - 1)
        score[new] = model.backoff[history] + model.chance[second] + np.log10(model.counts[history])
        return np.where(word, -1 - n, np.where(numbers, n, 0)), score

    def answered(batches):
        """Rows come by part, the table's first; each part of the table is held while its lookups pass."""
        part, held, table = -1, [], None
        for batch in batches:
            lines = batch.column("own")
            mine = batch.filter(lines.is_valid())
            nothing = pa.nulls(mine.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([mine.column("row"), *[nothing] * 3, mine.column("own")], ["row", "texts", "counts", "scores", "own"])
            batch = batch.filter(pc.invert(lines.is_valid()))
            parts, asks = batch.column("part").to_numpy(), batch.column("row").to_numpy() >= 0
            cuts = np.flatnonzero(np.r_[True, (np.diff(parts) != 0) | (np.diff(asks) != 0)][: len(parts)])
            for start, stop in pairwise([*cuts, len(parts)]):
                if parts[start] != part:
                    part, held, table = parts[start], [], None
                rows = batch.slice(start, stop - start)
                if not asks[start]:
                    singles = rows.filter(rows.column("key").is_valid())
                    held.append([singles.column(c).to_numpy() for c in ("key", "n", "plus")])
                    for keys, n in _packed_rows(rows, "keys", "texts"):
                        held.append([np.cumsum(unpacked(keys)), unpacked(n), np.zeros(len(unpacked(n)))])
                    continue
                if table is None:
                    table = [np.concatenate(c) for c in zip(*held, strict=True)] if held else [np.zeros(0, np.int64)] * 3
                    order = np.argsort(table[0])
                    table, held = [c[order] for c in table], []
                answers = [packed_answers(unpacked(texts), *answer(table, np.cumsum(unpacked(keys)))) for keys, texts in _packed_rows(rows, "keys", "texts")]
                columns = [pa.array(c, pa.binary()) for c in zip(*answers, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("row"), *columns, pa.nulls(len(answers), lines.type)], ["row", "texts", "counts", "scores", "own"])

    def summed(group: pa.Table) -> pa.Table:
        """The texts of one slice with all answers added."""
        lines = group.column("own").combine_chunks()
        mine = pa.Table.from_arrays(lines.filter(lines.is_valid()).flatten(), names).sort_by("text")
        answers = group.filter(pc.is_valid(group.column("texts")))
        added = [unpacked_answers(*a) for a in zip(*(answers.column(c).to_pylist() for c in ("texts", "counts", "scores")), strict=True)]
        texts, counts, score = (np.concatenate([first, *rest]) for first, *rest in zip((none, none, np.zeros(0)), *added, strict=True))
        # A word rarer than those in memory has the count -1 - n, a pair of numbered words n.
        word, pair = counts < 0, counts > 0
        score[pair] = np.log10(discounted(counts[pair], scale.pair_slope))
        score[word] += scale.word_chance(-1 - counts[word])
        base = np.zeros(len(counts))
        base[word] = scale.base(-1 - counts[word])
        columns = [mine.column("id"), mine.column("n_tokens")]
        for name, values in zip(names[3:], (counts < -1, base, score), strict=True):
            start = mine.column(name).to_numpy()
            columns.append(pa.array((start + np.bincount(texts, values, len(start))).astype(start.dtype)))
        return pa.Table.from_arrays(columns, ["id", "n_tokens", *names[3:]])

    # Row numbers rise by one inside a task, so no two slices share a first row.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), "text")
    lookups = rows.mapInArrow(asked, f"part int, row long, keys binary, texts binary, own {own}")
    table = counts.withColumnRenamed("counts", "texts").withColumn("row", F.lit(-1).cast("long"))
    met = lookups.unionByName(table, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", "row")
    answers = met.mapInArrow(answered, f"row long, texts binary, counts binary, scores binary, own {own}")
    result = f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    return answers.groupBy("row").applyInArrow(summed, result).withColumnRenamed("id", key)


def _packed_rows(rows: pa.RecordBatch, *columns: str) -> Iterator[tuple[bytes, ...]]:
    """The given columns of the rows that pack values."""
    rows = rows.filter(rows.column(columns[0]).is_valid())
    return zip(*(rows.column(c).to_pylist() for c in columns), strict=True)


def in_training(key: str = "doc_id", folds: int = 5, held_out: int = 1) -> Column:
    """Whether a row trains the model: not in the held-out fold of the id's CRC-32; null ids train."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds != held_out, F.lit(True))
