"""Remove passages that an earlier document already holds.

Seeds: winnowing picks one short word sequence, the anchor, in every window of
consecutive words, by the window's content alone.  Equal windows therefore pick
equal anchors, and neighbouring windows mostly share theirs, so only one row in
about five words is joined across documents.

Extension: a seed stands for all windows around its anchor.  If an earlier
document has the same words over that whole stretch, the stretch is a repeat.
If documents share an anchor but differ around it, which happens at the ends of
a repeat, the windows on both sides of the anchor are compared one by one.
Overlapping repeats join into maximal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_slices, texts_of, whole_groups
from .words import PLACES, Words, mixed, split_words, whole_windows, window_hashes

WINDOW = 13
ANCHOR = 5
CROWD = 64
SEED, REPEAT, OPEN = 0, 1, 2
_TAG = 40  # places are word numbers with a tag of the text above this bit


def _tags(texts: pa.Array, words: Words, hashes: np.ndarray) -> np.ndarray:
    """A 22-bit tag of each text's words; it tells rows apart that share a doc_id."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * (np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.starts[:-1], words.counts).astype(np.uint64) + np.uint64(1)))])
    return (mixed(sums[words.starts[1:]] - sums[words.starts[:-1]]) >> np.uint64(42)).astype(np.int64) << _TAG


def winnow(words: Words, hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(first, count, anchor, context) of each stretch of windows that pick the same anchor.

    ``first`` is the stretch's first window start in the flat words, ``count``
    its number of windows, ``context`` a hash of all its words.
    """
    windows, grams = window_hashes(hashes, window), window_hashes(hashes, anchor)
    at = np.flatnonzero(whole_windows(words, window))
    best, pick = grams[: len(windows)].copy(), np.arange(len(windows))
    for step in range(1, window - anchor + 1):
        other = grams[step : step + len(windows)]
        better = other < best
        best[better] = other[better]
        pick[better] = np.flatnonzero(better) + step
    new = np.ones(len(at), bool)
    new[1:] = (pick[at[1:]] != pick[at[:-1]]) | (at[1:] != at[:-1] + 1)
    first = at[new]
    count = np.diff(np.r_[np.flatnonzero(new), len(at)])
    context = mixed(windows[first] * PLACES[0] + windows[first + count - 1] * PLACES[1] + count.astype(np.uint64))
    # A word repeated many times picks a new anchor for every window: one stretch for all of them.
    again = np.zeros(len(first), bool)
    again[1:] = (context[1:] == context[:-1]) & (first[1:] == first[:-1] + count[:-1])
    head = np.flatnonzero(~again)
    total = np.add.reduceat(count, head) if len(head) else count
    longer = total > count[head]
    context = np.where(longer, mixed(context[head] + total.astype(np.uint64)), context[head])
    return first[head], total, best[first[head]], context


def _settle(anchor, context, doc, crowd: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For seeds sorted by anchor, context and doc: (repeats of an earlier document, seeds left open).

    With ``crowd``, only anchors with more distinct contexts than that are left
    open, but for two seeds that tell other tasks so.
    """
    n = len(anchor)
    if not n:
        return np.zeros(0, bool), np.zeros(0, bool)
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new_context = new_anchor | np.r_[True, context[1:] != context[:-1]]
    repeat = doc > doc[np.maximum.accumulate(np.where(new_context, np.arange(n), 0))]
    heads = np.flatnonzero(new_anchor)
    sizes = np.diff(np.r_[heads, n])
    contexts = np.add.reduceat(new_context.astype(np.int64), heads)
    least = np.minimum.reduceat(doc, heads)
    several = (contexts > (crowd or 1)) & (least < np.maximum.reduceat(doc, heads))
    open_ = np.repeat(several, sizes) & ~repeat
    if crowd:
        for head, size in zip(heads[several], sizes[several], strict=True):
            own = np.arange(head, head + size)[open_[head : head + size]]
            other = own[(doc[own] != doc[own[0]]) & (context[own] != context[own[0]])]
            open_[[own[0], *other[:1]]] = False
            if not len(other):
                open_[own] = False
    return repeat, open_


def _seeds(window: int, anchor: int):
    def run(batches):
        for batch in text_slices(batches.__iter__(), "text", 16 << 20):
            batch = batch.filter(batch.column("doc_id").is_valid())
            texts = texts_of(batch)
            words = split_words(texts)
            hashes = words.hashes()
            first, count, gram, context = winnow(words, hashes, window, anchor)
            text = np.searchsorted(words.starts, first, side="right") - 1
            doc = batch.column("doc_id").to_numpy()[text]
            place = first - words.starts[text] + _tags(texts, words, hashes)[text]
            gram, context = gram.view(np.int64), context.view(np.int64)
            order = np.lexsort((place, doc, context, gram))
            repeat, open_ = _settle(gram[order], context[order], doc[order], CROWD)
            kind = np.empty(len(order), np.int64)
            kind[order] = np.where(repeat, REPEAT, np.where(open_, OPEN, SEED))
            # Repeats that follow each other are one; they pass the shuffle under a key of their own.
            joined = np.zeros(len(kind), bool)
            joined[1:] = (kind[1:] == REPEAT) & (kind[:-1] == REPEAT) & (first[1:] == first[:-1] + count[:-1]) & (text[1:] == text[:-1])
            head = np.flatnonzero(~joined)
            count = np.add.reduceat(count, head) if len(head) else count
            settled = kind[head] != SEED
            own = mixed((doc[head] * 1_000_003 + place[head]).view(np.uint64)).view(np.int64)
            columns = [np.where(settled, own, gram[head]), np.where(settled, 0, context[head]), doc[head], place[head], count, kind[head]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "context", "doc_id", "place", "count", "kind"])

    return run


def _joined_seeds(batches):
    for columns in whole_groups(batches, 1):
        seed = columns[5] == SEED
        anchor, context, doc, place, count, _ = (c[seed] for c in columns)
        repeat, open_ = _settle(anchor, context, doc)
        keep = repeat | open_
        found = [np.concatenate([c[~seed], own[keep]]) for c, own in zip(columns[2:5], (doc, place, count), strict=True)]
        kind = np.concatenate([columns[5][~seed], np.where(repeat[keep], REPEAT, OPEN)])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*found, kind)], ["doc_id", "place", "count", "kind"])


def _flat(column: pa.Array, field: str) -> np.ndarray:
    return column.flatten().field(field).to_numpy(zero_copy_only=False)


def _starts_of(words: Words, tags: np.ndarray, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first window in the flat words, count) of the listed stretches that belong to each row's own text."""
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    place, count = _flat(spans, "place"), _flat(spans, "count")
    own = (place >> _TAG << _TAG) == tags[text]
    return words.starts[text[own]] + (place[own] & (1 << _TAG) - 1), count[own]


def _open_windows(window: int):
    """(doc_id, hash) of every window around the seeds left open."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            texts = texts_of(batch)
            words = split_words(texts)
            hashes = words.hashes()
            first, count = _starts_of(words, _tags(texts, words, hashes), batch.column("spans"))
            at = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            doc = batch.column("doc_id").to_numpy()[np.searchsorted(words.starts, at, side="right") - 1]
            found = np.unique(np.stack([doc, window_hashes(hashes, window)[at].view(np.int64)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["doc_id", "hash"])

    return run


def find_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[DataFrame, DataFrame]:
    """What to remove, as (doc_id, spans) and (doc_id, hashes): stretches of windows, and single windows by hash."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = texts.mapInArrow(_seeds(window, anchor), "anchor long, context long, doc_id long, place long, count long, kind long")
    ordered = seeds.repartition("anchor").sortWithinPartitions("anchor", "context", "doc_id", "place")
    found = stored(ordered.mapInArrow(_joined_seeds, "doc_id long, place long, count long, kind long"), "repeats")
    spans = found.groupBy("doc_id", "kind").agg(F.collect_list(F.struct("place", "count")).alias("spans"))
    open_ = texts.join(spans.where(F.col("kind") == OPEN).drop("kind"), "doc_id")
    windows = stored(open_.select("doc_id", "text", "spans").mapInArrow(_open_windows(window), "doc_id long, hash long"), "windows")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"))
    hits = windows.join(earliest, "hash").where("doc_id > earliest").groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))
    return spans.where(F.col("kind") == REPEAT).drop("kind"), hits


def drop_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` without the words that stand in a window an earlier document also has.

    A window is ``window`` consecutive words of one document; earlier means a
    smaller doc_id.  Windows are compared in the texts as given.  Adds n_words
    and n_removed (columns of these names are replaced).  A changed text is its
    remaining words with single spaces; other texts stay as they are.  Rows
    without an id or a text are kept unchanged.
    """
    spans, hits = find_repeats(docs, window, anchor)
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    names = [f.name for f in fields]

    def cut(batches):
        for batch in text_slices(batches, "text"):
            texts = texts_of(batch)
            words = split_words(texts)
            removed = np.zeros(int(words.starts[-1]), bool)
            listed, hashed = batch.column("__spans"), batch.column("__hashes")
            if listed.null_count + hashed.null_count < 2 * len(listed):
                hashes = words.hashes()
                first, count = _starts_of(words, _tags(texts, words, hashes), listed)
                text = words.text_of()
                own = np.repeat(np.arange(len(hashed)), hashed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.uint64)
                salt = np.uint64(0x9E3779B97F4A7C15)
                wanted = hashed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + own * salt
                at = np.flatnonzero(whole_windows(words, window))
                at = at[np.isin(window_hashes(hashes, window)[at] + text[at].astype(np.uint64) * salt, wanted)] if len(wanted) else at[:0]
                edge = np.zeros(len(removed) + 1, np.int64)
                np.add.at(edge, np.r_[first, at], 1)
                np.add.at(edge, np.r_[first + count, at + 1] + window - 1, -1)
                removed = np.cumsum(edge[:-1]) > 0
            gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.starts])
            kept = batch.column("text").to_pylist()
            for i in np.flatnonzero(gone).tolist():
                a, b = words.starts[i : i + 2]
                kept[i] = " ".join(words.distinct.take(pa.array(words.codes[a:b][~removed[a:b]])).to_pylist())
            columns = [pa.array(kept, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), pa.array(gone)], [*names, "n_words", "n_removed"])

    own = docs.select(*[F.col(f"`{name}`") for name in names])
    both = spans.select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    single = hits.select(F.col("doc_id").alias("__other"), F.col("hashes").alias("__hashes"))
    joined = own.join(both, own["doc_id"] == both["__id"], "left").join(single, own["doc_id"] == single["__other"], "left").drop("__id", "__other")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return joined.mapInArrow(cut, f"{schema}, n_words long, n_removed long")
