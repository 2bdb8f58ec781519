"""Spelling variants: words one edit apart, found through an index of variable-length grams.

A gram dictionary lists letter sequences that are frequent in the vocabulary.  A
word is cut into grams twice, from its start and from its end: a gram grows
while it is in the dictionary, up to three letters, so rare letters stand alone
and frequent ones share a gram.  What a gram is depends on its own letters only.
One edit therefore affects at most one gram of each reading, and for every place
in a word it is known which grams survive an edit there.  Two words one edit
apart agree in all surviving grams of some place.  The posting lists of those
grams are merged by a join on their common key.  The few letters between the
surviving grams are all that can differ, so their edit distance verifies a pair;
a posting stays short however long its word is.

Tables that grow with the vocabulary are joined by merging.  Their files are
compressed, so that Spark would take them for small ones and send them whole
through its driver to every executor.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_slices, texts_of
from .words import mixed

BITS = 21  # of a code point
LONGEST = 3  # letters in a gram
FREQUENT = 0.2  # occurrences a word from which a gram is in the dictionary
LETTERS = "a-zÀ-ÿ"


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters in all of ``docs``' texts, and how often each occurs.

    Only A to Z are lower-cased.  Runs of fewer than ``shortest`` letters and
    words with fewer than ``least`` occurrences are left out.  A null text has none.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches):
        for part in text_slices(batches, "text"):
            found = Counter()
            for text in pc.ascii_lower(texts_of(part)).to_pylist():
                found.update(run.findall(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and where each word starts (and the last ends)."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])


def gram_dictionary(words: DataFrame) -> np.ndarray:
    """Codes of the grams that occur in ``words`` more than ``FREQUENT`` times a word.

    There are at most (letters a word) x 2 / ``FREQUENT`` of them, however many words there are.
    """

    def count(batches):
        for part in text_slices(batches, "word"):
            codes, starts = _letters(part.column("word"))
            inside = np.ones(len(codes), bool)
            inside[starts[1:] - 1] = False
            pairs = (codes[:-1] << np.uint64(BITS) | codes[1:])[inside[:-1]]
            grams, n = np.unique(np.concatenate([codes, pairs]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], ["gram", "n"])

    counted = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") > FREQUENT * words.count()).select("gram").toArrow()
    return np.sort(frequent.column("gram").to_numpy()).astype(np.uint64)


def _cuts(codes: np.ndarray, starts: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Whether a gram ends at each boundary; a word of n letters has the boundaries 0 to n.

    A gram that the end of its word cuts short has no end: one more letter would change it.
    """
    size, gram, grows = np.ones(len(codes), np.int64), codes, np.isin(codes, frequent)
    for _ in range(LONGEST - 1):
        size = size + grows
        last = np.minimum(np.arange(len(codes)) + size - 1, len(codes) - 1)
        gram = np.where(grows, gram << np.uint64(BITS) | codes[last], gram)
        grows = grows & np.isin(gram, frequent)
    word = np.arange(len(starts) - 1)
    cuts = np.zeros(len(codes) + len(word), bool)
    at = starts[:-1]
    cuts[at + word] = True
    while len(word):
        at = at + size[at]
        whole = at <= starts[word + 1]
        cuts[(at + word)[whole]] = True
        more = at < starts[word + 1]
        at, word = at[more], word[more]
    return cuts


def surviving_grams(words: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, begin, end, key): what survives an edit, for each place in each word.

    The surviving grams cover the word up to letter ``begin`` and from ``end``
    on; ``key`` stands for them.  Places with the same surviving grams give one
    row.  If one inserted, deleted or replaced letter makes one word another,
    the two have a key in common.
    """
    codes, starts = _letters(words)
    many = len(starts) - 1
    turned = np.where(frequent >> np.uint64(BITS) > 0, (frequent & np.uint64(2**BITS - 1)) << np.uint64(BITS) | frequent >> np.uint64(BITS), frequent)
    ahead = _cuts(codes, starts, frequent)
    back = _cuts(codes[::-1], starts[-1] - starts[::-1], turned)[::-1]
    slots = np.arange(len(ahead))
    before = np.maximum.accumulate(np.where(ahead, slots, 0))
    after = np.minimum.accumulate(np.where(back, slots, len(slots))[::-1])[::-1]

    row = np.repeat(np.arange(many), np.diff(starts))
    place = np.arange(len(codes)) - starts[row]
    left, right = np.zeros(len(slots), np.uint64), np.zeros(len(slots), np.uint64)
    left[np.arange(len(codes)) + row + 1] = mixed(codes | (place.astype(np.uint64) + np.uint64(1)) << np.uint64(BITS))
    right[np.arange(len(codes)) + row] = mixed(codes | (starts[row + 1] - np.arange(len(codes))).astype(np.uint64) << np.uint64(BITS) | np.uint64(1 << 63))
    left, right = np.cumsum(left, dtype=np.uint64), np.cumsum(right[::-1], dtype=np.uint64)[::-1]
    first, last = starts[:-1] + np.arange(many), starts[1:] + np.arange(many)
    of = np.repeat(np.arange(many), np.diff(starts) + 1)
    left, right = left - left[first][of], right - right[last][of]

    # An edit between two letters, then one at the letter that follows; the last boundary has no letter.
    ends = np.stack([after, np.append(after[1:], 0)], axis=1)
    ends[last, 1] = after[last]
    ends, begins = ends.ravel(), np.repeat(before, 2)
    new = np.ones(len(ends), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (begins[1:] != begins[:-1])
    row, begins, ends = np.repeat(of, 2)[new], begins[new], ends[new]
    return row, begins - first[row], ends - first[row], mixed(left[begins] + mixed(right[ends]))


def near_words(words: DataFrame) -> DataFrame:
    """(word_id, near_id): both directions of every two of ``words`` (word_id, word) that differ by one letter, each once."""
    frequent = gram_dictionary(words)

    def index(batches):
        for part in text_slices(batches, "word", 1 << 20):
            row, begin, end, key = surviving_grams(part.column("word"), frequent)
            texts = part.column("word").to_pylist()
            between = [texts[r][b:e] for r, b, e in zip(row.tolist(), begin.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), part.column("word_id").take(pa.array(row)), pa.array(between, pa.string())], ["key", "word_id", "letters"])

    postings = words.select("word_id", "word").mapInArrow(index, "key long, word_id long, letters string")
    others = postings.select("key", F.col("word_id").alias("near_id"), F.col("letters").alias("near_letters"))
    verified = (F.col("word_id") < F.col("near_id")) & (F.levenshtein("letters", "near_letters", 1) == 1)
    found = postings.join(others.hint("merge"), "key").where(verified).select("word_id", "near_id").distinct()
    ways = F.array(F.struct("word_id", "near_id"), F.struct(F.col("near_id").alias("word_id"), F.col("word_id").alias("near_id")))
    return found.select(F.inline(ways))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each row of ``words`` (word, n; no word twice).

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them (ties: the first in code-point order)
    if it is at least ``times`` (2 or more) as frequent, else null.  ``root`` follows forms to
    the last one, and is the word itself if it has none.
    """
    words = stored(words.select(F.monotonically_increasing_id().alias("word_id"), "word", "n"), "words")
    named = words.select(F.col("word_id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(named.hint("merge"), "near_id")
    best = near.groupBy("word_id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    close = -F.col("best.rank") >= times * F.col("n")
    grouped = words.join(best.hint("merge"), "word_id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(close, F.col("best.near")).alias("form"), F.when(close, -F.col("best.rank")).alias("form_n")
    )
    grouped = stored(grouped, "variants")
    roots = _roots(grouped.where("form is not null").select("word", "form"))
    return grouped.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each word with a form; each step doubles how far a root is from its word."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots
