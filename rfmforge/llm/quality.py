"""Document quality by distribution divergence from language references.

Each language's reference holds two histograms over all of its documents:
character classes, and common words.  A document passes when its own
histograms lie close, in Jensen-Shannon distance, to the nearest reference.
Short documents have noisy histograms, so each test has a minimum length
below which it does not speak.  Neither speaks on documents in a language with
too little text for a reference.  Plain counting rules (too few words, too much
repetition) come first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_slices, texts_of
from .words import mixed, split_words, whole_windows, window_hashes

SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "letter", "digit", "blank", "punctuation", "symbol")
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Limits of the quality rules.

    ``class_distance`` and ``word_distance`` are Jensen-Shannon distances
    (0 to 1); ``class_chars`` and ``word_words`` are the shortest texts those
    tests judge.  A common word makes up ``common_share`` or more of a
    language's words, so a reference has at most 1 / ``common_share`` words.
    Languages with under ``language_words`` words get no reference: below the
    default, a common word may have fewer than 25 uses.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    class_distance: float = 0.25
    class_chars: int = 300
    word_distance: float = 0.4
    word_words: int = 50
    common_share: float = 0.005
    language_words: int = 5000


@dataclass(frozen=True)
class Reference:
    """Histograms of one language: character classes, and common words with the rest last."""

    lang: str
    classes: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


def _class_table() -> np.ndarray:
    """Class of each UTF-8 byte; continuation bytes get one past the last class."""
    table = np.full(256, CLASSES.index("punctuation"), np.uint8)
    table[ord("a") : ord("z") + 1] = CLASSES.index("lower")
    table[ord("A") : ord("Z") + 1] = CLASSES.index("upper")
    table[ord("0") : ord("9") + 1] = CLASSES.index("digit")
    table[[*range(9, 14), 32]] = CLASSES.index("blank")
    table[list(SYMBOLS)] = CLASSES.index("symbol")
    table[0xC0:] = CLASSES.index("letter")
    table[0x80:0xC0] = len(CLASSES)
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts end to end, and where each text starts (one more start at the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def class_counts(texts: pa.Array) -> np.ndarray:
    """Characters of each class, one row per text."""
    width = len(CLASSES) + 1
    data, starts = text_bytes(texts)
    cells = _class_table()[data].astype(np.int64)
    cells += np.repeat(np.arange(len(texts)) * width, np.diff(starts))
    return np.bincount(cells, minlength=width * len(texts)).reshape(len(texts), width)[:, :-1]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, so 0 to 1) of each row of ``p`` from ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _counted(batches):
    """Per language: uses of each word, characters of each class, and words in all (class -1)."""
    for batch in text_slices(batches, "text"):
        texts, langs = texts_of(batch), pc.fill_null(batch.column("lang"), "").dictionary_encode()
        names, lang = langs.dictionary, langs.indices.to_numpy()
        words, classes = split_words(texts), class_counts(texts)
        width = max(1, len(words.distinct))
        found, uses = np.unique(lang[words.text_of()].astype(np.int64) * width + words.codes, return_counts=True)
        sums = np.zeros((len(names), len(CLASSES) + 1), np.int64)
        np.add.at(sums, lang, np.column_stack([classes, words.counts]))
        kinds = np.tile([*range(len(CLASSES)), -1], len(names))
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([names.take(pa.array(found // width)), names.take(pa.array(np.repeat(np.arange(len(names)), len(CLASSES) + 1)))]),
                pa.concat_arrays([pa.nulls(len(found), pa.int32()), pa.array(kinds, pa.int32())]),
                pa.concat_arrays([words.distinct.take(pa.array(found % width)), pa.nulls(len(kinds), pa.string())]),
                pa.array(np.concatenate([uses, sums.ravel()]), pa.int64()),
            ],
            ["lang", "class", "word", "n"],
        )


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> list[Reference]:
    """References of the languages in ``docs``, from every word and character of every document.

    Tasks add up their counts before the shuffle.  Only the common words of
    each language reach the driver, at most 1 / ``common_share`` a language.
    Null languages count as one language named ``''``.
    """
    counts = docs.select("text", "lang").mapInArrow(_counted, "lang string, class int, word string, n long")
    counts = stored(counts.groupBy("lang", "class", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.where("class = -1").select("lang", F.col("n").alias("words"))
    large = {r["lang"]: r["words"] for r in totals.where(F.col("words") >= max(1, rules.language_words)).collect()}
    if not large:
        return []
    least = F.create_map(*[F.lit(x) for lang, n in large.items() for x in (lang, float(n * rules.common_share))])
    rows = counts.where(F.col("lang").isin(list(large)) & ((F.col("class") >= 0) | (F.col("word").isNotNull() & (F.col("n") >= least[F.col("lang")])))).collect()
    out = []
    for lang, total in sorted(large.items()):
        common = sorted((r["word"], r["n"]) for r in rows if r["lang"] == lang and r["word"] is not None)
        shares = np.array([n / total for _, n in common])
        classes = np.zeros(len(CLASSES))
        for r in rows:
            if r["lang"] == lang and r["class"] is not None:
                classes[r["class"]] = r["n"]
        out.append(Reference(lang, classes / max(1, classes.sum()), tuple(w for w, _ in common), np.append(shares, 1 - shares.sum())))
    return out


def word_distances(words, reference: Reference) -> np.ndarray:
    """Distance of each text's common-word histogram from one reference."""
    place = pc.index_in(words.distinct, pa.array(reference.words, pa.string())).fill_null(len(reference.words)).to_numpy(zero_copy_only=False)
    width = len(reference.words) + 1
    cells = words.text_of() * width + (place[words.codes] if len(place) else place)
    found = np.bincount(cells, minlength=width * len(words.counts)).reshape(len(words.counts), width)
    return jensen_shannon(found / np.maximum(1, words.counts)[:, None], reference.word_shares)


def repeated_words(words) -> np.ndarray:
    """Words of each text that lie in an 8-word window found twice or more in that text."""
    text = words.text_of()
    windows = window_hashes(words.hashes(), REPEAT_WINDOW)
    at = np.flatnonzero(whole_windows(words, REPEAT_WINDOW))
    keys = mixed(windows[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys) + 1, bool)
    twice[1:-1] |= same
    twice[:-2] |= same
    start = at[order[twice[:-1]]] if len(keys) else at
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + REPEAT_WINDOW, -1)
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=len(words.counts))


def repeated_lines(texts: pa.Array) -> list[int]:
    """Lines with a word that equal an earlier line of the same text."""
    out = []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        out.append(len(lines) - len(set(lines)))
    return out


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "class_distance double, word_distance double, kept boolean"
)


def judge_quality(docs: DataFrame, references: list[Reference], rules: QualityRules = QualityRules()) -> DataFrame:
    """Every row of ``docs`` with its quality measures and the verdict ``kept``.

    A row is rejected when it has under ``min_words`` words, when more than
    ``max_repeat_percent`` percent of its words lie in repeated 8-word windows,
    or when its character classes or common words lie too far from the nearest
    language reference.  Null and empty texts have no words and are rejected.
    Where the row's own ``lang`` has no reference, only the counting rules apply.
    Columns of ``docs`` named like a measure are replaced.
    """
    schema = [f for f in docs.schema.fields if f.name not in {m.split()[0] for m in MEASURES.split(", ")}]
    names = [f.name for f in schema]
    covered = pa.array([r.lang for r in references], pa.string())

    def judge(batches):
        for batch in text_slices(batches, "text"):
            texts = texts_of(batch)
            words, classes = split_words(texts), class_counts(texts)
            n, repeat = words.counts, repeated_words(words)
            chars = classes.sum(axis=1)
            base_failed = (n < rules.min_words) | (100 * repeat > rules.max_repeat_percent * n)
            by_class, by_word = np.zeros(len(n)), np.zeros(len(n))
            if references:
                own = classes / np.maximum(1, chars)[:, None]
                by_class = np.min([jensen_shannon(own, r.classes) for r in references], axis=0)
                by_word = np.min([word_distances(words, r) for r in references], axis=0)
            judged = pc.is_in(pc.fill_null(batch.column("lang"), ""), covered).to_numpy(zero_copy_only=False)
            strange = ((chars >= rules.class_chars) & (by_class > rules.class_distance)) | ((n >= rules.word_words) & (by_word > rules.word_distance))
            measures = [
                pa.array(n, pa.int64()),
                pa.array(chars - classes[:, CLASSES.index("blank")], pa.int64()),
                pa.array(classes[:, CLASSES.index("symbol")], pa.int64()),
                pa.array(repeated_lines(texts), pa.int64()),
                pa.array(repeat, pa.int64()),
                pa.array(base_failed),
                pa.array(by_class),
                pa.array(by_word),
                pa.array(~base_failed & ~(judged & strange)),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), *measures], [*names, *(m.split()[0] for m in MEASURES.split(", "))]
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return docs.select(*[F.col(f"`{name}`") for name in names]).mapInArrow(judge, f"{kept}, {MEASURES}")
