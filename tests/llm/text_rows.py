"""Small made-up documents for the text tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, `count` int"


def sentence(seed: int, words: int) -> str:
    """Invented words; equal seeds give equal texts."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "to"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice(["ba", "ce", "di", "fo", "gu"]) for _ in range(3)) for _ in range(words))


def documents() -> list[tuple]:
    """Plain, copied, nearly copied, overlapping, empty, null and very long texts."""
    shared = sentence(99, 60)
    texts = [sentence(i, 40 + 7 * i) for i in range(12)]
    texts += [texts[3], texts[3], texts[4].upper(), texts[5] + " more words here", f"{sentence(50, 30)} {shared}\n{sentence(51, 30)}", f"{shared} {sentence(52, 20)}"]
    texts += ["", None, "   \n\t ", "one", "a b c", "again " * 400, sentence(77, 9000), "Released under the MIT License.\nand  two  blanks ", "Ünï cödé — ta ble\x0bx"]
    rows = [(i, t, "en" if i % 5 else None, ("web", "books", None)[i % 3], len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return rows


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
