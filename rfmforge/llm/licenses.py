"""Licence notices in texts, found through a positional index of rare licence words.

Every licence template is a short passage of words.  The index holds, for each
template word, the templates and places where it stands.  In a text, the
licence words with the highest inverse document frequency are looked up first:
each pair of a text place and a template place proposes where the template
would begin.  Proposals that several rare words share are aligned with the
text, and count only if the template's key phrase stands there word for word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import text_slices, texts_of

# Phrases that name a licence by themselves, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Lower-case letters, digits and all non-ASCII bytes stay; other ASCII becomes a blank.
_FOLD = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)


@dataclass(frozen=True)
class Template:
    """A licence passage, and the phrase of it that a text must hold word for word."""

    label: str
    passage: str
    phrase: str


# Opening words of public licence notices, as their licences ask to quote them.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge to any person"),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "licensed under the apache license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "under the terms of the gnu general public license"),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by", "licensed under cc by 4 0", "under cc by 4"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "under cc by sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "under cc by nc"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", "under cc by nd"),
    Template("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "under cc by nc sa"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Template("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial 4 0"),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    Template("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "terms of the eclipse public license"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
    Template("boost", "boost software license version 1 0", "boost software license"),
    Template("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "may be used to endorse or promote products derived from this software"),
)

# How short licence identifiers begin, with the label that each stands for.
IDENTIFIERS = {
    "AGPL": "agpl", "Apache-2.0": "apache", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd-3-clause", "BSL-1.0": "boost", "CC0-1.0": "cc0", "EPL": "epl", "GPL": "gpl",
    "ISC": "isc", "LGPL": "lgpl", "MIT": "mit", "MPL-2.0": "mpl", "Unlicense": "unlicense", "Zlib": "zlib",
}


@dataclass(frozen=True)
class Match:
    """A template found in a text: its first word's place there and the share of its words that stand in place."""

    label: str
    start: int
    coverage: float


def licence_words(text: str) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_FOLD).split()


def template(label: str, passage: str, phrase: str) -> Template:
    """A template from text as it is printed."""
    return Template(label, *(b" ".join(licence_words(text)).decode() for text in (passage, phrase)))


def identifier_templates() -> tuple[Template, ...]:
    """Templates of the lines that name a licence by its identifier, as source files do."""
    lines = {f"SPDX-License-Identifier: {name}": label for name, label in IDENTIFIERS.items()}
    return tuple(template(label, line, line) for line, label in lines.items())


ALL_TEMPLATES = TEMPLATES + identifier_templates()


def read_templates(spark: SparkSession, path: str) -> tuple[Template, ...]:
    """Templates from JSON lines with label, passage and phrase, to be used with or instead of ``ALL_TEMPLATES``.

    Every phrase must stand in its passage.  All templates go to every task, so
    the files should hold licences, not documents.
    """
    rows = spark.read.schema("label string, passage string, phrase string").option("mode", "FAILFAST").json(path).orderBy("label", "passage").collect()
    found = tuple(template(*row) for row in rows)
    for t in found:
        if not t.phrase or f" {t.phrase} " not in f" {t.passage} ":
            raise ValueError(f"the phrase of licence template {t.label} is not part of its passage")
    return found


class LicenceIndex:
    """Postings of template words, with each word's inverse document frequency in a corpus.

    ``rare_words`` is how many of a text's licence words, rarest first, propose
    alignments; ``min_coverage`` is the least share of a template's words that
    must stand in place.
    """

    def __init__(self, frequencies: dict[str, int], documents: int, templates: tuple[Template, ...] = ALL_TEMPLATES, rare_words: int = 12, min_coverage: float = 0.6):
        self.templates = [(t.label, t.passage.encode().split(), t.phrase.encode().split()) for t in templates]
        self.rare_words, self.min_coverage = rare_words, min_coverage
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, passage, _) in enumerate(self.templates):
            for place, word in enumerate(passage):
                self.postings[word].append((number, place))
        self.idf = {w: math.log((documents + 1) / (frequencies.get(w.decode(), 0) + 1)) for w in self.postings}

    def matches(self, words: list[bytes]) -> list[Match]:
        """Every place of ``words`` where a template aligns and its key phrase stands."""
        present = self.postings.keys() & set(words)
        possible = {n for n, (_, _, phrase) in enumerate(self.templates) if present.issuperset(phrase)}
        if not possible:
            return []
        useful = {w for w in present if any(n in possible for n, _ in self.postings[w])}
        rarest = set(sorted(useful, key=lambda w: (-self.idf[w], w))[: self.rare_words])
        for n in possible:  # a template's own rarest word always takes part
            rarest.add(max(present.intersection(self.templates[n][2]), key=lambda w: (self.idf[w], w)))
        votes = Counter((n, at - place) for at, word in enumerate(words) if word in rarest for n, place in self.postings[word] if n in possible)
        found = []
        for (n, start), support in votes.items():
            label, passage, phrase = self.templates[n]
            if support < min(2, len(rarest.intersection(passage))):
                continue
            there = words[max(0, start) : start + len(passage)]
            if not any(there[i : i + len(phrase)] == phrase for i in range(len(there) - len(phrase) + 1)):
                continue
            hits = sum(0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(passage))
            if hits >= self.min_coverage * len(passage) or hits >= len(phrase) + 2:
                found.append(Match(label, max(0, start), hits / len(passage)))
        return found


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...] = ALL_TEMPLATES) -> tuple[dict[str, int], int]:
    """In how many of all texts each template word stands, and the number of texts.

    The result has one entry per template word, whatever the size of ``docs``.
    """
    vocabulary = {w for t in templates for w in t.passage.encode().split()}

    def count(batches):
        found: Counter = Counter()
        for batch in text_slices(batches, "text"):
            for text in texts_of(batch).to_pylist():
                found.update(vocabulary.intersection(licence_words(text)))
                found[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"]: r["n"] for r in rows}
    return found, found.pop("", 0)


SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licences(docs: DataFrame, index: LicenceIndex, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: licences named or quoted anywhere in its text.

    Places count words from 0.  ``score`` is 1 where a phrase names a licence,
    else the best share of a template found in place, else 0.  Null and empty
    texts have no words and no labels; first and last place are then null.
    """
    phrases = {tuple(p.encode().split()): label for p, label in PHRASES.items()}
    last = {p[-1] for p in phrases}
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches):
        for batch in text_slices(batches, "text"):
            rows = []
            for text in texts_of(batch).to_pylist():
                words = licence_words(text)
                named = []
                if last.intersection(words):
                    for at, word in enumerate(words):
                        if word in last:
                            named += [(at - len(p) + 1, label) for p, label in phrases.items() if at + 1 >= len(p) and tuple(words[at - len(p) + 1 : at + 1]) == p]
                places, base = [at for at, _ in named], {label for _, label in named}
                quoted = index.matches(words)
                labels = base | {m.label for m in quoted}
                score = 1.0 if base else max((m.coverage for m in quoted), default=0.0)
                rows.append((len(words), len(named), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
            columns = list(zip(*rows, strict=True))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], [key, *(s.split()[0] for s in SCAN.split(", "))])

    return docs.select(key, "text").mapInArrow(scan, f"`{key}` {kind}, {SCAN}")
