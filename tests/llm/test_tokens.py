"""Encoding, token files and packing against encoding each text by itself."""

from __future__ import annotations

import random
import uuid

import numpy as np
import pyarrow as pa
import pytest
from text_rows import SCHEMA, documents, frame, sentence

from rfmforge.llm import encode, packing, token_files
from rfmforge.session import shared_work_dir

# Made up to cross every rule by which texts are cut.
TRICKY = ["", " ", "a  b", "a \n b", "x\n y z ", "it's ok  ", "<|endoftext|> a", "a\x1c b", "á ́b", "Σας ΣΑΣ x", "a\t b\n\n c", "don't,'s", "a.\nB", "a.\n\nB", "x).,y", "a\0 b", "İstanbul 1234 56", "ǅ éte"]


def whole(path: str, texts: list[str]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_same_ids(name):
    rng = random.Random(1)
    texts = TRICKY + ["".join(rng.choice(["ab", " ", "\n", ".", ",", "'s", "é", "7", "Q"]) for _ in range(40)) for _ in range(300)]
    path = encode.tokenizer_path(name)
    ids, starts = encode.TextEncoder(path, max_pieces=100).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == whole(path, texts)


def test_token_files_round_trip(spark):
    rows, path = documents()[::-1], encode.tokenizer_path("byte_bpe_50k.json")
    folder = shared_work_dir(spark, f"tokens-{uuid.uuid4().hex}")
    token_files.write_token_files(frame(spark, rows), folder, path, end_id=2)
    want = [ids + [2] for ids in whole(path, [t or "" for _, t, *_ in documents()])]
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["doc_id"])
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == want
    assert [r["start"] for r in got] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert [x.tolist() for x in token_files.read_document(folder, 3)] == [want[3]]
    assert token_files.read_document(folder, 10**6) == []


def best_fit(lengths: list[int], size: int) -> int:
    """Sequences that best fit uses when it places single pieces, longest first."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((size if room is None else room) - length)
    return len(rooms)


def test_packing_is_gapless_and_tight(spark):
    rows, path = documents(), encode.tokenizer_path("word_bpe_49k.json")
    want = [ids + [0] for ids in whole(path, [t or "" for _, t, *_ in rows])]
    got = packing.pack_pieces(packing.token_pieces(frame(spark), path, 0, size=256), size=256).collect()
    sequences: dict[int, dict[int, int]] = {}
    for r in got:
        assert np.frombuffer(r["ids"], "<u4").tolist() == want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        sequences.setdefault(r["sequence_id"], {})[r["offset"]] = r["length"]
    assert sum(r["length"] for r in got) == sum(map(len, want))
    for places in sequences.values():
        assert sorted(places) == np.cumsum([0, *(places[o] for o in sorted(places))])[:-1].tolist()
        assert sum(places.values()) <= 256
    assert len(sequences) == best_fit([r["length"] for r in got], 256)


def test_plan_equals_best_fit_on_single_pieces():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 200))]
        assert packing.plan_packing({n: lengths.count(n) for n in set(lengths)}, 30).sequences == best_fit(lengths, 30)


def test_empty_tables(spark):
    none, path = spark.createDataFrame([], SCHEMA), encode.tokenizer_path("byte_bpe_50k.json")
    folder = shared_work_dir(spark, f"tokens-{uuid.uuid4().hex}")
    token_files.write_token_files(none, folder, path, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, path, 0)).count() == 0
    assert sentence(1, 3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_end_to_end_are_those_of_each_text(name):
    # Made-up texts: plain and accented words, stops, mixed blanks, none at all.
    texts = ["", "The cat, the dog.\nÉté à Paris", "  two blanks", " a", "", "line\nline\0mark", "word " * 50]
    coder = encode.TextEncoder(encode.tokenizer_path(name))
    for some in (texts, texts[:1], texts[2:3]):
        ids, starts = coder.encode(pa.array(some, pa.string()))
        want = [coder.tokenizer.encode(text, add_special_tokens=False).ids for text in some]
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == want
