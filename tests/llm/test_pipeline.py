"""The whole pipeline over small made-up documents, and second writes of archives and large vocabularies."""

from __future__ import annotations

import uuid

import numpy as np
from text_rows import documents, frame, sentence

import corpus_pipeline
from rfmforge.llm import common, encode, token_files, warc
from rfmforge.session import shared_work_dir

CLASHING = ("n_words", "kept", "n_removed", "copy", "component_id", "a b", "length")


def test_stages_keep_columns_and_sequences_hold_the_texts(spark):
    from tokenizers import Tokenizer

    rows = documents() + [(100 + i, sentence(200 + i, 300), "en", "web", 0, "clash", 1) for i in range(20)]
    docs = frame(spark, rows)
    for name in CLASHING:
        docs = docs.withColumn(name, docs["doc_id"].cast("string"))
    columns, before = docs.columns, {r[0] for r in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        kept = docs.collect()
        assert kept and {r["doc_id"] for r in kept} <= before
        assert all(r[name] == str(r["doc_id"]) for r in kept for name in CLASHING)
        before = {r["doc_id"] for r in kept}
    sequences: dict[int, dict[int, bytes]] = {}
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect():
        sequences.setdefault(r["sequence_id"], {})[r["offset"]] = bytes(r["ids"])
    found = [i for places in sequences.values() for i in np.frombuffer(b"".join(places[o] for o in sorted(places)), "<u4").tolist()]
    tokenizer = Tokenizer.from_file(encode.tokenizer_path("word_bpe_49k.json"))
    want = [i for r in kept for i in [*tokenizer.encode(r["text"], add_special_tokens=False).ids, 0]]
    assert sorted(found) == sorted(want) and sorted(sequences) == list(range(len(sequences)))


def test_a_second_write_adds_records(spark):
    warc.register_warc(spark)
    folder = shared_work_dir(spark, f"warc-{uuid.uuid4().hex}")
    for number in ("1", "2"):
        record = spark.createDataFrame([("response", number, "urn:x", None, None, None, b"page")], warc.SCHEMA)
        record.write.format("warc").mode("append").save(folder)
    assert {r["record_id"] for r in spark.read.format("warc").load(folder).collect()} == {"1", "2"}


def test_ids_beyond_two_bytes_are_kept(spark):
    folder = shared_work_dir(spark, f"tokens-{uuid.uuid4().hex}")
    token_files.write_token_files(frame(spark, documents()[:2]), folder, encode.tokenizer_path("byte_bpe_50k.json"), end_id=70_000)
    assert all(np.frombuffer(r["ids"], "<u4")[-1] == 70_000 for r in token_files.read_token_files(spark, folder).collect())


def test_folders_on_s3_have_a_file_system():
    store, path = common.file_store("s3a://bucket/folder?region=us-east-1")
    assert (store.type_name, path) == ("s3", "bucket/folder")
