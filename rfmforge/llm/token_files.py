"""Token id files: each document compressed by itself with one shared zstandard dictionary.

A file holds the compressed id arrays of consecutive documents, then an index
(document ids, frame ends, id counts), then a footer with the dictionary's hash.
One short document can so be read by itself: footer, index entry, one frame.
Ids are stored in two bytes when the vocabulary fits, else in four.  A manifest
lists the files in document order; files that it doesn't name, such as those of
lost tasks, are not part of the data.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import file_store, text_slices, texts_of
from .encode import encoder, with_end

FOOTER = "<8sQQQ32s"  # mark, documents, index position, bytes per id, dictionary hash
MARK = b"tokenids"
NO_ID = np.iinfo(np.int64).min  # stored for a null document id


def train_dictionary(docs: DataFrame, tokenizer: str, id_bytes: int, sample: int = 500, size: int = 32_768) -> bytes:
    """A zstandard dictionary trained on serialized ids of about ``sample`` documents.

    The documents are chosen by a hash of their id.  Each gives up to eight
    runs of 1,024 ids, spread evenly over it, so the driver gets at most
    16 kB for each.  The sample only affects how small the files get.
    """

    def runs(batches):
        for batch in text_slices(batches, "text"):
            ids, starts = encoder(tokenizer).encode(texts_of(batch))
            out = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                firsts = np.arange(a, b, 1024)
                out += [ids[i : min(i + 1024, b)].astype(f"<u{id_bytes}").tobytes() for i in firsts[:: len(firsts) // 8 + 1]]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["run"])

    share = max(1, docs.count() // sample)
    rows = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text").mapInArrow(runs, "run binary").limit(16 * sample).collect()
    samples = [bytes(r["run"]) for r in rows if r["run"]]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: their plain bytes serve as one
        return b"".join(samples)[-size:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> str:
    """Encode whole texts and write them to ``folder`` in ascending doc_id order; returns the manifest's path.

    ``end_id`` follows each document.  Null texts count as empty, null ids come
    first, and rows that repeat an id stay next to each other.
    """
    id_bytes = 2 if max(*encoder(tokenizer).tokenizer.get_vocab().values(), end_id) < 65_536 else 4
    trained = train_dictionary(docs, tokenizer, id_bytes)
    digest = hashlib.sha256(trained).digest()

    def write(batches):
        place = TaskContext.get().partitionId()
        store, base = file_store(folder)
        name = f"{place:06d}-{uuid.uuid4().hex}.ids"
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained))
        keys, ends, counts, at, out = [], [], [], 0, None
        for batch in text_slices(batches, "text"):
            out = out or store.open_output_stream(f"{base}/{name}")
            ids, starts = with_end(*encoder(tokenizer).encode(texts_of(batch)), end_id)
            packed = ids.astype(f"<u{id_bytes}")
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                frame = compressor.compress(packed[a:b].tobytes())
                at += len(frame)
                ends.append(at)
                out.write(frame)
            keys.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
            counts.append(np.diff(starts).astype("<i8"))
        if out:
            out.write(np.concatenate(keys).tobytes() + np.array(ends, "<i8").tobytes() + np.concatenate(counts).tobytes())
            out.write(struct.pack(FOOTER, MARK, len(ends), at, id_bytes, digest))
            out.close()
            row = [[place], [name], [int(keys[0][0])], [int(keys[-1][-1])], [len(ends)], [int(sum(c.sum() for c in counts))]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["place", "name", "first_id", "last_id", "documents", "tokens"])

    store, base = file_store(folder)
    store.create_dir(base, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "place long, name string, first_id long, last_id long, documents long, tokens long").collect()
    start, listed = 0, []
    for row in sorted(files, key=lambda r: r["place"]):
        listed.append({k: row[k] for k in ("name", "first_id", "last_id", "documents", "tokens")} | {"start": start})
        start += row["tokens"]
    for name, data in (("dictionary", trained), ("manifest.json", json.dumps({"dictionary": digest.hex(), "files": listed}).encode())):
        with store.open_output_stream(f"{base}/{name}") as out:
            out.write(data)
    return f"{folder}/manifest.json"


def _manifest(folder: str) -> tuple[fs.FileSystem, str, bytes, list[dict]]:
    store, base = file_store(folder)
    manifest = json.loads(store.open_input_stream(f"{base}/manifest.json").read())
    trained = store.open_input_stream(f"{base}/dictionary").read()
    if hashlib.sha256(trained).hexdigest() != manifest["dictionary"]:
        raise ValueError(f"{folder}: the dictionary is not the one the files were written with")
    return store, base, trained, manifest["files"]


class TokenFile:
    """One open file: its index, and single documents on demand."""

    def __init__(self, store: fs.FileSystem, path: str, trained: bytes):
        self.file = store.open_input_file(path)
        size = self.file.size()
        mark, n, at, self.id_bytes, digest = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if mark != MARK or digest != hashlib.sha256(trained).digest():
            raise ValueError(f"{path}: not a token id file of this dictionary")
        index = np.frombuffer(self.file.read_at(24 * n, at), "<i8").reshape(3, n)
        self.doc_ids, self.ends, self.counts = index
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(trained))

    def ids(self, number: int) -> np.ndarray:
        """The ids of the file's document ``number``, reading only its frame."""
        begin = int(self.ends[number - 1]) if number else 0
        frame = self.file.read_at(int(self.ends[number]) - begin, begin)
        return np.frombuffer(self.decompressor.decompress(frame), f"<u{self.id_bytes}").astype("<u4")


def read_document(folder: str, doc_id: int) -> list[np.ndarray]:
    """Ids of every document stored under ``doc_id`` (none: an empty list), without reading the others."""
    store, base, trained, files = _manifest(folder)
    out = []
    for entry in files:
        if entry["first_id"] <= doc_id <= entry["last_id"]:
            file = TokenFile(store, f"{base}/{entry['name']}", trained)
            out += [file.ids(i) for i in range(*np.searchsorted(file.doc_ids, [doc_id, doc_id + 1]).tolist())]
    return out


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, start (ids before it), n_tokens, and ids as little-endian 32-bit integers."""
    _, _, trained, files = _manifest(folder)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not files:
        return spark.createDataFrame([], schema)

    def read(batches) -> Iterator[pa.RecordBatch]:
        store, base = file_store(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                file = TokenFile(store, f"{base}/{entry['name']}", trained)
                starts = entry["start"] + np.cumsum(file.counts) - file.counts
                cuts = np.flatnonzero(np.diff(np.cumsum(file.counts) >> 20, prepend=0)).tolist()  # about a million ids at a time
                for a, b in zip([0, *cuts], [*cuts, len(starts)], strict=True):
                    keys = pa.array(file.doc_ids[a:b], mask=file.doc_ids[a:b] == NO_ID)
                    ids = pa.array([file.ids(i).tobytes() for i in range(a, b)], pa.binary())
                    yield pa.RecordBatch.from_arrays([keys, pa.array(starts[a:b]), pa.array(file.counts[a:b]), ids], ["doc_id", "start", "n_tokens", "ids"])

    listed = spark.createDataFrame([(f["name"], f["start"]) for f in files], "name string, start long")
    return listed.repartition(len(files), "name").mapInArrow(read, schema)
