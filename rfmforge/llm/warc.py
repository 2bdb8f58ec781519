"""WARC archives as a Spark data source that reads and writes.

Reading plans one partition per group of files.  Filters on record type and
other header fields go down to the reader, which parses a record's headers
first and steps over the block of records it doesn't need.  A schema without
``payload`` leaves all payloads unread.  Payloads are stored gzip-encoded, as web
servers send them, and only those read are decoded; digests and lengths are of
the decoded payload.

Writing makes one file per task.  The manifest written at the end names the
files that count, so files of lost or repeated tasks are never read.  Writing to
a folder again adds to it; two writes at the same time may lose one's files.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from .common import file_store

SCHEMA = (
    "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, "
    "payload_length long, payload binary"
)
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LENGTH = "X-Payload-Length"  # bytes of the decoded payload, also where the payload is elsewhere
MANIFEST = "_files.json"
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def _plain(value: str) -> str:
    """A header value: angle brackets and control characters can't break out of it."""
    return quote(value, safe="".join(map(chr, range(33, 127)))) if re.search(r"[\x00-\x20\x7f]", value) else value


def format_record(row: dict, date: str) -> tuple[bytes, bytes]:
    """(headers, encoded payload) of one record; a revisit has the HTTP headers of its response but no payload."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    body = gzip.compress(payload, 6, mtime=0) if payload else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    lines = [f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}", f"{LENGTH}: {length}"]
    for name, header in HEADERS.items():
        if row[name] is not None:
            value = _plain(row[name])
            lines.append(f"{header}: <{value}>" if name in ("record_id", "refers_to") else f"{header}: {value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT}")
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http, body


def _fields(stream, end: bytes = b"\r\n") -> dict[str, str]:
    """Header lines up to the empty one; names in lower case."""
    found = {}
    while (line := stream.readline()) not in (b"", end, b"\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Records whose header fields are among ``wanted``; ``payload`` only if asked for."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
            continue
        headers = _fields(stream)
        left = int(headers["content-length"])
        row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
        row |= {name: row[name].strip("<>") for name in ("record_id", "refers_to") if row[name]}
        if all(row[name] in values for name, values in wanted.items()):
            http = {}
            if headers.get("content-type", "").startswith("application/http"):
                start = stream.tell()
                stream.readline()
                http = _fields(stream)
                left -= stream.tell() - start
            encoded = http.get("content-encoding") == "gzip"
            length = headers.get(LENGTH.lower(), None if encoded else http.get("content-length", left))
            row["payload_length"] = None if length is None else int(length)
            if with_payload:
                payload, left = stream.read(left), 0
                row["payload"] = gzip.decompress(payload) if encoded and payload else payload
            yield row
        stream.seek(left, io.SEEK_CUR)


@dataclass
class Files(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, folder: str):
        self.names, self.folder, self.wanted = schema.names, folder, {}

    def pushFilters(self, filters):
        for one in filters:
            name = one.attribute[0] if isinstance(one, (EqualTo, In)) and len(one.attribute) == 1 else None
            if name in HEADERS:
                values = set(one.value if isinstance(one, In) else [one.value])
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield one

    def partitions(self) -> list[Files]:
        store, base = file_store(self.folder)
        listed = {f.base_name: f for f in store.get_file_info(fs.FileSelector(base)) if f.is_file}
        if MANIFEST in listed:
            names = json.loads(store.open_input_stream(f"{base}/{MANIFEST}").read())
        else:
            names = sorted(n for n in listed if n.endswith((".warc", ".warc.gz")))
        parts, size = [Files([])], 0
        for name in names:
            if parts[-1].paths and size + listed[name].size > PARTITION_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(f"{base}/{name}")
            size += listed[name].size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = file_store(self.folder)
        kinds = pa.schema([(n, pa.int64() if n == "payload_length" else pa.binary() if n == "payload" else pa.string()) for n in self.names])
        rows, held = [], 0
        for path in partition.paths:
            file = store.open_input_file(path)
            with gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 20) as stream:
                for row in read_records(stream, self.wanted, "payload" in self.names):
                    rows.append(row)
                    held += 200 + len(row.get("payload", b""))
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)


@dataclass
class Written(WriterCommitMessage):
    """The file of one finished task, if it had rows."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder, self.date = folder, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, base = file_store(folder)
        store.create_dir(base, recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, base = file_store(self.folder)
        name, out = f"{uuid.uuid4().hex}.warc", None
        for batch in iterator:
            for start in range(0, batch.num_rows, 256):
                out = out or store.open_output_stream(f"{base}/{name}")
                for row in batch.slice(start, 256).to_pylist():
                    for part in (*format_record(row, self.date), b"\r\n\r\n"):
                        out.write(part)
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages) -> None:
        store, base = file_store(self.folder)
        path, names = f"{base}/{MANIFEST}", [m.name for m in messages if m and m.name]
        if store.get_file_info(path).is_file:
            names += json.loads(store.open_input_stream(path).read())
        with store.open_output_stream(path) as out:
            out.write(json.dumps(sorted(names)).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``, and ``df.write.format("warc").mode("append").save(folder)`` to add to it."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
