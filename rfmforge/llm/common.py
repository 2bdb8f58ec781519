"""Helpers shared by the text operators: stored intermediate tables and bounded Arrow slices."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from ..session import shared_work_dir
from ..sinks.versioned import write_run

SLICE_BYTES = 8 << 20
LEAN = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def stored(df: DataFrame, label: str, lean: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then survive the loss of any executor without repeating the
    work above, and see the same rows however often they read them.  With
    ``lean``, Python gets small batches, and what was shuffled for the table
    leaves the executors' disks once it is written.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in LEAN} if lean else {}
    try:
        for name in before:
            conf.set(name, LEAN[name])
        path = write_run(df, shared_work_dir(df.sparkSession, "text", label), compression="zstd")
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder as Spark names it, and the folder's path there.

    Spark calls S3 ``s3a`` or ``s3n``, Arrow ``s3``.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` at most (one longer value stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column with nulls as empty texts."""
    return pc.fill_null(batch.column(column), "")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches of 64-bit integers, re-cut so that rows with equal first ``keys`` columns stay together."""
    held: list[np.ndarray] = []
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)] if held else columns
        if not len(columns[0]):
            continue
        last = np.all([c == c[-1] for c in columns[:keys]], axis=0)
        yield [c[~last] for c in columns]
        held = [c[last] for c in columns]
    if held:
        yield held
