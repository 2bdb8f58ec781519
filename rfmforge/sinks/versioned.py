"""Job outputs and side tables that no reader ever sees half-written.

``replace_output`` swaps a finished output into a fixed location, for files
that people and other jobs read.  ``write_run`` adds a new ``run=<id>`` folder
each time, for side tables whose reader is given the path.  Spark's file
committer marks a finished run with ``_SUCCESS``; run ids sort by start time.
Neither deletes anything.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run="
# Marks a folder that replace_output put in place, and may therefore move aside.
PUBLISHED = "_PUBLISHED"


def new_run_id() -> str:
    """A run id that sorts after every earlier one."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, jpath, _ = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without a closing slash, as Spark names files."""
    fs, jpath, _ = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def file_tree(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files below ``folder``, relative to it."""
    fs, jpath, _ = _fs(spark, folder)
    start = len(full_address(spark, folder)) + 1
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        found.append(files.next().getPath().toString()[start:])
    return found


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """Run folders of ``out_dir`` whose write committed, oldest first."""
    runs = [name for name in list_files(spark, out_dir) if name.startswith(RUN_PREFIX)]
    return [name for name in runs if exists(spark, f"{out_dir.rstrip('/')}/{name}/_SUCCESS")]


def newest_partitions(spark: SparkSession, out_dir: str, column: str) -> list[str]:
    """For each value of the partition column, its folder in the last committed run that wrote it."""
    base, newest = out_dir.rstrip("/"), {}
    for run in committed_runs(spark, out_dir):
        newest |= {name: f"{base}/{run}/{name}" for name in list_files(spark, f"{base}/{run}") if name.startswith(f"{column}=")}
    return list(newest.values())


def write_run(df: DataFrame, out_dir: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (), **options) -> str:
    """Write ``df`` as a new run folder of ``out_dir`` and return its path."""
    path = f"{out_dir.rstrip('/')}/{RUN_PREFIX}{new_run_id()}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def replace_output(spark: SparkSession, out_dir: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder, then make that folder ``out_dir``; return ``out_dir``.

    Readers see the earlier output until ``write`` has finished, however many
    tables it writes.  The earlier output then moves to a hidden folder beside
    ``out_dir`` and is kept.  Fails when ``out_dir`` holds files that did not
    come from here.  Both moves are renames: on HDFS and local disks each is one
    step, and a stop between them leaves no output until the next run.
    """
    fs, path, jvm = _fs(spark, out_dir)
    new_path = jvm.org.apache.hadoop.fs.Path
    target = fs.makeQualified(path)
    run = new_run_id()
    staged = new_path(target.getParent(), f".{target.getName()}-new-{run}")
    write(staged.toString())
    fs.create(new_path(staged, PUBLISHED)).close()
    earlier = None
    if fs.exists(target):
        if len(fs.listStatus(target)) and not fs.exists(new_path(target, PUBLISHED)):
            raise FileExistsError(f"{out_dir} holds files that no export wrote; the new output is in {staged.toString()}")
        earlier = new_path(target.getParent(), f".{target.getName()}-replaced-{run}")
        _rename(fs, target, earlier)
    try:
        _rename(fs, staged, target)
    except Exception:
        if earlier is not None:
            _rename(fs, earlier, target)
        raise
    return target.toString()


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {source.toString()} to {target.toString()}")


def data_files(spark: SparkSession, run_dir: str, suffix: str) -> list[str]:
    """Data files of a run folder with the given suffix (hidden files skipped)."""
    return [
        f"{run_dir.rstrip('/')}/{name}"
        for name in list_files(spark, run_dir)
        if name.endswith(suffix) and not name.startswith(("_", "."))
    ]
