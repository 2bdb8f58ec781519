"""Invoice lines from a directory tree of store files.

Every folder that holds files is a store.  Spark reads the files where they lie;
each task parses the files it read, header and rows together, so file contents
are neither shuffled nor parsed twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import HEADER_ALIASES, REQUIRED_EXPORT_COLUMNS
from ..operators.joins import join_small
from ..sinks.versioned import file_tree, full_address
from . import parsers
from .exports import ExportLoadError, fail_on_any, typed_lines
from .folders import select_folder_files

BATCH_ROWS = 50_000


def store_files(spark: SparkSession, directory: str) -> DataFrame:
    """(file_path, folder, file_name) of every file below ``directory``, hidden ones included.

    Paths are relative to ``directory``.  The names are listed on the driver, as
    Spark itself does before it reads files.
    """
    rows = [(path, path.rpartition("/")[0], path.rpartition("/")[2]) for path in file_tree(spark, directory)]
    if not rows:
        raise ExportLoadError(f"no files in {directory}")
    return spark.createDataFrame(rows, "file_path string, folder string, file_name string")


def _records(kind: str, content: bytes, aliases: dict[str, str], encoding: str) -> Iterator[tuple[str | None, int, list[str], list]]:
    """(sheet, row number, header, values), first with row number 0 and no values for each header."""
    if kind == "csv":
        yield None, 0, parsers.csv_header(content, encoding), []
        for number, (header, values) in enumerate(parsers.csv_records(content.decode(encoding)), 1):
            yield None, number, header, values
    else:
        for sheet, header in parsers.workbook_headers(content):
            yield sheet, 0, header, []
        for sheet, number, values in parsers.workbook_records(content, aliases):
            yield sheet, number, list(values), list(values.values())


def parse_stores(spark: SparkSession, directory: str, spellings: dict[str, str] | None = None, encoding: str = "ISO-8859-1") -> DataFrame:
    """Text rows of the files that a load of ``directory`` reads.

    ``spellings`` maps further header spellings to column names.  Fails naming
    every folder without an eligible file, and naming a file that lacks a
    required column.
    """
    choice = select_folder_files(store_files(spark, directory))
    empty = choice.groupBy("folder").agg(F.max("chosen").alias("any")).where("not any")
    fail_on_any(empty.select(F.col("folder").alias("problem")), "no eligible CSV or XLSX file in folder(s)")
    aliases = HEADER_ALIASES | (spellings or {})

    def parse(batches):
        for files in batches:
            rows: list[tuple] = []
            for path, kind, content in zip(files["file_path"], files["kind"], files["content"], strict=True):
                for sheet, number, header, values in _records(kind, bytes(content), aliases, encoding):
                    if number:
                        rows.append(parsers._mapped_record(path, sheet, number, header, values, aliases))
                    elif missing := set(REQUIRED_EXPORT_COLUMNS) - {aliases.get(name) for name in header}:
                        raise ExportLoadError(f"{path}{f' sheet {sheet}' if sheet else ''} lacks {', '.join(sorted(missing))}")
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=list(parsers.ROW_COLUMNS))
                        rows = []
            yield pd.DataFrame(rows, columns=list(parsers.ROW_COLUMNS))

    # Spark names files by their full address; the address of the directory itself is its start.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.{csv,xlsx}").load(directory)
    start = len(full_address(spark, directory)) + 2
    named = found.select(F.substring("path", start, 1 << 30).alias("file_path"), "content")
    chosen = join_small(named, choice.where("chosen").select("file_path", "kind"), "file_path", "inner")
    return chosen.select("file_path", "kind", "content").mapInPandas(parse, parsers.ROW_SCHEMA)


def load_stores(spark: SparkSession, directory: str, spellings: dict[str, str] | None = None) -> DataFrame:
    """Typed raw invoice lines of every store below ``directory``, with ``store``, its folder.

    A malformed date or number stops the job, naming its file and row.
    """
    rows = parse_stores(spark, directory, spellings)
    return typed_lines(rows).withColumn("store", F.regexp_extract("file_path", "^(.*)/[^/]*$", 1))
