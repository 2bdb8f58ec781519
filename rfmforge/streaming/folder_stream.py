"""Ingest store drop-folder files as they arrive, each file exactly once.

Structured Streaming's binary-file source hands over the files that have
arrived, oldest first, in micro-batches of limited size (progress kept in the
checkpoint).  Each batch appends its files to a registry, parses the eligible CSVs
and workbooks among them in parallel, and checks their headers.  The raw line table is the parsed rows of the files that the
folder-level choice currently selects, so when the first eligible CSV arrives
in a folder, rows read earlier from that folder's workbooks drop out.
Spark's listing skips hidden names (starting with '_' or '.'), which are
never eligible anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import exports, parsers
from ..sources.folders import file_kind, is_hidden, select_folder_files
from . import state

REGISTRY_SCHEMA = "file_path string, folder string, file_name string, modified_at timestamp_ntz, kind string"
REGISTRY_SCHEMA_COLUMNS = ["file_path", "folder", "file_name", "modified_at", "kind"]
HEADER_SCHEMA = "file_path string, sheet string, header string, missing string, extra string, ok boolean"
BATCH_BYTES = 256 << 20  # of files in a micro-batch; a larger file comes alone
# Columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jpath)).rstrip("/")


def _relative_files(batch: DataFrame, root: str) -> DataFrame:
    rel = F.expr(f"substring(path, {len(root) + 2})")
    return batch.select(
        rel.alias("file_path"),
        F.regexp_extract(rel, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(rel, r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    ).withColumn("kind", file_kind(F.col("file_name")))


# Wide layout holding the registry and header rows of one epoch.
FILE_COLUMNS = [
    ("file_path", "string"),
    ("folder", "string"),
    ("file_name", "string"),
    ("modified_at", "timestamp_ntz"),
    ("kind", "string"),
    ("sheet", "string"),
    ("header", "string"),
    ("missing", "string"),
    ("extra", "string"),
    ("ok", "boolean"),
]


def apply_files(batch: DataFrame, epoch: int, landing_root: str, files_store: state.EpochStore, parsed_store: state.EpochStore) -> None:
    """Register, parse and check one batch of arriving files; commit them as one epoch."""
    files = _relative_files(batch, landing_root).persist()
    readable = files.filter(F.col("kind").isin("csv", "xlsx") & ~is_hidden(F.col("file_name")))
    rows = exports.parse_files(readable)
    parsed_store.write(epoch, state.tagged(rows, "rows", [(c, "bigint" if c == "row_number" else "string") for c in parsers.ROW_COLUMNS]))
    headers = exports.check_headers(readable).persist()

    earlier = files_store.before(epoch)
    registry = files_store.read(earlier, "registry", REGISTRY_SCHEMA).unionByName(files.select(*REGISTRY_SCHEMA_COLUMNS))
    chosen = select_folder_files(registry).filter(F.col("chosen")).select("file_path")
    all_headers = files_store.read(earlier, "headers", HEADER_SCHEMA).unionByName(headers)
    bad = all_headers.join(chosen, "file_path", "left_semi")
    exports.fail_on_any(exports.missing_columns(bad), "export files lack required columns")
    commit = state.tagged(files.drop("content"), "registry", FILE_COLUMNS).unionByName(state.tagged(headers, "headers", FILE_COLUMNS))
    files_store.write(epoch, commit)
    headers.unpersist()
    files.unpersist()


def start_folder_ingest(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start ingesting files arriving under ``landing_dir`` (folders of store drops), about ``BATCH_BYTES`` per micro-batch."""
    root = _qualified(spark, landing_dir)
    source = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("maxFileAge", "36500d")
        .load(landing_dir)
    )
    files_store = state.EpochStore(spark, state_dir, "files")
    parsed_store = state.EpochStore(spark, state_dir, "parsed")
    writer = source.writeStream.foreachBatch(
        lambda df, epoch: apply_files(df, epoch, root, files_store, parsed_store)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The raw line table: typed rows of the currently chosen files of every folder."""
    files_store = state.EpochStore(spark, state_dir, "files")
    parsed_store = state.EpochStore(spark, state_dir, "parsed")
    registry = files_store.read(files_store.epochs, "registry", REGISTRY_SCHEMA)
    chosen = select_folder_files(registry).filter(F.col("chosen")).select("file_path")
    rows = parsed_store.read(files_store.epochs, "rows", parsers.ROW_SCHEMA)
    return exports.typed_lines(rows.join(chosen, "file_path", "left_semi"))
