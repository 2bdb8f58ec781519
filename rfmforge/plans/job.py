"""The end-to-end segmentation job and its exports.

``run_segmentation_job`` loads store drop-folder files, cleans and scores the
lines script-style, clusters the customers, and writes the segment summary,
the customer file and the customers it could not score.  All three replace the
earlier output together, after the last of them is written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, scoring, summary
from ..session import shared_work_dir
from ..sinks import exports
from ..sinks.versioned import replace_output
from ..sources import exports as sources
from ..sources.tables import read_table, to_transactions
from .clusters import clustered_customers
from .customers import quantile_scores


def export_segment_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quantile segment summary as one CSV file and return the file's lines."""
    target = out_dir or shared_work_dir(spark, "rfmforge", "exports", "segment_summary")
    report = summary.quantile_segment_report(quantile_scores(spark, tables_dir).scored)
    return exports.read_segment_summary(spark, exports.write_segment_summary(report, target))


def export_scored_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every scored customer with cluster and PCA columns as CSV and return the files read back."""
    target = out_dir or shared_work_dir(spark, "rfmforge", "exports", "scored_customers")
    scored = quantile_scores(spark, tables_dir).scored.persist(StorageLevel.MEMORY_AND_DISK)
    return exports.read_customers(spark, exports.write_csv(exports.customer_lines(scored, clustered_customers(scored)), target))


def run_segmentation_job(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load a store folder (every folder when ``folder`` is None), score, cluster, export, and return the summary.

    Fails naming the folder when it has no eligible file, and naming the file
    and column when a file lacks a required column.
    """
    files = read_table(spark, tables_dir, "export_files")
    if folder is not None:
        files = files.filter(F.col("folder") == folder)
        if files.limit(1).count() == 0:
            raise sources.ExportLoadError(f"no files in folder {folder}")
    lines = sources.load_store_folders(files)
    tx = to_transactions(lines.withColumn("unit_price", F.col("unit_price").cast("double")))
    return export_segmentation(tx, out_dir or shared_work_dir(spark, "rfmforge", "exports", "segmentation_job"))


def export_segmentation(transactions: DataFrame, out_dir: str) -> DataFrame:
    """Clean, score and cluster ``transactions``; make ``out_dir`` the result and return the segment summary.

    ``out_dir`` then holds CSV files in ``summary``, ``customers`` and
    ``rejected`` (customers without any purchase time).
    """
    scores = scoring.score_customers_quantile(cleaning.clean_lines(transactions, "quantile"))
    scored = scores.scored.persist(StorageLevel.MEMORY_AND_DISK)
    report = summary.quantile_segment_report(scored)
    customers = exports.customer_lines(scored, clustered_customers(scored))

    def write(folder: str) -> None:
        exports.write_segment_summary(report, f"{folder}/summary")
        exports.write_csv(customers, f"{folder}/customers")
        exports.write_csv(scores.rejected, f"{folder}/rejected")

    replace_output(transactions.sparkSession, out_dir, write)
    scoring.report_rejected(scores, f"{out_dir}/rejected")
    return report


def latest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary file of the job's last finished run."""
    return exports.read_segment_summary(spark, f"{out_dir}/summary")
