"""CSV exports of the segment summary and the scored customers.

A rerun replaces what readers see once the new files are complete (see
``versioned``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .versioned import data_files, replace_output

# Column headers of the exported segment summary, in file order.
SUMMARY_HEADERS = (
    "Rule_Segment",
    "Total_Customers",
    "Total_Revenue",
    "Avg_Recency_Days",
    "Avg_Order_Frequency",
    "Avg_Spend_Per_Customer",
    "Customer_Share_%",
    "Revenue_Share_%",
)

# Column headers of the exported customer file, in file order.
CUSTOMER_HEADERS = (
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "RFM_Sum",
    "Rule_Segment",
    "KMeans_Cluster",
    "PCA1",
    "PCA2",
)

CUSTOMER_SCHEMA = (
    "CustomerID string, Recency bigint, Frequency bigint, Monetary decimal(38,2), R_Score int, F_Score int, "
    "M_Score int, RFM_Score string, RFM_Sum int, Rule_Segment string, KMeans_Cluster int, PCA1 double, PCA2 double"
)


def plain_number(value: Column) -> Column:
    """Decimal text without exponent and without trailing zeros beyond one decimal ('1934.40' -> '1934.4')."""
    text = value.cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(text, "0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def summary_lines(report: DataFrame) -> DataFrame:
    """The quantile report as export text columns under the file headers."""
    return report.select(
        F.col("segment").alias("Rule_Segment"),
        F.col("total_customers").cast("string").alias("Total_Customers"),
        plain_number(F.col("total_revenue")).alias("Total_Revenue"),
        plain_number(F.col("avg_recency_days")).alias("Avg_Recency_Days"),
        plain_number(F.col("avg_order_frequency")).alias("Avg_Order_Frequency"),
        plain_number(F.col("avg_spend_per_customer")).alias("Avg_Spend_Per_Customer"),
        plain_number(F.col("customer_share_pct")).alias("Customer_Share_%"),
        plain_number(F.col("revenue_share_pct")).alias("Revenue_Share_%"),
        F.col("total_revenue").alias("_revenue"),
    )


def write_segment_summary(report: DataFrame, out_dir: str) -> str:
    """Make ``out_dir`` exactly one CSV file with header, in revenue order; return its path."""
    lines = summary_lines(report)
    # At most seven rows: one task writes them in order.
    ordered = lines.coalesce(1).sortWithinPartitions(F.desc("_revenue"), F.asc("Rule_Segment")).drop("_revenue")
    return write_csv(ordered, out_dir)


def write_csv(df: DataFrame, out_dir: str) -> str:
    """Make ``out_dir`` the rows of ``df`` as CSV files with header; return its path."""
    return replace_output(df.sparkSession, out_dir, lambda folder: df.write.option("header", "true").csv(folder))


def read_segment_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written summary file read back as text, in file order, numbered from 1."""
    files = data_files(spark, out_dir, ".csv")
    if len(files) != 1:
        raise RuntimeError(f"expected one CSV file in {out_dir}, found {len(files)}")
    text = spark.read.option("header", "true").option("inferSchema", "false").csv(files[0])
    order = Window.orderBy("_pos")
    numbered = text.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "line_no", F.row_number().over(order).cast("int")
    )
    names = ["rule_segment", "total_customers", "total_revenue", "avg_recency_days", "avg_order_frequency", "avg_spend_per_customer", "customer_share_pct", "revenue_share_pct"]
    return numbered.select("line_no", *[F.col(f"`{h}`").alias(n) for h, n in zip(SUMMARY_HEADERS, names)]).orderBy("line_no")


def customer_lines(scored: DataFrame, clusters: DataFrame) -> DataFrame:
    """Scored customers with cluster and principal coordinates, under the export headers."""
    joined = scored.join(clusters, "customer_id")
    return joined.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("recency").alias("Recency"),
        F.col("frequency").alias("Frequency"),
        F.col("monetary").alias("Monetary"),
        F.col("r_score").alias("R_Score"),
        F.col("f_score").alias("F_Score"),
        F.col("m_score").alias("M_Score"),
        F.col("rfm_score").alias("RFM_Score"),
        F.col("rfm_sum").alias("RFM_Sum"),
        F.col("segment").alias("Rule_Segment"),
        F.col("cluster").alias("KMeans_Cluster"),
        F.col("pca1").alias("PCA1"),
        F.col("pca2").alias("PCA2"),
    )


def read_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written customer files read back with the export headers, typed."""
    return spark.read.option("header", "true").schema(CUSTOMER_SCHEMA).csv(out_dir)
