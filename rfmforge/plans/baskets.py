"""Jobs over what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, scoring
from ..operators.baskets import bought_together, recommend
from ..session import shared_work_dir
from ..sinks.versioned import write_run
from ..sources.tables import raw_invoice_lines, to_transactions


def cross_sell_recommendations(spark: SparkSession, tables_dir: str, segment: str = "Loyal Customers", many: int = 5) -> DataFrame:
    """For each customer of ``segment``, the products not yet bought that most often share an invoice with those bought.

    Only codes that start with a digit are products; the others are services.
    Lines without an invoice number belong to no basket, but their products are owned.
    """
    # Without an invoice number a line has no basket; cleaning writes a text for it.
    raw = raw_invoice_lines(spark, tables_dir).withColumn("basket", F.col("invoice_no"))
    lines = cleaning.keep_clean(to_transactions(raw, "basket", "stock_code"), "quantile")
    loyal = scoring.score_customers_quantile(lines).scored.where(F.col("segment") == segment).select("customer_id")
    products = lines.where(F.col("stock_code").rlike("^[0-9]"))
    pairs = bought_together(products.where("basket is not null").select("basket", "stock_code"))
    path = write_run(pairs, shared_work_dir(spark, "rfmforge", "bought-together"))
    owned = products.join(loyal, "customer_id", "left_semi").select("customer_id", "stock_code")
    return recommend(owned, spark.read.schema(pairs.schema).parquet(path), many)
