"""Approximate dashboard figures over the full-history batch, and review samples of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from daybook.operators.validate import REASON
from daybook.plans.history import history_job


def approx_orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct revenue-bearing completed orders per order date."""
    lines = history_job(spark, folder).completed_lines
    return lines.groupBy("order_date").agg(approx_distinct(F.col("order_id")).alias("approx_orders"))


def approx_order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per order date, with the order count."""
    per = history_job(spark, folder).per_order
    q = approx_quantiles(F.col("order_total"), [0.5, 0.9, 0.99])
    return per.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "order_date", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paying customers per month of order date."""
    job = history_job(spark, folder)
    per = job.per_order.join(job.valid_orders.select("order_id", "customer_id"), "order_id")
    return per.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        approx_distinct(F.col("customer_id")).alias("approx_customers")
    )


# Products holding at least this share of completed item lines are reported.
TOP_PRODUCT_SUPPORT = 0.001


def approx_top_products(spark: SparkSession, folder: str, support: float = TOP_PRODUCT_SUPPORT) -> DataFrame:
    """Products with at least ``support`` of all completed item lines, with their line counts."""
    lines = history_job(spark, folder).completed_lines
    return heavy_hitters(lines, "product_id", support).select(
        "product_id", F.col("n").alias("approx_lines")
    )


# Rejects drawn per table and reason for manual review, and the seed of the draw.
REVIEW_SAMPLE_SIZE = 50
REVIEW_SAMPLE_SEED = 20240101


def reject_review_sample(
    spark: SparkSession, folder: str, size: int = REVIEW_SAMPLE_SIZE, seed: int = REVIEW_SAMPLE_SEED
) -> DataFrame:
    """A uniform random sample of ``size`` rejects per table and reason (all of them when fewer).

    Each reject gets a pseudo-random key from a seeded hash of its line, and the ``size``
    smallest keys per group are kept, so a rerun with the same seed draws the same rejects.
    Spark keeps only the best ``size`` rows per group in each map task before the shuffle, so
    even a reason holding most rejects never reaches one task whole.
    """
    job = history_job(spark, folder)
    cols = ["line_table", REASON, "src_file", "line_no"]
    rejects = job.rejected_orders.withColumn("line_table", F.lit("orders")).select(*cols).unionByName(
        job.rejected_items.withColumn("line_table", F.lit("order_items")).select(*cols)
    )
    draw = F.xxhash64(F.lit(seed), "line_table", "src_file", "line_no")
    rank = F.row_number().over(
        Window.partitionBy("line_table", REASON).orderBy(draw, "src_file", "line_no")
    )
    return rejects.withColumn("_pick", rank).where(F.col("_pick") <= size).select(*cols)
