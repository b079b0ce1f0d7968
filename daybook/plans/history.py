"""Queries over the whole landing zone taken as one batch.

Every function here takes ``(spark, folder)``: ``folder`` holds the landing tables. The batch
is every line of every file whose header passes, copies of re-delivered lines counted once;
an order's versions and items may come from different files and run dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import clean, report
from daybook.operators.dedup import LATEST_ORDER_COLUMNS
from daybook.operators.validate import ORPHAN, REASON
from daybook.plans.batch import Job, full_history_batch
from daybook.plans.daily_job import REJECTED_ITEM_COLUMNS, REJECTED_ORDER_COLUMNS, run_full_history_job
from daybook.session import configure, work_dir
from daybook.sources.landing import Landing, distinct_lines

VALID_ITEM_COLUMNS = [c for c in REJECTED_ITEM_COLUMNS if c != REASON]


def history_job(spark: SparkSession, folder: str) -> Job:
    """The job's frames over the full-history batch of ``folder``."""
    configure(spark)
    return Job(full_history_batch(Landing.load(spark, folder)))


def full_history_run(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run the job over every usable file: daily revenue of completed orders.

    Writes the revenue, the rejected orders and items, the files that failed the header check and
    the quality report under ``output_dir``, replacing what an earlier run left there.
    """
    configure(spark)
    out = output_dir or work_dir(spark, "full_history_run")
    result = run_full_history_job(spark, Landing.load(spark, folder), out)
    return result.daily_revenue.select("order_date", "total_revenue", "orders_count")


def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each order id (null ids as one group) and its line count."""
    return history_job(spark, folder).latest.select(*LATEST_ORDER_COLUMNS)


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current order versions failing a required-field rule, with the first failing reason."""
    return history_job(spark, folder).rejected_orders.select(*REJECTED_ORDER_COLUMNS)


def quarantine_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines failing the quantity, price or orphan rule, with the first failing reason."""
    return history_job(spark, folder).rejected_items.select(*REJECTED_ITEM_COLUMNS)


def valid_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines passing every item rule, ready for revenue."""
    return history_job(spark, folder).valid_items.select(*VALID_ITEM_COLUMNS)


def valid_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of valid current orders of any status, with status and order date."""
    return history_job(spark, folder).valid_keys


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned item lines with the cause: no id, a rejected order, or an order never seen."""
    job = history_job(spark, folder)
    rejected_ids = job.rejected_orders.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("key"), F.lit(True).alias("order_rejected")
    )
    # Lines without an id join on their own place, which no id looks like, and so do not all meet in one task.
    place = F.concat(F.lit("\n"), F.col("src_file"), F.lit(":"), F.col("line_no").cast("string"))
    orphans = job.rejected_items.where(F.col(REASON) == F.lit(ORPHAN)).select(
        "src_file", "line_no", "order_id", F.coalesce("order_id", place).alias("key")
    )
    cause = (
        F.when(F.col("order_id").isNull(), F.lit("null_id"))
        .when(F.col("order_rejected"), F.lit("rejected_order"))
        .otherwise(F.lit("unknown_order"))
    )
    return orphans.join(rejected_ids, "key", "left").select("src_file", "line_no", "order_id", cause.alias("cause"))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input, duplicate, rejected and valid lines for orders and order items."""
    job = history_job(spark, folder)
    return report.stage_counts(job.tagged_orders, job.tagged_items)


def reason_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per table and reason."""
    job = history_job(spark, folder)
    return report.reason_histogram(job.tagged_orders, job.tagged_items)


def output_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Days, sum of rounded daily revenue and sum of order counts of the full-history output."""
    return report.output_totals(history_job(spark, folder).daily)


def revenue_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded revenue and valid line count of each completed order having valid items."""
    return history_job(spark, folder).per_order


def completed_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid item lines of completed orders with the order's date and the line amount."""
    return history_job(spark, folder).completed_lines.select("src_file", "line_no", "order_id", "order_date", "amount")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order line cleaned and typed; no line dropped."""
    configure(spark)
    return clean.clean_orders(distinct_lines(Landing.load(spark, folder).order_rows)).select(*clean.CLEAN_ORDER_COLUMNS)


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct item line cleaned and typed; no line dropped."""
    configure(spark)
    return clean.clean_items(distinct_lines(Landing.load(spark, folder).item_rows)).select(*clean.CLEAN_ITEM_COLUMNS)
