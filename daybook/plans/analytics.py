"""Revenue and order analytics over the full-history batch.

Each query starts from the job's frames (completed lines, per-order revenue, valid orders)
and adds one or two aggregations. Money sums are exact and partition-independent
(:mod:`daybook.functions.exact`); distinct order counts come from a per-order aggregation
followed by a plain count, never from a ``COUNT(DISTINCT)`` expansion. Windows over the daily
output run on a table bounded by the calendar (one row per order date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.exact import merge_parts, parts_cents, parts_value, sum_parts
from daybook.operators.validate import ORPHAN, REASON, order_rules
from daybook.plans.batch import Job
from daybook.plans.history import history_job




def _month(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def _orders_with(job: Job, *columns: str) -> DataFrame:
    """Per-order revenue parts with columns of the order's current version."""
    orders = job.valid_orders.select("order_id", *columns)
    return job.per_order_parts.join(orders, "order_id")


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: revenue-bearing completed orders, unrounded revenue, first and last dates."""
    per = _orders_with(history_job(spark, folder), "customer_id")
    return per.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *merge_parts("total"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select("customer_id", "orders", parts_value("total").alias("revenue"), "first_order_date", "last_order_date")


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales channel (lower-cased; null for files without it): orders and unrounded revenue."""
    per = _orders_with(history_job(spark, folder), "channel")
    return per.groupBy(F.lower(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), *merge_parts("total")
    ).select("channel", "orders", parts_value("total").alias("revenue"))


def customer_first_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first revenue-bearing completed order and its cohort month."""
    per = _orders_with(history_job(spark, folder), "customer_id")
    first = per.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id")).alias("first")
    )
    return first.select(
        "customer_id",
        F.col("first.order_id").alias("first_order_id"),
        F.col("first.order_date").alias("first_order_date"),
        _month(F.col("first.order_date")).alias("cohort_month"),
    )


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per product (null as its own row): completed lines, units and unrounded revenue."""
    lines = history_job(spark, folder).completed_lines
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *sum_parts(F.col("quantity"), F.col("quantity_exact").cast("decimal(38,9)"), "units"),
        *sum_parts(F.col("amount"), F.col("amount_exact"), "total"),
    ).select("product_id", "lines", parts_value("units").alias("units"), parts_value("total").alias("revenue"))


def top_products_per_day(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue (rounded to cents) on each order date.

    Ranking runs per order date over pre-aggregated (date, product) rows; Spark limits each
    date's window to ``top`` rows before the sort completes.
    """
    lines = history_job(spark, folder).completed_lines.where(F.col("product_id").isNotNull())
    per = lines.groupBy("order_date", "product_id").agg(
        *sum_parts(F.col("amount"), F.col("amount_exact"), "total")
    ).select("order_date", "product_id", parts_cents("total").alias("revenue"))
    rank = F.row_number().over(
        Window.partitionBy("order_date").orderBy(F.col("revenue").desc(), F.col("product_id"))
    )
    return per.withColumn("place", rank).where(F.col("place") <= top).select(
        "order_date", F.col("place").cast("int").alias("place"), "product_id", "revenue"
    )


def monthly_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct orders by day, by month and in total (a rollup)."""
    per = history_job(spark, folder).per_order_parts.withColumn("month", _month(F.col("order_date")))
    rolled = per.rollup("month", "order_date").agg(
        *merge_parts("total"), F.count(F.lit(1)).alias("orders"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "day").when(F.col("g") == 1, "month").otherwise("all")
    return rolled.select(
        level.alias("level"), "month", "order_date", parts_value("total").alias("revenue"), "orders"
    )


def status_mix_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Valid current orders per order date and cleaned status."""
    keys = history_job(spark, folder).valid_keys
    return keys.groupBy("order_date", "status").agg(F.count(F.lit(1)).alias("orders"))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return history_job(spark, folder).daily


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative rounded revenue and order counts by order date.

    The daily table has one row per calendar date, so one ordered window over it is small
    whatever the data volume.
    """
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _daily(spark, folder).select(
        "order_date",
        "total_revenue",
        F.sum("total_revenue").over(w).alias("running_revenue"),
        F.sum("orders_count").over(w).alias("running_orders"),
    )


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing average of rounded daily revenue, missing days counting as zero."""
    day = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day).rangeBetween(-6, 0)
    return _daily(spark, folder).select(
        "order_date",
        (F.sum("total_revenue").over(w) / F.lit(7.0)).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def non_completed_value(spark: SparkSession, folder: str) -> DataFrame:
    """Value of valid items on valid orders that are not completed, per order date and status."""
    items = history_job(spark, folder).tagged_items.where(
        F.col(REASON).isNull() & (F.col("order_status") != F.lit("completed"))
    ).withColumn("amount", F.col("quantity") * F.col("unit_price")).withColumn(
        "amount_exact", (F.col("quantity_exact") * F.col("unit_price_exact")).cast("decimal(38,9)")
    )
    per_order = items.groupBy("order_date", F.col("order_status").alias("status"), "order_id").agg(
        *sum_parts(F.col("amount"), F.col("amount_exact"), "total")
    )
    return per_order.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"), *merge_parts("total")
    ).select("order_date", "status", "orders", parts_value("total").alias("item_value"))


def revenue_by_arrival_date(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order revenue by the run date on which each item line arrived."""
    lines = history_job(spark, folder).completed_lines
    per_order = lines.groupBy("run_date", "order_id").agg(
        F.count(F.lit(1)).alias("n"), *sum_parts(F.col("amount"), F.col("amount_exact"), "total")
    )
    return per_order.groupBy("run_date").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("orders"), *merge_parts("total")
    ).select("run_date", "lines", "orders", parts_value("total").alias("revenue"))


def product_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: valid lines, distinct prices, cheapest and dearest price and their ratio."""
    items = history_job(spark, folder).valid_items.where(F.col("product_id").isNotNull())
    per_price = items.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    return per_price.groupBy("product_id").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_prices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    ).withColumn("ratio", F.col("max_price") / F.col("min_price"))


def items_per_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid orders have 0, 1, 2, ... valid item lines."""
    job = history_job(spark, folder)
    per_order = job.valid_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = job.valid_keys.select("order_id").join(per_order, "order_id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("lines_per_order")
    )
    return counts.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def completed_orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Completed valid orders with no valid item, and how many item lines they did receive."""
    job = history_job(spark, folder)
    completed = job.valid_keys.where(F.col("status") == "completed").select("order_id", "order_date")
    valid_ids = job.valid_items.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    lonely = completed.join(valid_ids, "order_id", "left_anti")
    received = job.tagged_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected_lines"),
    )
    return lonely.join(received, "order_id", "left").select(
        "order_id", "order_date",
        F.coalesce("item_lines", F.lit(0)).cast("bigint").alias("item_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
    )


def nonpositive_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders whose revenue is zero or negative, with their negative and zero lines."""
    lines = history_job(spark, folder).completed_lines
    per = lines.groupBy("order_date", "order_id").agg(
        *sum_parts(F.col("amount"), F.col("amount_exact"), "total"),
        F.count_if(F.col("quantity") < 0).alias("negative_lines"),
        F.count_if(F.col("quantity") == 0).alias("zero_lines"),
    ).select("order_id", "order_date", parts_value("total").alias("order_total"), "negative_lines", "zero_lines")
    return per.where(F.col("order_total") <= 0)


def completion_latency(spark: SparkSession, folder: str) -> DataFrame:
    """For orders now completed: time from the first pending to the first completed version."""
    job = history_job(spark, folder)
    completed = job.valid_keys.where(F.col("status") == "completed").select("order_id")
    versions = job.clean_orders.where(F.col("order_id").isNotNull() & F.col("ingested_at").isNotNull())
    firsts = versions.join(completed, "order_id", "left_semi").groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "pending", F.col("ingested_at"))).alias("first_pending"),
        F.min(F.when(F.col("status") == "completed", F.col("ingested_at"))).alias("first_completed"),
    )
    micros = F.unix_micros("first_completed") - F.unix_micros("first_pending")
    return firsts.where(F.col("first_completed") > F.col("first_pending")).select(
        "order_id", "first_pending", "first_completed",
        (micros / F.lit(1_000_000)).cast("bigint").alias("latency_seconds"),
    )


def superseded_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected current versions hiding an older valid version, with the items they orphan."""
    job = history_job(spark, folder)
    passes = F.lit(True)
    for _, failed in order_rules():
        passes = passes & ~failed
    valid_lines = job.clean_orders.where(passes).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("valid_versions")
    )
    rejected = job.rejected_orders.where(F.col("order_id").isNotNull()).select("order_id", REASON)
    orphans = job.tagged_items.where(F.col(REASON) == F.lit(ORPHAN)).where(F.col("order_id").isNotNull()).groupBy(
        "order_id"
    ).agg(F.count(F.lit(1)).alias("orphaned_items"))
    return rejected.join(valid_lines, "order_id").join(orphans, "order_id", "left").select(
        "order_id", REASON, "valid_versions",
        F.coalesce("orphaned_items", F.lit(0)).cast("bigint").alias("orphaned_items"),
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's versions in time order: count, status path, first and last times, changes.

    The path is built per order from its versions only (an order's version count, not the
    table size, bounds each collected list).
    """
    lines = history_job(spark, folder).clean_orders.where(F.col("order_id").isNotNull())
    entries = F.struct(
        F.coalesce(F.unix_micros("ingested_at"), F.lit(-(2**62))).alias("t"),
        F.col("run_date"), F.col("src_file"), F.col("line_no"), F.col("status"),
    )
    grouped = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.collect_list(entries).alias("v"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    ordered = F.array_sort(
        "v",
        lambda a, b: F.when(a["t"] < b["t"], -1).when(a["t"] > b["t"], 1)
        .when(a["run_date"] > b["run_date"], -1).when(a["run_date"] < b["run_date"], 1)
        .when(a["src_file"] > b["src_file"], -1).when(a["src_file"] < b["src_file"], 1)
        .when(a["line_no"] > b["line_no"], -1).when(a["line_no"] < b["line_no"], 1)
        .otherwise(0),
    )
    statuses = F.transform(ordered, lambda e: e["status"])
    changes = F.aggregate(
        F.zip_with(
            F.slice(statuses, 2, 1 << 30),
            F.slice(statuses, 1, F.greatest(F.size(statuses) - 1, F.lit(0))),
            lambda x, y: F.when(x.eqNullSafe(y), 0).otherwise(1),
        ),
        F.lit(0),
        lambda acc, x: acc + F.coalesce(x, F.lit(0)),
    )
    return grouped.select(
        "order_id", "versions", statuses.alias("statuses"), "first_ingested_at", "last_ingested_at",
        changes.cast("int").alias("status_changes"),
    )


def orders_version_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each timed order version with the interval during which it was current."""
    lines = history_job(spark, folder).clean_orders.where(
        F.col("order_id").isNotNull() & F.col("ingested_at").isNotNull()
    )
    w = Window.partitionBy("order_id").orderBy(
        F.col("ingested_at"), F.col("run_date").desc(), F.col("src_file").desc(), F.col("line_no").desc()
    )
    nxt = F.lead("ingested_at").over(w)
    return lines.select(
        "order_id", "src_file", "line_no", "status", "customer_id",
        F.col("ingested_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date and table: lines, lines late for their order, item lines ahead of their order."""
    job = history_job(spark, folder)
    run_day = F.col("run_date").cast("date")
    orders = job.clean_orders.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_date") < F.date_sub(run_day, 1)).alias("late_lines"),
        F.lit(0).cast("bigint").alias("early_lines"),
    ).withColumn("line_table", F.lit("orders"))
    first_seen = job.clean_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("run_date").alias("first")
    )
    # Lines are counted per order and run date before the join, so a standing order is a few rows there.
    items = job.clean_items.groupBy("run_date", "order_id").agg(F.count(F.lit(1)).alias("n")).join(first_seen, "order_id", "left")
    item_counts = items.groupBy("run_date").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("run_date") > F.col("first"), F.col("n")).otherwise(0)).alias("late_lines"),
        F.sum(F.when(F.col("run_date") < F.col("first"), F.col("n")).otherwise(0)).alias("early_lines"),
    ).withColumn("line_table", F.lit("order_items"))
    cols = ["run_date", "line_table", "lines", "late_lines", "early_lines"]
    return orders.select(*cols).unionByName(item_counts.select(*cols))



def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort month (month of a customer's first revenue-bearing order) and later month:
    customers of the cohort ordering in that month, the cohort's size and their ratio.

    Customers are reduced to distinct (customer, month) pairs before any count, so each count
    is a plain aggregation over a table bounded by customers times active months.
    """
    per = _orders_with(history_job(spark, folder), "customer_id").select(
        "customer_id", _month(F.col("order_date")).alias("month")
    ).distinct()
    cohorts = per.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = per.join(cohorts, "customer_id")
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    months_since = (
        (F.substring("month", 1, 4).cast("int") - F.substring("cohort_month", 1, 4).cast("int")) * 12
        + F.substring("month", 6, 2).cast("int") - F.substring("cohort_month", 6, 2).cast("int")
    )
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month", months_since.alias("months_since"), "customers", "cohort_customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"),
    )


# Upper edges of the order-size bands, in currency units; the last band is open-ended.
ORDER_BAND_EDGES = [(100.0, "under_100"), (1000.0, "100_to_1000")]


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue-bearing completed orders per order date and size band, with the band's revenue.

    Bands: ``negative`` and ``zero`` totals (from negative or zero quantities), then positive
    totals split at the edges of ``ORDER_BAND_EDGES``, then ``1000_and_over``; a total that
    is not a number is ``undefined``.
    """
    per = history_job(spark, folder).per_order_parts.withColumn("t", parts_value("total"))
    band = F.when(F.isnan("t"), F.lit("undefined")).when(F.col("t") < 0, F.lit("negative")).when(
        F.col("t") == 0, F.lit("zero")
    )
    for edge, name in ORDER_BAND_EDGES:
        band = band.when(F.col("t") < edge, F.lit(name))
    band = band.otherwise(F.lit("1000_and_over"))
    return per.groupBy("order_date", band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), *merge_parts("total")
    ).select("order_date", "band", "orders", parts_value("total").alias("revenue"))


def shop_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date and shop: revenue of completed lines that arrived in the shop's files,
    and its share of the day's revenue (unrounded; null when the day's revenue is zero)."""
    lines = history_job(spark, folder).completed_lines.withColumn("shop", F.substring_index("src_file", "/", 1))
    per_shop = lines.groupBy("order_date", "shop").agg(*sum_parts(F.col("amount"), F.col("amount_exact"), "total"))
    per_day = per_shop.groupBy("order_date").agg(*merge_parts("total")).select(
        "order_date", parts_value("total").alias("day_revenue")
    )
    return per_shop.select("order_date", "shop", parts_value("total").alias("revenue")).join(per_day, "order_date").select(
        "order_date", "shop", "revenue",
        F.when(F.col("day_revenue") != 0, F.col("revenue") / F.col("day_revenue")).alias("share"),
    )
