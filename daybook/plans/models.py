"""SQL-style staging models, the revenue mart and the audit checks over them.

These restate the job as layered SQL relations: ``stg_orders`` (drop id-less lines, trim
ASCII spaces, lower-case status, cast, keep the newest version per id), ``stg_order_items``
(trim ids, cast quantity and price to two-place decimals) and ``mart_daily_revenue`` (exact,
unrounded revenue of completed orders per order date). They differ from the cleaning job on
purpose: only spaces are trimmed, null tokens are ordinary text, amounts are decimals.

Casts are lenient by default (unreadable values become null). ``strict=True`` fails the job on
the first value a cast cannot read, as a plain SQL ``CAST`` would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dedup import latest_versions, rank_versions
from daybook.plans.history import history_job
from daybook.session import configure, work_dir
from daybook.functions.parse import parse_decimal_2, parse_iso_date, parse_iso_timestamp
from daybook.functions.text import space_trim
from daybook.sources.landing import Landing, distinct_lines
from daybook.sinks.files import write_parquet

STG_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "ingested_at"]
STG_ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "ingested_at"]


def _trim(name: str) -> Column:
    return space_trim(F.col(name))


def _cast(raw: Column, parsed: Column, what: str, strict: bool) -> Column:
    """``parsed``, or in strict mode an error when a non-null raw value does not parse."""
    if not strict:
        return parsed
    message = F.concat(F.lit(f"cannot cast {what}: "), raw)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def staged_order_lines(order_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Order lines with a non-blank id, space-trimmed and cast; one row per line."""
    return order_lines.where(F.col("order_id").isNotNull() & (space_trim(F.col("order_id")) != "")).select(
        "src_file",
        "line_no",
        "run_date",
        _trim("order_id").alias("order_id"),
        _trim("customer_id").alias("customer_id"),
        _cast(F.col("order_date"), parse_iso_date(_trim("order_date")), "order_date", strict).alias("order_date"),
        F.lower(_trim("status")).alias("status"),
        _cast(F.col("ingested_at"), parse_iso_timestamp(_trim("ingested_at")), "ingested_at", strict).alias("ingested_at"),
    )


def stg_orders_model(order_lines: DataFrame, strict: bool = False) -> DataFrame:
    """The staged orders: the newest version per trimmed id, nulls last, earliest line on ties."""
    staged = staged_order_lines(order_lines, strict)
    payload = ["customer_id", "order_date", "status", "ingested_at"]
    return latest_versions(staged, ["order_id"], payload).select(*STG_ORDER_COLUMNS)


def stg_order_items_model(item_lines: DataFrame, strict: bool = False) -> DataFrame:
    """The staged items: trimmed ids, two-place decimal quantity and price; nothing dropped."""
    return item_lines.select(
        _trim("item_id").alias("item_id"),
        _trim("order_id").alias("order_id"),
        _trim("product_id").alias("product_id"),
        _cast(F.col("quantity"), parse_decimal_2(_trim("quantity")), "quantity", strict).alias("quantity"),
        _cast(F.col("unit_price"), parse_decimal_2(_trim("unit_price")), "unit_price", strict).alias("unit_price"),
        _cast(F.col("ingested_at"), parse_iso_timestamp(_trim("ingested_at")), "ingested_at", strict).alias("ingested_at"),
    )


def mart_daily_revenue_model(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Exact unrounded revenue and completed orders per order date from the staged relations.

    Items are summed per order id first, so the join moves one row per order, however many lines
    an order has. Orders are unique per id after staging, so rows per day are distinct orders.
    """
    totals = (
        stg_order_items.where("quantity IS NOT NULL AND unit_price > 0")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("order_total"))
    )
    completed = stg_orders.where("status = 'completed'").dropna(subset=["order_id", "customer_id", "order_date"])
    return (
        completed.join(totals, "order_id")
        .groupBy("order_date")
        .agg(F.sum("order_total").cast("decimal(38,4)").alias("total_revenue"), F.count("*").alias("orders_count"))
    )


def _lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    landing = Landing.load(spark, folder)
    return distinct_lines(landing.order_rows), distinct_lines(landing.item_rows)


def stg_orders(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The staged orders over every distinct order line (headers are not checked)."""
    orders, _ = _lines(spark, folder)
    return stg_orders_model(orders, strict)


def stg_order_items(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The staged items over every distinct item line."""
    _, items = _lines(spark, folder)
    return stg_order_items_model(items, strict)


def mart_daily_revenue(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The revenue mart computed from the staged relations."""
    orders, items = _lines(spark, folder)
    return mart_daily_revenue_model(stg_orders_model(orders, strict), stg_order_items_model(items, strict))


def staging_and_mart_build(
    spark: SparkSession, folder: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the layers as tables: staged orders, staged items, then the mart from those tables.

    Each layer is written as Parquet and the next layer reads the written table, so the mart
    never recomputes staging and a lost executor only recomputes its own layer.
    """
    orders, items = _lines(spark, folder)
    out = (output_dir or work_dir(spark, "models")).rstrip("/")
    write_parquet(stg_orders_model(orders, strict), f"{out}/stg_orders")
    write_parquet(stg_order_items_model(items, strict), f"{out}/stg_order_items")
    mart = mart_daily_revenue_model(
        spark.read.parquet(f"{out}/stg_orders"), spark.read.parquet(f"{out}/stg_order_items")
    )
    write_parquet(mart, f"{out}/mart_daily_revenue")
    return spark.read.parquet(f"{out}/mart_daily_revenue")


def rank_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged order line numbered newest first within its space-trimmed id."""
    orders, _ = _lines(spark, folder)
    staged = staged_order_lines(orders)
    return staged.select(
        "src_file", "line_no", "order_id", "ingested_at",
        rank_versions(staged, "order_id").alias("version_rank"),
    )


def check_counts(stg_orders_df: DataFrame, stg_items_df: DataFrame) -> DataFrame:
    """The four audit checks as ``(check_name, violations)`` rows."""
    any_null = F.col("order_id").isNull()
    for c in ("customer_id", "order_date", "status"):
        any_null = any_null | F.col(c).isNull()
    order_nulls = stg_orders_df.agg(F.count_if(any_null).alias("n")).select(F.lit("orders_null_violations").alias("check_name"), "n")
    dup = (
        stg_orders_df.groupBy("order_id").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("duplicate_order_ids").alias("check_name"), "n")
    )
    bad_items = stg_items_df.agg(
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull() | (F.col("unit_price") <= 0)).alias("n")
    ).select(F.lit("invalid_items").alias("check_name"), "n")
    # Lines are counted per order id before the join, so an order with very many lines is one row there.
    orphans = (
        stg_items_df.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
        .join(stg_orders_df.select("order_id"), "order_id", "left_anti")
        .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("n")).select(F.lit("orphan_items").alias("check_name"), "n")
    )
    return order_nulls.unionByName(dup).unionByName(bad_items).unionByName(orphans).withColumnRenamed("n", "violations")


def quality_checks_run(spark: SparkSession, folder: str) -> DataFrame:
    """One violation count per audit check over the staged relations; nothing fails on them."""
    orders, items = _lines(spark, folder)
    return check_counts(stg_orders_model(orders), stg_order_items_model(items))


def strict_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values a strict staging cast would fail on, per table, column and value, with line counts."""
    orders, items = _lines(spark, folder)

    def violations(lines: DataFrame, table: str, parsers: dict) -> DataFrame:
        entries = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_value"), parse(_trim(col)).isNull().alias("bad"))
            for col, parse in parsers.items()
        ])
        return (
            lines.select(F.inline(entries))
            .where(F.col("raw_value").isNotNull() & F.col("bad"))
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(table).alias("line_table"), "column_name", "raw_value", "lines")
        )

    return violations(orders, "order_rows", {"order_date": parse_iso_date, "ingested_at": parse_iso_timestamp}).unionByName(
        violations(items, "order_item_rows", {
            "quantity": parse_decimal_2, "unit_price": parse_decimal_2, "ingested_at": parse_iso_timestamp,
        })
    )


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Space-trimmed order ids found on two or more distinct raw order lines."""
    orders, _ = _lines(spark, folder)
    ids = orders.select(_trim("order_id").alias("order_id")).where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    return ids.groupBy("order_id").agg(F.count(F.lit(1)).alias("cnt")).where("cnt > 1")


def job_model_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day comparison of the cleaning job's daily revenue with the SQL mart's."""
    job = history_job(spark, folder).daily.select(
        "order_date", F.col("total_revenue").alias("job_revenue"), F.col("orders_count").alias("job_orders")
    )
    orders, items = _lines(spark, folder)
    mart = mart_daily_revenue_model(stg_orders_model(orders), stg_order_items_model(items)).select(
        "order_date", F.col("total_revenue").alias("model_revenue"), F.col("orders_count").alias("model_orders")
    )
    both = job.join(mart, "order_date", "full")
    same = (
        F.col("job_orders").isNotNull() & F.col("model_orders").isNotNull()
        & (F.col("job_orders") == F.col("model_orders"))
        & (F.abs(F.col("job_revenue") - F.bround(F.col("model_revenue"), 2).cast("double")) < 0.005)
    )
    return both.select(
        "order_date", "job_revenue", "job_orders", "model_revenue", "model_orders",
        F.coalesce(same, F.lit(False)).alias("same"),
    )
