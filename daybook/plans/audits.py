"""Audits of the landing zone: delivery log, headers, raw values and raw line structure.

These look at the data before and around cleaning: how files were delivered, which headers
fail, how raw values are spelled, which lines repeat and which ids collide. Every audit is a
grouped aggregation over the raw tables (partial aggregation first, then one shuffle of small
partial rows), so a hot key such as the standing wholesale order costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.parse import parse_iso_date, parse_iso_timestamp, parse_number
from daybook.functions.text import clean_text, is_blank, is_null_token, is_padded, space_trim
from daybook.operators.clean import clean_items
from daybook.plans.history import history_job
from daybook.session import configure
from daybook.sources import headers
from daybook.sources.landing import ITEM_FILE_COLUMNS, LINE_KEY, ORDER_FILE_COLUMNS, Landing, distinct_lines, shop_of


def _landing(spark: SparkSession, folder: str) -> Landing:
    configure(spark)
    return Landing.load(spark, folder)


def validate_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's normalised header names, missing, repeated and extra columns."""
    return headers.validate_file_headers(_landing(spark, folder).files)


def check_run_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The first error (or 'ok') of every run request, with the file counts of its run date."""
    landing = _landing(spark, folder)
    return headers.check_run_inputs(landing.run_requests, landing.files)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once under the same name, with first and last delivery times."""
    files = _landing(spark, folder).files
    return (
        files.groupBy("src_file")
        .agg(
            F.first("kind").alias("kind"),
            F.first("run_date").alias("run_date"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            (F.min("header_line") == F.max("header_line")).alias("same_header"),
        )
        .where("deliveries >= 2")
        .select("src_file", "kind", "run_date", "deliveries", "first_landed_at", "last_landed_at", "same_header")
    )


def _line_stats(rows: DataFrame, kind: str) -> DataFrame:
    """Per file: distinct lines and physical rows, counted in two partial-aggregated steps."""
    per_line = rows.groupBy("src_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("rows")
    ).withColumn("kind", F.lit(kind))


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: deliveries logged, distinct lines loaded, extra copies and header-only flag."""
    landing = _landing(spark, folder)
    logged = landing.files.groupBy("src_file", "kind").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("landed_at").alias("first_landed_at")
    )
    loaded = _line_stats(landing.order_rows, "orders").unionByName(_line_stats(landing.item_rows, "order_items"))
    both = logged.join(loaded, ["src_file", "kind"], "full")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return both.select(
        "src_file",
        "kind",
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        lines.alias("lines"),
        (F.coalesce(F.col("rows"), F.lit(0)) - lines).cast("bigint").alias("repeated_copies"),
        "first_landed_at",
        (lines == 0).alias("header_only"),
    )


def status_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw status spelling with its cleaned value and line count."""
    lines = distinct_lines(_landing(spark, folder).order_rows)
    clean_status = F.lower(clean_text(F.col("raw_status")))
    return (
        lines.groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "raw_status",
            clean_status.alias("clean_status"),
            "lines",
            F.coalesce(clean_status == F.lit("completed"), F.lit(False)).alias("counts_as_completed"),
        )
    )


def _typed_null(column: str) -> Column | None:
    """Null test of a column after typing, for the typed columns only."""
    typed = {
        "order_date": parse_iso_date,
        "ingested_at": parse_iso_timestamp,
        "quantity": parse_number,
        "unit_price": parse_number,
    }.get(column)
    if typed is None:
        return None
    return typed(clean_text(F.col(column))).isNull()


def _profile(lines: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One aggregation pass computing every count for every column, then one row per column."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in columns:
        raw = F.col(c)
        cleaned_null = clean_text(raw).isNull()
        typed_null = _typed_null(c)
        unreadable = F.lit(False) if typed_null is None else (~cleaned_null & typed_null)
        aggs += [
            F.count_if(raw.isNull()).alias(f"{c}__raw_null"),
            F.count_if(is_null_token(raw)).alias(f"{c}__null_token"),
            F.count_if(is_blank(raw)).alias(f"{c}__blank"),
            F.count_if(is_padded(raw)).alias(f"{c}__padded"),
            F.count_if(unreadable).alias(f"{c}__unreadable"),
        ]
    one = lines.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{c}__{m}").alias(m) for m in ("raw_null", "null_token", "blank", "padded", "unreadable")],
        )
        for c in columns
    ])
    return one.select(F.lit(table).alias("line_table"), "lines", F.inline(rows)).select(
        "line_table", "column_name", "lines", "raw_null", "null_token", "blank", "padded", "unreadable",
        (F.col("raw_null") + F.col("null_token") + F.col("blank") + F.col("unreadable")).alias("clean_null"),
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, null tokens, blanks, padding, unreadable values and cleaned nulls per raw column."""
    landing = _landing(spark, folder)
    return _profile(distinct_lines(landing.order_rows), "order_rows", ORDER_FILE_COLUMNS).unionByName(
        _profile(distinct_lines(landing.item_rows), "order_item_rows", ITEM_FILE_COLUMNS)
    )


def padded_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order ids written in more than one raw spelling across order and item lines.

    Of several spellings at least one differs from the cleaned id. Only lines of ids with such a
    spelling are deduplicated and counted, so tasks hold no more than those.
    """
    landing = _landing(spark, folder)

    def spellings(rows: DataFrame, table: str) -> DataFrame:
        return rows.select(
            *LINE_KEY,
            clean_text(F.col("order_id")).alias("order_id"),
            F.col("order_id").alias("raw"),
            F.lit(table).alias("t"),
        ).where(F.col("order_id").isNotNull())

    lines = spellings(landing.order_rows, "orders").unionByName(spellings(landing.item_rows, "items"))
    changed = lines.where(F.col("raw") != F.col("order_id")).select("order_id").distinct()
    # The few changed ids are hashed; sorting all lines for the join would take more memory.
    both = lines.join(changed.hint("shuffle_hash"), "order_id", "left_semi").distinct()
    per_spelling = both.groupBy("order_id", "raw").agg(
        F.count_if(F.col("t") == "orders").alias("o"), F.count_if(F.col("t") == "items").alias("i")
    )
    grouped = per_spelling.groupBy("order_id").agg(
        F.array_sort(F.collect_list("raw")).alias("spellings"),
        F.sum("o").alias("order_lines"),
        F.sum("i").alias("item_lines"),
        F.min(space_trim(F.col("raw")) == F.col("order_id")).alias("space_trim_only_joins"),
    )
    return grouped.where(F.size("spellings") > 1)


def repeated_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines repeated inside one file (same raw values, nulls equal), with copies and first line."""
    lines = distinct_lines(_landing(spark, folder).item_rows)
    key = ["src_file", "item_id", "order_id", "product_id", "quantity", "unit_price", "ingested_at"]
    return (
        lines.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"))
        .where("copies >= 2")
    )


def conflicting_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned item ids whose lines carry more than one distinct cleaned content."""
    items = clean_items(distinct_lines(_landing(spark, folder).item_rows)).where(F.col("item_id").isNotNull())
    combo = F.struct("order_id", "product_id", "quantity", "unit_price")
    per_combo = items.groupBy("item_id", combo.alias("combo")).agg(F.count(F.lit(1)).alias("n"))
    files = items.groupBy("item_id").agg(F.count_distinct("src_file").alias("files"))
    conflicted = per_combo.groupBy("item_id").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("variants")
    ).where("variants > 1")
    return conflicted.join(files, "item_id").select("item_id", "lines", "variants", "files")


def heaviest_orders(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` order ids with the most item lines and their share of all id-carrying lines.

    A distributed top-k (``orderBy`` + ``limit``): each partition keeps its own best ``top``
    rows, so only ``top`` rows per partition reach the final merge.
    """
    lines = distinct_lines(_landing(spark, folder).item_rows).select(
        clean_text(F.col("order_id")).alias("order_id")
    ).where(F.col("order_id").isNotNull())
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("total"))
    best = counts.orderBy(F.col("lines").desc(), F.col("order_id")).limit(top)
    place = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("order_id")))
    # ``total`` is a single-row aggregate: the product adds one column to the top rows.
    return best.crossJoin(total).select(
        place.cast("int").alias("place"), "order_id", "lines", (F.col("lines") / F.col("total")).alias("share")
    )


def shop_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: files, bad headers, re-deliveries, lines and rejected rows of the full history."""
    landing = _landing(spark, folder)
    checked = headers.validate_file_headers(landing.files).select("src_file", "ok")
    per_file = landing.files.groupBy("src_file").agg(F.count(F.lit(1)).alias("deliveries")).join(checked, "src_file")
    files = per_file.groupBy(shop_of(F.col("src_file")).alias("shop")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("ok")).alias("bad_header_files"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_files"),
    )

    def per_shop(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(shop_of(F.col("src_file")).alias("shop")).agg(F.count(F.lit(1)).alias(name))

    job = history_job(spark, folder)
    parts = [
        per_shop(distinct_lines(landing.order_rows), "order_lines"),
        per_shop(distinct_lines(landing.item_rows), "item_lines"),
        per_shop(job.rejected_orders, "rejected_orders"),
        per_shop(job.rejected_items, "rejected_items"),
    ]
    out = files
    for p in parts:
        out = out.join(p, "shop", "left")
    counts = ["order_lines", "item_lines", "rejected_orders", "rejected_items"]
    return out.select(
        "shop", "files", "bad_header_files", "redelivered_files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def shop_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of the whole-history batch per shop, run date, table and reason.

    Shows which upstream source produces which defect, and when; every count comes from one
    aggregation over the tagged orders and items.
    """
    job = history_job(spark, folder)

    def per(df: DataFrame, table: str) -> DataFrame:
        return (
            df.groupBy(shop_of(F.col("src_file")).alias("shop"), "run_date", F.col("rejection_reason"))
            .agg(F.count(F.lit(1)).alias("rejects"))
            .withColumn("line_table", F.lit(table))
        )

    cols = ["shop", "run_date", "line_table", "rejection_reason", "rejects"]
    return per(job.rejected_orders, "orders").select(*cols).unionByName(
        per(job.rejected_items, "order_items").select(*cols)
    )
