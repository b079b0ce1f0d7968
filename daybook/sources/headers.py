"""Header checks of delivered files and pre-run checks of run requests.

A file is judged by the header line of its earliest delivery. Names are split on commas,
stripped of whitespace and of surrounding double quotes, and lower-cased. A file is usable
when no required column is missing and no name repeats after normalising; extra columns are
always allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.parse import is_valid_run_date
from daybook.functions.text import unicode_trim

# Columns a file must carry, per kind of file.
REQUIRED_COLUMNS = {
    "orders": ["order_id", "customer_id", "order_date", "status", "ingested_at"],
    "order_items": ["order_id", "quantity", "unit_price", "ingested_at"],
}

# Optional columns each kind may carry besides the required ones.
OPTIONAL_COLUMNS = {
    "orders": ["channel", "note"],
    "order_items": ["item_id", "product_id"],
}


def _by_kind(kind: Column, table: dict[str, list[str]]) -> Column:
    arrays = {k: F.array(*[F.lit(v) for v in sorted(vs)]) for k, vs in table.items()}
    expr = F.when(kind == "orders", arrays["orders"]).when(kind == "order_items", arrays["order_items"])
    return expr.otherwise(F.array().cast("array<string>"))


def normalized_names(header_line: Column) -> Column:
    """Header names in order: whitespace, then surrounding double quotes removed, lower-cased."""
    def norm(name: Column) -> Column:
        stripped = unicode_trim(name)
        unquoted = F.regexp_replace(stripped, r'^"(.*)"$', "$1")
        return F.lower(unquoted)

    return F.transform(F.split(header_line, ",", -1), norm)


def validate_file_headers(files: DataFrame) -> DataFrame:
    """One row per distinct ``src_file`` with its names, missing, repeated and extra columns.

    The earliest delivery (by ``landed_at``, then ``delivery_id``) decides; the choice is a
    grouped ``min_by``, so a re-delivered file never needs a window or a sort of the log.
    """
    first = files.groupBy("src_file").agg(
        F.min_by(
            F.struct("kind", "header_line"),
            F.struct("landed_at", "delivery_id"),
        ).alias("first")
    )
    names = F.col("names")
    required = _by_kind(F.col("kind"), REQUIRED_COLUMNS)
    known = F.array_union(required, _by_kind(F.col("kind"), OPTIONAL_COLUMNS))
    occurs_twice = F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)
    out = first.select(
        "src_file",
        F.col("first.kind").alias("kind"),
        normalized_names(F.col("first.header_line")).alias("names"),
    ).select(
        "src_file",
        "kind",
        "names",
        F.array_sort(F.array_except(required, names)).alias("missing"),
        F.array_sort(F.array_distinct(occurs_twice)).alias("repeated"),
        F.array_sort(F.array_except(names, known)).alias("extra"),
    )
    return out.withColumn("ok", (F.size("missing") == 0) & (F.size("repeated") == 0))


def good_files(files: DataFrame) -> DataFrame:
    """Names of files whose header passes the check."""
    return validate_file_headers(files).where("ok").select("src_file")


def check_run_inputs(run_requests: DataFrame, files: DataFrame) -> DataFrame:
    """The first error of each run request, or 'ok', with the file counts of its run date.

    Checks in order: a malformed run date, no orders file, no order-items file, any file of the
    run date failing the header check. Counts are computed per run date over the delivery log
    and joined to the requests, so the work is one aggregation whatever the request count.
    """
    checked = validate_file_headers(files).select("src_file", F.col("ok").alias("header_ok"))
    per_date = (
        files.select("src_file", "kind", "run_date")
        .dropDuplicates(["src_file"])
        .join(checked, "src_file")
        .groupBy("run_date")
        .agg(
            F.count_if(F.col("kind") == "orders").alias("orders_files"),
            F.count_if(F.col("kind") == "order_items").alias("item_files"),
            F.count_if(~F.col("header_ok")).alias("bad_files"),
        )
    )
    valid = is_valid_run_date(F.col("run_date"))
    joined = run_requests.join(per_date, "run_date", "left")
    orders_files = F.when(valid, F.coalesce("orders_files", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    item_files = F.when(valid, F.coalesce("item_files", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    status = (
        F.when(~valid, "bad_run_date")
        .when(orders_files == 0, "missing_orders_file")
        .when(item_files == 0, "missing_items_file")
        .when(F.coalesce("bad_files", F.lit(0)) > 0, "bad_header")
        .otherwise("ok")
    )
    return joined.select(
        "run_id",
        "run_date",
        status.alias("status"),
        orders_files.alias("orders_files"),
        item_files.alias("item_files"),
    )
