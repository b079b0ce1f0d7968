"""Daily revenue as it would be without one of the delivered files, for every file in one pass.

Leaving a file out changes an order in two ways only. If the file brought the order's current
version, the best version of the other files takes its place; and the file's own item lines no
longer count. So an order needs two versions (its best, and its best from any other file), the
totals of its item lines, and those per file. Each file's effect on a day is the sum of what it
changes on the orders that it touches, added to the day's totals.

The work grows with the pairs of order and file, not with files times orders, and an order with a
large share of all lines counts as one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.exact import SUM_TYPE, fitting, parts_cents
from daybook.operators.dedup import version_rank_key
from daybook.operators.validate import item_row_reason
from daybook.session import work_dir
from daybook.sinks.files import write_parquet

#: Exact parts of a sum that can be taken away again: decimals, amounts too large or fine for them
#: with their number, and how many infinite and undefined amounts there are.
PARTS = ["dec", "rest", "n_rest", "n_pinf", "n_ninf", "n_nan"]
_INF = float("inf")


def _zero(part: str) -> Column:
    return F.lit(0).cast({"dec": SUM_TYPE, "rest": "double"}.get(part, "long"))


def item_parts_per_file(clean_items: DataFrame) -> DataFrame:
    """Per order id and file: the lines that pass the item rules and the parts of their amounts."""
    amount = F.col("quantity") * F.col("unit_price")
    exact = fitting(amount, F.col("quantity_exact") * F.col("unit_price_exact"))
    finite = ~F.isnan(amount) & (F.abs(amount) != _INF)
    sums = {
        "dec": F.sum(F.when(finite, exact)),
        "rest": F.sum(F.when(finite & exact.isNull(), amount)),
        "n_rest": F.count_if(finite & exact.isNull()),
        "n_pinf": F.count_if(amount == _INF),
        "n_ninf": F.count_if(amount == -_INF),
        "n_nan": F.count_if(F.isnan(amount)),
    }
    counted = clean_items.where(F.col("order_id").isNotNull() & item_row_reason().isNull())
    return counted.groupBy("order_id", "src_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.coalesce(c, _zero(p)).alias(p) for p, c in sums.items()]
    )


def two_best_versions(clean_orders: DataFrame) -> DataFrame:
    """Per order id: the current version as ``first`` and the best one from another file as ``second``."""
    line = F.struct("src_file", "customer_id", "order_date", "status")
    best = clean_orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "src_file").agg(
        F.min(F.struct(version_rank_key(F.col("ingested_at")).alias("key"), line.alias("line"))).alias("best")
    )
    # Spark keeps two rows per order in every task before it shuffles them for this window.
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("best"))
    ranked = best.withColumn("place", place).where("place <= 2")
    return ranked.groupBy("order_id").agg(
        F.max(F.when(F.col("place") == 1, F.col("best.line"))).alias("first"),
        F.max(F.when(F.col("place") == 2, F.col("best.line"))).alias("second"),
    )


def _completed(version: Column) -> Column:
    """Whether a version is valid and completed."""
    return version["customer_id"].isNotNull() & version["order_date"].isNotNull() & (version["status"] == "completed")


def _day_row(counted: Column, version: Column, sign: int, parts: dict[str, Column]) -> Column:
    """What an order adds to its day, or takes from it; without a day if it has no revenue."""
    return F.struct(
        F.when(F.coalesce(counted, F.lit(False)), version["order_date"]).alias("order_date"),
        F.lit(sign).cast("long").alias("orders"),
        *[(F.lit(sign) * c).cast(_type(p)).alias(p) for p, c in parts.items()],
    )


def _type(part: str) -> str:
    return {"dec": SUM_TYPE, "rest": "double"}.get(part, "long")


def _daily(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "order_date").agg(*[F.sum(c).alias(c) for c in ["orders", *PARTS]])


def _written(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def revenue_without_each_file(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Days whose revenue or number of orders differs without a file, one row per file and day.

    Returns src_file, order_date, change (new, removed or changed), total_revenue and orders_count;
    the last two are those without the file, and null for a day that is gone.
    """
    # The days, the orders and the files' own lines each need these, so they are computed once.
    out = work_dir(clean_items.sparkSession, "without_each_file")
    by_file = _written(item_parts_per_file(clean_items), f"{out}/items")
    totals = by_file.groupBy("order_id").agg(*[F.sum(c).alias(f"all_{c}") for c in ["lines", *PARTS]])
    orders = _written(two_best_versions(clean_orders).join(totals, "order_id"), f"{out}/orders")
    whole = {p: F.col(f"all_{p}") for p in PARTS}
    now = _completed(F.col("first"))
    days = _daily(orders.select(_day_row(now, F.col("first"), 1, whole).alias("d")).select("d.*").where("order_date is not null"))

    # A file touches an order by bringing its current version, its items or both.
    current = orders.select("order_id", "first.src_file", F.lit(0).cast("long").alias("lines"), *[_zero(p).alias(p) for p in PARTS])
    touched = by_file.unionByName(current).groupBy("order_id", "src_file").agg(*[F.sum(c).alias(c) for c in ["lines", *PARTS]])
    left = touched.join(orders, "order_id").withColumn(
        "version", F.when(F.col("src_file") == F.col("first.src_file"), F.col("second")).otherwise(F.col("first"))
    )
    remaining = {p: F.col(f"all_{p}") - F.col(p) for p in PARTS}
    then = _completed(F.col("version")) & (F.col("all_lines") > F.col("lines"))
    changes = left.select(
        "src_file",
        F.inline(F.array(_day_row(then, F.col("version"), 1, remaining), _day_row(now, F.col("first"), -1, whole))),
    )
    effects = _daily(changes.where("order_date is not null"), "src_file")
    before = days.select("order_date", *[F.col(c).alias(f"before_{c}") for c in ["orders", *PARTS]])
    joined = effects.join(before, "order_date", "left")
    after = {c: F.col(c) + F.coalesce(F.col(f"before_{c}"), _zero(c)) for c in ["orders", *PARTS]}
    return _compared(joined.select(
        "src_file",
        "order_date",
        *_revenue({c: F.coalesce(F.col(f"before_{c}"), _zero(c)) for c in after}, "old"),
        *_revenue(after, "new"),
    ))


def _revenue(sums: dict[str, Column], prefix: str) -> list[Column]:
    """Parts of a day's revenue in the form that :func:`parts_cents` reads, and its orders."""
    return [
        sums["orders"].alias(f"{prefix}_orders"),
        sums["dec"].cast(SUM_TYPE).alias(f"{prefix}_dec"),
        F.when(sums["n_rest"] > 0, sums["rest"]).alias(f"{prefix}_rest"),
        *[(sums[f"n_{p}"] > 0).alias(f"{prefix}_{p}") for p in ("pinf", "ninf", "nan")],
    ]


def _compared(days: DataFrame) -> DataFrame:
    found = days.select(
        "src_file", "order_date", "old_orders", "new_orders", parts_cents("old").alias("old"), parts_cents("new").alias("new")
    )
    differs = (F.col("old_orders") != F.col("new_orders")) | ~F.col("old").eqNullSafe(F.col("new"))
    change = (
        F.when((F.col("old_orders") == 0) & (F.col("new_orders") > 0), "new")
        .when((F.col("old_orders") > 0) & (F.col("new_orders") == 0), "removed")
        .when((F.col("old_orders") > 0) & differs, "changed")
    )
    there = F.col("new_orders") > 0
    return found.withColumn("change", change).where("change is not null").select(
        *["src_file", "order_date", "change", F.when(there, F.col("new")).alias("total_revenue")],
        F.when(there, F.col("new_orders")).alias("orders_count"),
    )
