"""Validation rules and quarantine of orders and order items.

A rule is a reason code and a failure predicate; an ordered list of rules becomes one
``CASE WHEN`` chain, so each row gets at most one reason, the first that applies. A null
predicate counts as "not failed", so every null test is spelled out.

Orders are validated after deduplication: a newer invalid version hides an older valid one.
An item is an orphan when its order id is null or is not the id of a valid current order, of
any status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import left_join_on_key

REASON = "rejection_reason"

# Order rules in priority order: the first required field that is null names the rejection.
ORDER_REQUIRED_FIELDS = [
    ("null_order_id", "order_id"),
    ("null_customer_id", "customer_id"),
    ("null_order_date", "order_date"),
    ("null_status", "status"),
]
ORPHAN = "orphan_item"


def order_rules() -> list[tuple[str, Column]]:
    """Order rules in priority order."""
    return [(reason, F.col(field).isNull()) for reason, field in ORDER_REQUIRED_FIELDS]


def item_row_rules() -> list[tuple[str, Column]]:
    """Item row rules in priority order; the orphan rule comes after them."""
    return [
        ("null_quantity", F.col("quantity").isNull()),
        ("invalid_unit_price", F.col("unit_price").isNull() | (F.col("unit_price") <= 0)),
    ]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing rule, or null when all pass."""
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def tag_orders(latest: DataFrame) -> DataFrame:
    """Current order versions with ``rejection_reason`` (null when valid)."""
    return latest.withColumn(REASON, first_failure(order_rules()))


def valid_order_keys(tagged_orders: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Ids of valid current orders, of any status, with their status and date."""
    return tagged_orders.where(F.col(REASON).isNull() & F.col("order_id").isNotNull()).select(
        *scope, "order_id", "status", "order_date"
    )


def item_row_reason() -> Column:
    """The quantity and price rules, which need no order."""
    return first_failure(item_row_rules())


def tag_items(
    clean_items: DataFrame,
    valid_keys: DataFrame,
    hot: DataFrame | None = None,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Item lines with ``rejection_reason`` and, for matched items, their order's status and date.

    One left join serves every line. Lines that pass the row rules and carry an id join on the id
    and an even tag made of it; every other line is already decided (rejected by a row rule, or an
    orphan for lack of an id) and gets an odd tag made of its place, which no order has. That keeps
    the join a single pass over the lines and spreads the lines without an id over all reducers.
    The tag also makes both sides shuffle for this join alone, which is what lets adaptive
    execution split a partition that holds one order's many lines.
    ``hot`` optionally lists order ids heavy enough to join by broadcast instead of shuffle.
    """
    orders = valid_keys.select(
        *scope,
        "order_id",
        _order_tag().alias("_join_tag"),
        F.col("status").alias("order_status"),
        F.col("order_date").alias("order_date"),
        F.lit(True).alias("order_found"),
    )
    row_reason = item_row_reason()
    staged = clean_items.withColumn(REASON, row_reason)
    joinable = F.col(REASON).isNull() & F.col("order_id").isNotNull()
    keyed = staged.withColumn(
        "_join_tag", F.when(joinable, _order_tag()).otherwise(F.xxhash64("src_file", "line_no").bitwiseOR(F.lit(1)))
    ).withColumn("_join_id", F.coalesce(F.col("order_id"), F.lit("")))
    right = orders.withColumnRenamed("order_id", "_join_id")
    matched = left_join_on_key(keyed, right, [*scope, "_join_id", "_join_tag"], _hot_keys(hot, scope))
    decided = F.coalesce(F.col(REASON), F.when(F.col("order_found").isNull(), F.lit(ORPHAN)))
    return matched.withColumn(REASON, decided).drop("order_found", "_join_id", "_join_tag")


def _order_tag() -> Column:
    return F.shiftleft(F.xxhash64("order_id"), 1)


def _hot_keys(hot: DataFrame | None, scope: tuple[str, ...]) -> DataFrame | None:
    """Hot order ids as join keys of lines that take part in the order lookup."""
    if hot is None:
        return None
    return hot.select(*scope, F.col("order_id").alias("_join_id"), _order_tag().alias("_join_tag"))
