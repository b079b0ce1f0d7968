"""Revenue of completed orders.

A completed order is a valid current order whose status is exactly ``completed``. Each valid
item line of such an order contributes ``quantity * unit_price`` to the order's date. Revenue
is summed per order first and per day second: the first aggregation is partial on the map side,
so even an order holding a large share of all lines reaches its reducer as a few partial sums,
and after it a plain count per day equals the distinct order count. Sums are exact and
order-independent (:mod:`daybook.functions.exact`): the daily figure is the exact total of
the written quantities times prices, rounded half to even to cents, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.exact import exact_amount, merge_parts, parts_cents, parts_value, sum_parts
from daybook.operators.validate import REASON


def completed_lines(tagged_items: DataFrame) -> DataFrame:
    """Valid item lines of completed orders with the order's date and the line amount.

    Carries the line's product, quantity, price and run date too, for the analytics built on it.
    """
    return tagged_items.where(
        F.col(REASON).isNull() & (F.col("order_status") == F.lit("completed"))
    ).select(
        "src_file",
        "line_no",
        "run_date",
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        "quantity_exact",
        (F.col("quantity") * F.col("unit_price")).alias("amount"),
        exact_amount(F.col("quantity_exact"), F.col("unit_price_exact")).alias("amount_exact"),
    )


def revenue_per_order_parts(lines: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Per completed order: exact partial sums of its amounts and its line count."""
    return lines.groupBy(*scope, "order_date", "order_id").agg(
        *sum_parts(F.col("amount"), F.col("amount_exact"), "total"),
        F.count(F.lit(1)).alias("items"),
    )


def revenue_per_order(lines: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per completed order with at least one valid item: unrounded total and line count."""
    return revenue_per_order_parts(lines, scope).select(
        *scope,
        "order_date", "order_id", parts_value("total").alias("order_total"), "items"
    )


def daily_revenue(per_order_parts: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per order date: revenue rounded once to cents, and the number of orders."""
    return (
        per_order_parts.groupBy(*scope, "order_date")
        .agg(*merge_parts("total"), F.count(F.lit(1)).alias("orders_count"))
        .select(
            *scope,
            "order_date",
            parts_cents("total").alias("total_revenue"),
            "orders_count",
        )
    )

