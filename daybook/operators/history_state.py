"""How the current orders and the daily revenue evolve as run dates are applied in order.

Folding run dates one by one into a current-orders table (keep the winning version per id)
is a running minimum under the version order, and daily revenue after run date ``d`` is a
sum of each order's contribution as of ``d``. Both change only at the run dates where an
order receives a line, so instead of recomputing the whole state after every run date these
operators compute, in one distributed job:

* per order id, its state at each run date where it receives an order line (a running
  ``min`` over a window whose rows are that order's run dates, bounded by the calendar);
* per order id, its revenue contribution at each run date where it receives an order or item
  line, and the change from its previous contribution;
* per order date, the running sum of those changes, which is the daily table after each run
  date, exactly as a full recomputation over the run dates so far would give it.

Per-order rows are pre-aggregated per run date before any window, so an order with a huge
number of item lines contributes one row per run date, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.exact import SUM_TYPE, fitting, parts_cents
from daybook.operators.dedup import version_rank_key
from daybook.operators.validate import item_row_reason

STATE_FIELDS = ["src_file", "line_no", "run_date", "customer_id", "order_date", "status", "ingested_at", "channel", "note"]


def best_line_per_run_date(clean_orders: DataFrame) -> DataFrame:
    """Per (order id, run date): the winning line among that run date's lines, with its rank key."""
    lines = clean_orders.where(F.col("order_id").isNotNull())
    return lines.groupBy("order_id", "run_date").agg(
        F.min(F.struct(version_rank_key(F.col("ingested_at")).alias("key"), F.struct(*STATE_FIELDS).alias("line"))).alias("best"),
        F.count(F.lit(1)).alias("lines"),
    )


def order_states(clean_orders: DataFrame) -> DataFrame:
    """Each order's current version after each run date that brings it a line.

    Columns: ``order_id``, ``run_date`` (a change point), ``next_run_date`` (the order's next
    change point, null for the last), ``versions`` (lines so far), the current line's fields
    and ``rejection_reason`` of the current version (null when valid).
    """
    per_day = best_line_per_run_date(clean_orders)
    w = Window.partitionBy("order_id").orderBy("run_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_day.select(
        "order_id",
        "run_date",
        F.lead("run_date").over(w).alias("next_run_date"),
        F.sum("lines").over(running).alias("versions"),
        F.min("best").over(running)["line"].alias("line"),
    )
    cols = [F.col(f"line.{f}").alias(f) for f in STATE_FIELDS if f != "run_date"]
    flat = state.select("order_id", "run_date", "next_run_date", "versions", F.col("line.run_date").alias("line_run_date"), *cols)
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
        .when(F.col("order_date").isNull(), F.lit("null_order_date"))
        .when(F.col("status").isNull(), F.lit("null_status"))
    )
    return flat.withColumn("rejection_reason", reason)


def item_parts_per_run_date(clean_items: DataFrame) -> DataFrame:
    """Per (order id, run date): rule-passing item lines and the exact parts of their amounts."""
    items = clean_items.where(F.col("order_id").isNotNull() & item_row_reason().isNull())
    amount = F.col("quantity") * F.col("unit_price")
    exact = fitting(amount, F.col("quantity_exact") * F.col("unit_price_exact"))
    finite = ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return items.groupBy("order_id", "run_date").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.try_sum(F.when(finite, exact)).alias("dec"),
        F.sum(F.when(finite & exact.isNull(), amount)).alias("rest"),
        F.count_if(amount == F.lit(float("inf"))).alias("n_pinf"),
        F.count_if(amount == F.lit(float("-inf"))).alias("n_ninf"),
        F.count_if(F.isnan(amount)).alias("n_nan"),
    )


_MEASURES = ["dec", "rest", "n_pinf", "n_ninf", "n_nan", "orders"]


def revenue_changes(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Per (run date, order date): the change that run date makes to that day's revenue.

    For every order, its contribution (order date, exact amount parts, one order) is
    evaluated at each run date where it receives an order or item line; the change is the new
    contribution minus the previous one, summed per run date and order date.
    """
    orders = best_line_per_run_date(clean_orders).select("order_id", "run_date", "best")
    items = item_parts_per_run_date(clean_items)
    events = orders.join(items, ["order_id", "run_date"], "full")
    w = Window.partitionBy("order_id").orderBy("run_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = F.min("best").over(running)["line"]
    valid = line["customer_id"].isNotNull() & line["order_date"].isNotNull() & line["status"].isNotNull()
    cum = {m: F.sum(F.coalesce(F.col(m), F.lit(0))).over(running) for m in ("item_lines", "n_pinf", "n_ninf", "n_nan")}
    counted = valid & (line["status"] == F.lit("completed")) & (cum["item_lines"] > 0)
    contrib = events.select(
        "order_id",
        "run_date",
        F.when(counted, line["order_date"]).alias("order_date"),
        F.when(counted, F.coalesce(F.try_sum(F.col("dec")).over(running), F.lit(0).cast(SUM_TYPE))).alias("dec"),
        F.when(counted, F.sum("rest").over(running)).alias("rest"),
        F.when(counted, cum["n_pinf"]).alias("n_pinf"),
        F.when(counted, cum["n_ninf"]).alias("n_ninf"),
        F.when(counted, cum["n_nan"]).alias("n_nan"),
        F.when(counted, F.lit(1)).alias("orders"),
    )
    prev = contrib.select(
        "run_date",
        "order_date",
        *_MEASURES,
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in ["order_date", *_MEASURES]],
    )
    plus = F.struct(F.col("order_date").alias("order_date"), *[F.col(m).alias(m) for m in _MEASURES])
    minus = F.struct(F.col("prev_order_date").alias("order_date"), *[(-F.col(f"prev_{m}")).alias(m) for m in _MEASURES])
    deltas = prev.select("run_date", F.explode(F.array(plus, minus)).alias("d")).select("run_date", "d.*")
    return (
        deltas.where(F.col("order_date").isNotNull())
        .groupBy("run_date", "order_date")
        .agg(
            F.try_sum("dec").alias("dec"),
            F.sum("rest").alias("rest"),
            *[F.sum(m).alias(m) for m in ("n_pinf", "n_ninf", "n_nan", "orders")],
        )
    )


def daily_revenue_after_each_run(changes: DataFrame) -> DataFrame:
    """Per (run date, order date) with a change: the day's row after and before that run date.

    Columns: ``run_date``, ``order_date``, ``total_revenue`` and ``orders_count`` after the run
    date (``orders_count`` 0 when the day has no row), and ``prev_total_revenue`` and
    ``prev_orders_count`` before it. Windows here are per order date over its change points.
    """
    w = Window.partitionBy("order_date").orderBy("run_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = changes.select(
        "run_date",
        "order_date",
        F.try_sum("dec").over(running).alias("total_dec"),
        F.sum("rest").over(running).alias("total_rest"),
        (F.sum("n_pinf").over(running) > 0).alias("total_pinf"),
        (F.sum("n_ninf").over(running) > 0).alias("total_ninf"),
        (F.sum("n_nan").over(running) > 0).alias("total_nan"),
        F.sum("orders").over(running).cast("bigint").alias("orders_count"),
    )
    after = cum.select(
        "run_date",
        "order_date",
        F.when(F.col("orders_count") > 0, parts_cents("total")).alias("total_revenue"),
        "orders_count",
    )
    return after.select(
        "*",
        F.lag("total_revenue").over(w).alias("prev_total_revenue"),
        F.coalesce(F.lag("orders_count").over(w), F.lit(0)).alias("prev_orders_count"),
    )
