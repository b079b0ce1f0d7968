"""Keeping the latest version of each order.

An order id may arrive on many lines, in one file or across files and run dates. The current
version is the line with the greatest ``ingested_at`` instant; a null time loses to any time
(and is not itself a defect), and equal times go to the line earliest by
``(run_date, src_file, line_no)``. All lines with a null id form a single group.

The choice is a grouped ``min_by`` over a total ordering key, not a window: Spark computes it
as a partial aggregate on each map task before the shuffle, so a hot group (the null-id group,
or an order re-sent thousands of times) reaches the reducer as one row per map task instead of
all its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.clean import EXTRA


def version_rank_key(ts: Column) -> Column:
    """A struct that sorts the winning version first: newest time, nulls last, earliest line."""
    return F.struct(
        ts.isNull().alias("no_time"),
        F.coalesce(-F.unix_micros(ts), F.lit(0)).alias("newest"),
        F.col("run_date"),
        F.col("src_file"),
        F.col("line_no"),
    )


def latest_versions(rows: DataFrame, keys: list[str], payload: list[str], ts: str = "ingested_at") -> DataFrame:
    """One row per ``keys`` value: the winning line's ``payload`` columns and the group's line count."""
    return (
        rows.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*payload), version_rank_key(F.col(ts))).alias("kept"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(*keys, "kept.*", "versions")
    )


LATEST_ORDER_COLUMNS = [
    "order_id", "src_file", "line_no", "customer_id", "order_date", "status",
    "ingested_at", "channel", "note", "versions",
]


def latest_order_versions(clean_orders: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """The current version of every order id (null ids as one group) with its line count.

    ``scope`` names columns that split the lines into independent batches (for example
    ``run_date`` to run every daily batch at once); the run date itself is always carried, and
    so are further columns read from CSV files.
    """
    payload = [c for c in ["src_file", "line_no", "run_date", "customer_id", "order_date", "status",
                           "ingested_at", "channel", "note", EXTRA] if c not in scope and c in clean_orders.columns]
    return latest_versions(clean_orders, [*scope, "order_id"], payload)


def rank_versions(rows: DataFrame, key: str, ts: str = "ingested_at") -> Column:
    """``ROW_NUMBER`` of each line within its key, newest first, nulls last, earliest line on ties."""
    window = Window.partitionBy(key).orderBy(
        F.col(ts).desc_nulls_last(), F.col("run_date"), F.col("src_file"), F.col("line_no")
    )
    return F.row_number().over(window)
