"""Spellings of order ids on rows worked out by hand."""

from __future__ import annotations

from daybook.plans.audits import padded_id_variants
from landing_fixture import write_landing

TIME = "2024-01-02T00:00:00Z"


def test_padded_ids_are_counted_once_and_without_sorting_all_lines(spark):
    orders = {"a/orders_2024-01-01.csv": [
        (order_id, "C1", "2024-01-01", "completed", TIME, None, None) for order_id in ("1", " 1", "2", " 3", None, " ")
    ]}
    items = {"a/order_items_2024-01-01.csv": [("I1", "1", "P1", "1", "1.00", TIME), ("I2", "2", "P1", "1", "1.00", TIME)]}
    folder = write_landing(spark, orders, items)
    # A re-delivered file repeats its lines.
    rows = spark.read.parquet(f"{folder}/order_rows.parquet").collect()
    spark.createDataFrame(rows, spark.read.parquet(f"{folder}/order_rows.parquet").schema).write.mode("append").parquet(
        f"{folder}/order_rows.parquet"
    )
    found = padded_id_variants(spark, folder)
    assert [(r.order_id, r.spellings, r.order_lines, r.item_lines) for r in found.collect()] == [("1", [" 1", "1"], 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
