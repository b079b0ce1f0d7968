"""Resuming and re-running the incremental jobs gives the same tables as one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from daybook.plans import history, incremental
from landing_fixture import write_landing

TABLES = ("landing_files", "order_rows", "order_item_rows", "run_requests")


@pytest.fixture(scope="module")
def early_landing(spark, small_dir):
    """The landing zone as it stood at an earlier run date (a prefix of the run dates)."""
    dates = sorted(r[0] for r in spark.read.parquet(f"{small_dir}/landing_files.parquet").select("run_date").distinct().collect())
    cut = dates[len(dates) // 2]
    folder = tempfile.mkdtemp(prefix="daybook-early-")
    for name in TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        df.where(F.col("run_date") <= cut).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_upsert_resumes_and_is_idempotent(spark, small_dir, early_landing):
    out = tempfile.mkdtemp(prefix="daybook-upsert-")
    incremental.current_orders_upsert(spark, early_landing, out, chunk_size=1).count()
    resumed = spark_rows(incremental.current_orders_upsert(spark, small_dir, out, chunk_size=2))
    again = spark_rows(incremental.current_orders_upsert(spark, small_dir, out, chunk_size=2))
    fresh = spark_rows(incremental.current_orders_upsert(spark, small_dir, tempfile.mkdtemp(), chunk_size=100))
    assert diff(resumed, fresh) is None and diff(again, fresh) is None


def test_revenue_mart_resumes_to_full_history(spark, small_dir, early_landing):
    out = tempfile.mkdtemp(prefix="daybook-mart-")
    early = spark_rows(incremental.revenue_mart_merge(spark, early_landing, out, chunk_size=3))
    assert diff(early, spark_rows(history.full_history_run(spark, early_landing))) is None
    resumed = spark_rows(incremental.revenue_mart_merge(spark, small_dir, out, chunk_size=3))
    assert diff(resumed, spark_rows(history.full_history_run(spark, small_dir))) is None


def test_replay_reads_the_lines_once(spark, small_dir, monkeypatch):
    """Both output tables come from orphans and decisions that are computed once."""
    read, write = [], incremental.write_parquet

    def noted(df, *args, **options):
        read.extend(name for name in ("order_rows", "order_item_rows") if any(f"/{name}.parquet" in f for f in df.inputFiles()))
        write(df, *args, **options)

    monkeypatch.setattr(incremental, "write_parquet", noted)
    out = tempfile.mkdtemp(prefix="daybook-replay-")
    rows = incremental.quarantine_replay(spark, small_dir, out)
    assert read.count("order_item_rows") == 1 and read.count("order_rows") == 2
    kept = spark.read.parquet(f"{out}/quarantined").unionByName(spark.read.parquet(f"{out}/released"))
    assert diff(spark_rows(rows), spark_rows(kept)) is None


def test_revenue_mart_takes_a_late_run_date(spark):
    """Order 1 moves from 1 to 3 January by a newer version that arrives after a later run date."""
    first, newer = "2024-01-02T00:00:00Z", "2024-01-09T00:00:00Z"
    orders = {
        "a/orders_2024-01-02.csv": [("1", "C1", "2024-01-01", "completed", first, None, None)],
        "a/orders_2024-01-03.csv": [("1", "C1", "2024-01-03", "completed", newer, None, None)],
        "a/orders_2024-01-04.csv": [("2", "C2", "2024-01-03", "completed", first, None, None)],
    }
    items = {
        "a/order_items_2024-01-02.csv": [("I1", "1", "P1", "2", "5.00", first)],
        "a/order_items_2024-01-04.csv": [("I2", "2", "P1", "1", "7.00", first)],
    }
    out = tempfile.mkdtemp(prefix="daybook-late-")
    without = write_landing(spark, {k: v for k, v in orders.items() if "01-03" not in k}, items)
    rows = incremental.revenue_mart_merge(spark, without, out, chunk_size=1).collect()
    assert sorted((str(r.order_date), r.total_revenue, r.orders_count) for r in rows) == [
        ("2024-01-01", 10.0, 1), ("2024-01-03", 7.0, 1)
    ]
    rows = incremental.revenue_mart_merge(spark, write_landing(spark, orders, items), out, chunk_size=1).collect()
    assert [(str(r.order_date), r.total_revenue, r.orders_count) for r in rows] == [("2024-01-03", 17.0, 2)]
