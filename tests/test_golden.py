"""The documented sample day, through the batch job, the daily run and its outputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from daybook.plans import history
from landing_fixture import golden_landing


@pytest.fixture(scope="module")
def golden(spark):
    return golden_landing(spark)


def test_daily_revenue(spark, golden):
    rows = sorted(tuple(r) for r in history.full_history_run(spark, golden).collect())
    assert rows == [(dt.date(2024, 1, 1), 100.0, 3), (dt.date(2024, 1, 2), 50.0, 1)]


def test_stage_counts_and_reasons(spark, golden):
    counts = {r["line_table"]: tuple(r)[1:] for r in history.stage_counts(spark, golden).collect()}
    assert counts == {"orders": (11, 1, 4, 6), "order_items": (11, 0, 3, 8)}
    hist = {(r[0], r[1]): r[2] for r in history.reason_histogram(spark, golden).collect()}
    assert hist == {
        ("orders", "null_order_id"): 1, ("orders", "null_customer_id"): 1,
        ("orders", "null_order_date"): 1, ("orders", "null_status"): 1,
        ("order_items", "invalid_unit_price"): 1, ("order_items", "orphan_item"): 1,
        ("order_items", "null_quantity"): 1,
    }
    assert tuple(history.output_totals(spark, golden).first()) == (2, 150.0, 4)


def _parts(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-"))
