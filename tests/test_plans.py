"""Physical plans: no Python evaluation, pushed-down filters and pruned columns."""

from __future__ import annotations

import pytest

from daybook.plans import analytics, audits, history, models
from daybook.plans.batch import Job, run_date_batch
from daybook.sources.landing import Landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    history.full_history_run, history.quarantine_items, history.stage_counts, models.mart_daily_revenue,
    analytics.customer_revenue, audits.column_profile,
])
def test_no_python_in_plans(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "Python" not in plan


def test_run_date_filter_reaches_the_scan(spark, small_dir):
    landing = Landing.load(spark, small_dir)
    plan = _plan(Job(run_date_batch(landing, "2024-01-01")).daily)
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2024-01-01)]" in plan


def test_unused_columns_are_not_read(spark, small_dir):
    plan = _plan(audits.heaviest_orders(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans and all("quantity" not in s and "unit_price" not in s and "product_id" not in s for s in scans)
