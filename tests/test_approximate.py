"""Sketch-based figures against exact values computed by brute force in DuckDB."""

from __future__ import annotations

import math

import pytest

from compare import duck
from daybook.plans import approximate
from daybook.plans.history_sql import JOB_CTES


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _exact(folder, body):
    return duck(folder).execute(f"WITH {JOB_CTES}\n{body}").fetchall()


def test_orders_per_day_within_five_percent(spark, folder):
    exact = dict(_exact(folder, "SELECT order_date, count(DISTINCT order_id) FROM completed_lines GROUP BY 1"))
    got = {r[0]: r[1] for r in approximate.approx_orders_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_customers_per_month_within_three_percent(spark, folder):
    exact = dict(_exact(folder, """SELECT strftime(p.order_date, '%Y-%m'), count(DISTINCT o.customer_id)
        FROM per_order p JOIN tagged_orders o USING (order_id) WHERE o.rejection_reason IS NULL GROUP BY 1"""))
    got = {r[0]: r[1] for r in approximate.approx_customers_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.03 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, folder):
    totals = {}
    for day, total in _exact(folder, "SELECT order_date, order_total FROM per_order"):
        totals.setdefault(day, []).append(total)
    for row in approximate.approx_order_total_quantiles(spark, folder).collect():
        values = sorted(totals[row["order_date"]])
        n = len(values)
        assert row["orders"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_top_products_bounds(spark, folder):
    counts = dict(_exact(folder, "SELECT product_id, count(*) FROM completed_lines WHERE product_id IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r[0]: r[1] for r in approximate.approx_top_products(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[p] >= 0.0008 * n and abs(c - counts[p]) <= 0.0001 * n for p, c in got.items())


def test_review_sample_is_exact_size_and_stable(spark, folder):
    rejects = _exact(folder, """SELECT 'orders', rejection_reason, src_file, line_no FROM tagged_orders
        WHERE rejection_reason IS NOT NULL UNION ALL
        SELECT 'order_items', rejection_reason, src_file, line_no FROM tagged_items WHERE rejection_reason IS NOT NULL""")
    sizes = {}
    for t, r, *_ in rejects:
        sizes[(t, r)] = sizes.get((t, r), 0) + 1
    first = [tuple(r) for r in approximate.reject_review_sample(spark, folder).collect()]
    again = [tuple(r) for r in approximate.reject_review_sample(spark, folder).collect()]
    assert sorted(first) == sorted(again)
    assert set(first) <= set(rejects) and len(set(first)) == len(first)
    drawn = {}
    for t, r, *_ in first:
        drawn[(t, r)] = drawn.get((t, r), 0) + 1
    assert drawn == {k: min(50, v) for k, v in sizes.items()}
