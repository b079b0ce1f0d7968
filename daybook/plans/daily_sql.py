"""Reference SQL (DuckDB dialect) for the per-run queries, used to test them."""

from __future__ import annotations

from daybook.plans.history_sql import RUN_CHECK_CTES, job_ctes

RUNS_CTES = f"""
{RUN_CHECK_CTES},
{job_ctes("run_date IN (SELECT run_date FROM ok_run_dates)", "run_date, ")}"""

REJECT_RATE_PER_RUN_SQL = f"""WITH {RUNS_CTES},
o AS (SELECT run_date, sum(versions) AS input_orders,
             count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS rejected_orders
      FROM tagged_orders GROUP BY run_date),
i AS (SELECT run_date, count(*) AS input_items,
             count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS rejected_items
      FROM tagged_items GROUP BY run_date),
f AS (SELECT d.run_date,
             CAST(coalesce(o.input_orders, 0) AS BIGINT) AS input_orders,
             CAST(coalesce(o.rejected_orders, 0) AS BIGINT) AS rejected_orders,
             CAST(coalesce(i.input_items, 0) AS BIGINT) AS input_items,
             CAST(coalesce(i.rejected_items, 0) AS BIGINT) AS rejected_items
      FROM ok_run_dates d LEFT JOIN o USING (run_date) LEFT JOIN i USING (run_date))
SELECT *, CASE WHEN input_orders > 0 THEN rejected_orders / input_orders END AS order_reject_rate,
          CASE WHEN input_items > 0 THEN rejected_items / input_items END AS item_reject_rate
FROM f"""

REJECT_HISTORY_APPEND_SQL = f"""WITH {RUNS_CTES}
SELECT run_date, 'orders' AS line_table, src_file, line_no, rejection_reason
FROM tagged_orders WHERE rejection_reason IS NOT NULL
UNION ALL
SELECT run_date, 'order_items', src_file, line_no, rejection_reason
FROM tagged_items WHERE rejection_reason IS NOT NULL"""

_REQUESTED_RUNS_CTES = f"""
{RUN_CHECK_CTES},
{job_ctes("run_date IN (SELECT run_date FROM ok_run_dates) AND run_date IN (SELECT run_date FROM run_requests)", "run_date, ")}"""

BACKFILL_RUNS_SQL = f"""WITH {_REQUESTED_RUNS_CTES}
SELECT run_date, order_date, total_revenue, orders_count FROM daily"""

_DEFAULT_RUN_DATE = """(SELECT d.run_date FROM ok_run_dates d
    LEFT JOIN (SELECT run_date, count(DISTINCT (src_file, line_no)) AS n FROM order_item_rows GROUP BY run_date) c
    USING (run_date)
    ORDER BY coalesce(c.n, 0) DESC, d.run_date LIMIT 1)"""

DAILY_RUN_SQL = f"""WITH {RUN_CHECK_CTES},
{job_ctes("run_date = " + _DEFAULT_RUN_DATE)}
SELECT order_date, total_revenue, orders_count FROM daily"""
