"""Reference SQL (DuckDB dialect) for the incremental queries, written as brute force.

Each state after run date ``d`` is recomputed from scratch over the lines of run dates up to
``d``: every line is repeated once for each later run date (``as_of``), and the full-history
rules run per ``as_of``. This is quadratic in the number of run dates and only meant to check
the incremental operators on small tables.
"""

from __future__ import annotations

import re

from daybook.plans import history_sql
from daybook.plans.history_sql import FILE_CHECK_CTES, RUN_CHECK_CTES, job_ctes

_ASOF_SOURCES = dict(
    orders_from="""SELECT d.run_date AS as_of, l.* FROM
        (SELECT DISTINCT ON (src_file, line_no) * FROM order_rows
         WHERE src_file IN (SELECT src_file FROM good_files)) l
        JOIN (SELECT DISTINCT run_date FROM landing_files) d ON l.run_date <= d.run_date""",
    items_from="""SELECT d.run_date AS as_of, l.* FROM
        (SELECT DISTINCT ON (src_file, line_no) * FROM order_item_rows
         WHERE src_file IN (SELECT src_file FROM good_files)) l
        JOIN (SELECT DISTINCT run_date FROM landing_files) d ON l.run_date <= d.run_date""",
)

ASOF_CTES = f"""
{RUN_CHECK_CTES},
{job_ctes("true", "as_of, ", **_ASOF_SOURCES)}"""

INCREMENTAL_ORDERS_MERGE_SQL = f"""WITH {ASOF_CTES}
SELECT d.run_date,
    count(t.order_id) AS current_orders,
    count(t.order_id) FILTER (WHERE t.rejection_reason IS NULL) AS valid_orders,
    count(t.order_id) FILTER (WHERE t.rejection_reason IS NULL AND t.status = 'completed') AS completed_orders
FROM (SELECT DISTINCT run_date FROM landing_files) d
LEFT JOIN (SELECT * FROM tagged_orders WHERE order_id IS NOT NULL) t ON t.as_of = d.run_date
GROUP BY d.run_date"""

CURRENT_ORDERS_UPSERT_SQL = f"""WITH {FILE_CHECK_CTES},
{job_ctes("src_file IN (SELECT src_file FROM good_files)")}
SELECT order_id, src_file, line_no, customer_id, order_date, status, ingested_at, rejection_reason
FROM tagged_orders WHERE order_id IS NOT NULL"""

REVENUE_MART_MERGE_SQL = history_sql.FULL_HISTORY_RUN_SQL

REVENUE_RESTATEMENTS_SQL = f"""WITH {ASOF_CTES},
dates AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev
    FROM (SELECT DISTINCT run_date FROM landing_files)
),
keys AS (
    SELECT DISTINCT d.run_date, d.prev, x.order_date
    FROM dates d JOIN daily x ON x.as_of = d.run_date OR x.as_of = d.prev
),
cmp AS (
    SELECT k.run_date, k.order_date, a.total_revenue, a.orders_count,
        b.total_revenue AS prev_total, b.orders_count AS prev_orders
    FROM keys k
    LEFT JOIN daily a ON a.as_of = k.run_date AND a.order_date = k.order_date
    LEFT JOIN daily b ON b.as_of = k.prev AND b.order_date = k.order_date
)
SELECT run_date, order_date,
    CASE WHEN prev_orders IS NULL THEN 'new' WHEN orders_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
    total_revenue, orders_count
FROM cmp
WHERE prev_orders IS NULL OR orders_count IS NULL OR prev_orders <> orders_count
   OR prev_total IS DISTINCT FROM total_revenue"""

_JOB_CTE_NAMES = [
    "order_lines", "item_lines", "clean_orders", "clean_items", "latest", "tagged_orders", "valid_keys",
    "tagged_items", "completed_lines", "per_order_parts", "per_order", "daily",
]


def _prefixed(ctes: str, prefix: str) -> str:
    """The same CTEs under prefixed names, so two job variants fit in one query."""
    return re.sub(r"\b(" + "|".join(_JOB_CTE_NAMES) + r")\b", lambda m: prefix + m.group(1), ctes)


QUARANTINE_REPLAY_SQL = f"""WITH {ASOF_CTES},
{_prefixed(job_ctes("run_date IN (SELECT run_date FROM ok_run_dates)", "run_date, "), "r_")},
orphans AS (
    SELECT src_file, line_no, order_id, run_date AS orphaned_on FROM r_tagged_items
    WHERE rejection_reason = 'orphan_item'
),
valid_asof AS (
    SELECT as_of, order_id FROM tagged_orders WHERE rejection_reason IS NULL AND order_id IS NOT NULL
),
resolved AS (
    SELECT o.src_file, o.line_no, min(v.as_of) AS resolved_on
    FROM orphans o JOIN valid_asof v ON v.order_id = o.order_id AND v.as_of > o.orphaned_on
    WHERE v.as_of IN (SELECT run_date FROM ok_run_dates)
    GROUP BY o.src_file, o.line_no
)
SELECT o.src_file, o.line_no, o.order_id, o.orphaned_on, r.resolved_on
FROM orphans o LEFT JOIN resolved r USING (src_file, line_no)"""
