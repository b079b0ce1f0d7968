"""Reference SQL (DuckDB dialect) for the queries of :mod:`daybook.plans.insights`.

The withdrawal query runs the whole job once for every file, on all lines but that file's.
"""

from __future__ import annotations

from daybook.plans.history_sql import FILE_CHECK_CTES, JOB_CTES, job_ctes


def _without_each(table: str) -> str:
    return f"""SELECT w.withdrawn, r.* FROM withdrawals w JOIN (
        SELECT DISTINCT ON (src_file, line_no) * FROM {table} WHERE src_file IN (SELECT src_file FROM good_files)
    ) r ON r.src_file != w.withdrawn"""


FILE_WITHDRAWAL_IMPACT_SQL = f"""WITH {FILE_CHECK_CTES},
withdrawals AS (SELECT DISTINCT src_file AS withdrawn FROM landing_files UNION ALL SELECT ''),
{job_ctes("", "withdrawn, ", _without_each("order_rows"), _without_each("order_item_rows"))},
pairs AS (
    SELECT w.withdrawn, d.order_date FROM withdrawals w CROSS JOIN (SELECT DISTINCT order_date FROM daily) d
    WHERE w.withdrawn != ''
)
SELECT p.withdrawn AS src_file, p.order_date,
    CASE WHEN b.order_date IS NULL THEN 'new' WHEN a.order_date IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.total_revenue, a.orders_count
FROM pairs p
LEFT JOIN daily a ON a.withdrawn = p.withdrawn AND a.order_date = p.order_date
LEFT JOIN daily b ON b.withdrawn = '' AND b.order_date = p.order_date
WHERE a.total_revenue IS DISTINCT FROM b.total_revenue OR a.orders_count IS DISTINCT FROM b.orders_count"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {JOB_CTES},
held AS (SELECT DISTINCT order_id, product_id FROM completed_lines WHERE product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
),
baskets AS (SELECT count(*) AS n FROM per_order)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
    CAST(orders AS DOUBLE) * baskets.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b, baskets
WHERE orders >= 2 AND orders >= 0.0005 * baskets.n"""

PRICE_OUTLIER_LINES_SQL = f"""WITH {JOB_CTES},
valid AS (SELECT * FROM tagged_items WHERE rejection_reason IS NULL AND product_id IS NOT NULL),
usual AS (
    SELECT product_id, unit_price AS usual_price FROM (
        SELECT product_id, unit_price, row_number() OVER (PARTITION BY product_id ORDER BY unit_price) AS k,
            count(*) OVER (PARTITION BY product_id) AS n FROM valid
    ) WHERE k = (n + 1) // 2
)
SELECT src_file, line_no, order_id, order_date, order_status AS status, product_id, unit_price, usual_price,
    quantity * unit_price AS amount
FROM valid JOIN usual USING (product_id)
WHERE unit_price > usual_price * 10 OR unit_price < usual_price / 10"""
