"""Reference SQL (DuckDB dialect) for the staging models, the mart and the audit checks."""

from __future__ import annotations

from daybook.functions import sql_text as s
from daybook.plans.history_sql import JOB_CTES


def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


STAGING_CTES = f"""
order_lines AS (SELECT DISTINCT ON (src_file, line_no) * FROM order_rows),
item_lines AS (SELECT DISTINCT ON (src_file, line_no) * FROM order_item_rows),
staged_lines AS (
    SELECT src_file, line_no, run_date,
        {_trim('order_id')} AS order_id,
        {_trim('customer_id')} AS customer_id,
        {s.iso_date(_trim('order_date'))} AS order_date,
        lower({_trim('status')}) AS status,
        {s.iso_timestamp(_trim('ingested_at'))} AS ingested_at
    FROM order_lines
    WHERE order_id IS NOT NULL AND {_trim('order_id')} <> ''
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, run_date, src_file, line_no) AS version_rank
    FROM staged_lines
),
stg_orders AS (
    SELECT order_id, customer_id, order_date, status, ingested_at FROM ranked WHERE version_rank = 1
),
stg_order_items AS (
    SELECT {_trim('item_id')} AS item_id, {_trim('order_id')} AS order_id, {_trim('product_id')} AS product_id,
        {s.decimal_2(_trim('quantity'))} AS quantity,
        {s.decimal_2(_trim('unit_price'))} AS unit_price,
        {s.iso_timestamp(_trim('ingested_at'))} AS ingested_at
    FROM item_lines
),
mart AS (
    SELECT order_date, CAST(sum(order_total) AS DECIMAL(38,4)) AS total_revenue, count(*) AS orders_count
    FROM (
        SELECT o.order_date, i.order_id, sum(i.quantity * i.unit_price) AS order_total
        FROM stg_order_items i
        JOIN stg_orders o ON i.order_id = o.order_id
        WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL AND o.status IS NOT NULL
          AND o.status = 'completed'
          AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND i.unit_price > 0
        GROUP BY o.order_date, i.order_id
    ) GROUP BY order_date
)"""

STG_ORDERS_SQL = f"WITH {STAGING_CTES}\nSELECT * FROM stg_orders"

STG_ORDER_ITEMS_SQL = f"WITH {STAGING_CTES}\nSELECT * FROM stg_order_items"

MART_DAILY_REVENUE_SQL = f"WITH {STAGING_CTES}\nSELECT * FROM mart"

STAGING_AND_MART_BUILD_SQL = MART_DAILY_REVENUE_SQL

RANK_ORDER_VERSIONS_SQL = f"""WITH {STAGING_CTES}
SELECT src_file, line_no, order_id, ingested_at, CAST(version_rank AS INTEGER) AS version_rank FROM ranked"""

QUALITY_CHECKS_RUN_SQL = f"""WITH {STAGING_CTES}
SELECT 'orders_null_violations' AS check_name, count(*) AS violations FROM stg_orders
WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
UNION ALL
SELECT 'duplicate_order_ids', count(*) FROM (SELECT order_id FROM stg_orders GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'invalid_items', count(*) FROM stg_order_items WHERE quantity IS NULL OR unit_price IS NULL OR unit_price <= 0
UNION ALL
SELECT 'orphan_items', count(*) FROM stg_order_items i LEFT JOIN stg_orders o ON i.order_id = o.order_id
WHERE o.order_id IS NULL"""

STRICT_CAST_VIOLATIONS_SQL = f"""WITH {STAGING_CTES},
v AS (
    SELECT 'order_rows' AS line_table, 'order_date' AS column_name, order_date AS raw_value,
        {s.iso_date(_trim('order_date'))} IS NULL AS bad FROM order_lines
    UNION ALL
    SELECT 'order_rows', 'ingested_at', ingested_at, {s.iso_timestamp(_trim('ingested_at'))} IS NULL FROM order_lines
    UNION ALL
    SELECT 'order_item_rows', 'quantity', quantity, {s.decimal_2(_trim('quantity'))} IS NULL FROM item_lines
    UNION ALL
    SELECT 'order_item_rows', 'unit_price', unit_price, {s.decimal_2(_trim('unit_price'))} IS NULL FROM item_lines
    UNION ALL
    SELECT 'order_item_rows', 'ingested_at', ingested_at, {s.iso_timestamp(_trim('ingested_at'))} IS NULL FROM item_lines
)
SELECT line_table, column_name, raw_value, count(*) AS lines FROM v
WHERE raw_value IS NOT NULL AND bad GROUP BY ALL"""

DUPLICATE_ORDER_IDS_SQL = f"""WITH {STAGING_CTES}
SELECT {_trim('order_id')} AS order_id, count(*) AS cnt FROM order_lines
WHERE order_id IS NOT NULL AND {_trim('order_id')} <> ''
GROUP BY 1 HAVING count(*) > 1"""

JOB_MODEL_RECONCILIATION_SQL = f"""WITH {JOB_CTES}, {STAGING_CTES.replace('order_lines AS', 'm_order_lines AS').replace('item_lines AS', 'm_item_lines AS').replace('FROM order_lines', 'FROM m_order_lines').replace('FROM item_lines', 'FROM m_item_lines')}
SELECT coalesce(d.order_date, m.order_date) AS order_date, d.total_revenue AS job_revenue, d.orders_count AS job_orders,
    m.total_revenue AS model_revenue, m.orders_count AS model_orders,
    coalesce(d.orders_count = m.orders_count
        AND abs(d.total_revenue - CAST(round_even(m.total_revenue, 2) AS DOUBLE)) < 0.005, false) AS same
FROM daily d FULL JOIN mart m ON d.order_date = m.order_date"""
