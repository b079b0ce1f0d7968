"""Reference SQL (DuckDB dialect) for the revenue and order analytics."""

from __future__ import annotations

from daybook.functions import sql_text as s
from daybook.plans.history_sql import JOB_CTES


def _q(body: str) -> str:
    return f"WITH {JOB_CTES}\n{body}"


_VALID_ORDERS = "(SELECT * FROM tagged_orders WHERE rejection_reason IS NULL AND order_id IS NOT NULL)"

CUSTOMER_REVENUE_SQL = _q(f"""
SELECT customer_id, orders, {s.parts_value('total')} AS revenue, first_order_date, last_order_date
FROM (
    SELECT customer_id, count(*) AS orders, {s.merge_parts('total')},
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM (SELECT p.*, o.customer_id FROM per_order_parts p JOIN {_VALID_ORDERS} o USING (order_id))
    GROUP BY customer_id
)""")

CHANNEL_REVENUE_SQL = _q(f"""
SELECT channel, orders, {s.parts_value('total')} AS revenue
FROM (
    SELECT lower(o.channel) AS channel, count(*) AS orders, {s.merge_parts('total')}
    FROM per_order_parts p JOIN {_VALID_ORDERS} o USING (order_id)
    GROUP BY lower(o.channel)
)""")

CUSTOMER_FIRST_ORDERS_SQL = _q(f"""
SELECT customer_id, order_id AS first_order_id, order_date AS first_order_date,
    strftime(order_date, '%Y-%m') AS cohort_month
FROM (SELECT p.order_id, p.order_date, o.customer_id FROM per_order_parts p JOIN {_VALID_ORDERS} o USING (order_id))
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1""")

PRODUCT_REVENUE_SQL = _q(f"""
SELECT product_id, lines, {s.parts_value('units')} AS units, {s.parts_value('total')} AS revenue
FROM (
    SELECT product_id, count(*) AS lines,
        {s.sum_parts('quantity', 'CAST(quantity_exact AS DECIMAL(38,9))', 'units')},
        {s.sum_parts('amount', 'amount_exact', 'total')}
    FROM completed_lines
    GROUP BY product_id
)""")

TOP_PRODUCTS_PER_DAY_SQL = _q(f"""
SELECT order_date, CAST(place AS INTEGER) AS place, product_id, revenue FROM (
    SELECT order_date, product_id, revenue,
        row_number() OVER (PARTITION BY order_date ORDER BY revenue DESC, product_id) AS place
    FROM (
        SELECT order_date, product_id, {s.parts_cents('total')} AS revenue
        FROM (SELECT order_date, product_id, {s.sum_parts('amount', 'amount_exact', 'total')}
              FROM completed_lines WHERE product_id IS NOT NULL GROUP BY order_date, product_id)
    )
) WHERE place <= 10""")

MONTHLY_REVENUE_ROLLUP_SQL = _q(f"""
SELECT CASE WHEN g = 0 THEN 'day' WHEN g = 1 THEN 'month' ELSE 'all' END AS level,
    month, order_date, {s.parts_value('total')} AS revenue, orders
FROM (
    SELECT strftime(order_date, '%Y-%m') AS month, order_date, {s.merge_parts('total')},
        count(*) AS orders, grouping(strftime(order_date, '%Y-%m'), order_date) AS g
    FROM per_order_parts
    GROUP BY ROLLUP (strftime(order_date, '%Y-%m'), order_date)
)""")

STATUS_MIX_PER_DAY_SQL = _q("SELECT order_date, status, count(*) AS orders FROM valid_keys GROUP BY ALL")

REVENUE_RUNNING_TOTAL_SQL = _q("""
SELECT order_date, total_revenue,
    sum(total_revenue) OVER (ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS running_revenue,
    sum(orders_count) OVER (ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS running_orders
FROM daily""")

REVENUE_MOVING_AVERAGE_SQL = _q("""
SELECT d.order_date, sum(x.total_revenue) / 7.0 AS avg_7d, CAST(count(*) AS INTEGER) AS days_present
FROM daily d JOIN daily x ON x.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY d.order_date""")

NON_COMPLETED_VALUE_SQL = _q(f"""
SELECT order_date, status, orders, {s.parts_value('total')} AS item_value FROM (
    SELECT order_date, status, count(*) AS orders, {s.merge_parts('total')} FROM (
        SELECT order_date, order_status AS status, order_id,
            {s.sum_parts('quantity * unit_price', 'quantity_exact * unit_price_exact', 'total')}
        FROM tagged_items WHERE rejection_reason IS NULL AND order_status <> 'completed'
        GROUP BY order_date, order_status, order_id
    ) GROUP BY order_date, status
)""")

REVENUE_BY_ARRIVAL_DATE_SQL = _q(f"""
SELECT run_date, lines, orders, {s.parts_value('total')} AS revenue FROM (
    SELECT run_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
        {s.sum_parts('amount', 'amount_exact', 'total')}
    FROM completed_lines GROUP BY run_date
)""")

PRODUCT_PRICE_SPREAD_SQL = _q("""
SELECT product_id, count(*) AS lines, count(DISTINCT unit_price) AS distinct_prices,
    min(unit_price) AS min_price, max(unit_price) AS max_price, max(unit_price) / min(unit_price) AS ratio
FROM tagged_items WHERE rejection_reason IS NULL AND product_id IS NOT NULL GROUP BY product_id""")

ITEMS_PER_ORDER_HISTOGRAM_SQL = _q("""
SELECT lines_per_order, count(*) AS orders FROM (
    SELECT v.order_id, count(i.order_id) AS lines_per_order
    FROM valid_keys v LEFT JOIN (SELECT order_id FROM tagged_items WHERE rejection_reason IS NULL) i
        ON v.order_id = i.order_id
    GROUP BY v.order_id
) GROUP BY lines_per_order""")

COMPLETED_ORDERS_WITHOUT_ITEMS_SQL = _q("""
SELECT v.order_id, v.order_date,
    (SELECT count(*) FROM tagged_items t WHERE t.order_id = v.order_id) AS item_lines,
    (SELECT count(*) FROM tagged_items t WHERE t.order_id = v.order_id AND t.rejection_reason IS NOT NULL)
        AS rejected_lines
FROM valid_keys v
WHERE v.status = 'completed'
  AND v.order_id NOT IN (SELECT order_id FROM tagged_items WHERE rejection_reason IS NULL AND order_id IS NOT NULL)""")

NONPOSITIVE_ORDER_TOTALS_SQL = _q(f"""
SELECT order_id, order_date, order_total, negative_lines, zero_lines FROM (
    SELECT order_id, order_date, {s.parts_value('total')} AS order_total, negative_lines, zero_lines FROM (
        SELECT order_id, order_date, {s.sum_parts('amount', 'amount_exact', 'total')},
            count(*) FILTER (WHERE quantity < 0) AS negative_lines,
            count(*) FILTER (WHERE quantity = 0) AS zero_lines
        FROM completed_lines GROUP BY order_id, order_date
    )
) WHERE order_total <= 0""")

COMPLETION_LATENCY_SQL = _q("""
SELECT order_id, first_pending, first_completed,
    CAST(trunc((epoch_us(first_completed) - epoch_us(first_pending)) / 1000000) AS BIGINT) AS latency_seconds
FROM (
    SELECT c.order_id,
        min(c.ingested_at) FILTER (WHERE c.status = 'pending') AS first_pending,
        min(c.ingested_at) FILTER (WHERE c.status = 'completed') AS first_completed
    FROM clean_orders c
    WHERE c.ingested_at IS NOT NULL
      AND c.order_id IN (SELECT order_id FROM valid_keys WHERE status = 'completed')
    GROUP BY c.order_id
) WHERE first_completed > first_pending""")

SUPERSEDED_VALID_ORDERS_SQL = _q("""
SELECT r.order_id, r.rejection_reason, v.valid_versions,
    coalesce(o.orphaned_items, 0) AS orphaned_items
FROM (SELECT order_id, rejection_reason FROM tagged_orders
      WHERE rejection_reason IS NOT NULL AND order_id IS NOT NULL) r
JOIN (SELECT order_id, count(*) AS valid_versions FROM clean_orders
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND status IS NOT NULL
      GROUP BY order_id) v USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS orphaned_items FROM tagged_items
           WHERE rejection_reason = 'orphan_item' AND order_id IS NOT NULL GROUP BY order_id) o USING (order_id)""")

ORDER_STATUS_HISTORY_SQL = _q("""
SELECT order_id, count(*) AS versions,
    list(status ORDER BY ingested_at ASC NULLS FIRST, run_date DESC, src_file DESC, line_no DESC) AS statuses,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    CAST(sum(CASE WHEN prev_exists AND changed THEN 1 ELSE 0 END) AS INTEGER) AS status_changes
FROM (
    SELECT *,
        row_number() OVER w > 1 AS prev_exists,
        (lag(status) OVER w) IS DISTINCT FROM status AS changed
    FROM clean_orders WHERE order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at ASC NULLS FIRST, run_date DESC, src_file DESC, line_no DESC)
) GROUP BY order_id""")

ORDERS_VERSION_INTERVALS_SQL = _q("""
SELECT order_id, src_file, line_no, status, customer_id, ingested_at AS valid_from,
    lead(ingested_at) OVER w AS valid_to, (lead(1) OVER w) IS NULL AS is_current
FROM clean_orders WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, run_date DESC, src_file DESC, line_no DESC)""")

LATE_ARRIVALS_SQL = _q("""
SELECT run_date, 'orders' AS line_table, count(*) AS lines,
    count(*) FILTER (WHERE order_date < CAST(run_date AS DATE) - 1) AS late_lines, CAST(0 AS BIGINT) AS early_lines
FROM clean_orders GROUP BY run_date
UNION ALL
SELECT i.run_date, 'order_items', count(*),
    count(*) FILTER (WHERE f.first IS NOT NULL AND i.run_date > f.first),
    count(*) FILTER (WHERE f.first IS NOT NULL AND i.run_date < f.first)
FROM clean_items i LEFT JOIN (SELECT order_id, min(run_date) AS first FROM clean_orders
                              WHERE order_id IS NOT NULL GROUP BY order_id) f ON i.order_id = f.order_id
GROUP BY i.run_date""")

CUSTOMER_RETENTION_SQL = _q(f"""
, cm AS (
    SELECT DISTINCT o.customer_id, strftime(p.order_date, '%Y-%m') AS month
    FROM per_order_parts p JOIN {_VALID_ORDERS} o USING (order_id)
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, cm.month,
    CAST((CAST(substr(cm.month, 1, 4) AS INTEGER) - CAST(substr(c.cohort_month, 1, 4) AS INTEGER)) * 12
        + CAST(substr(cm.month, 6, 2) AS INTEGER) - CAST(substr(c.cohort_month, 6, 2) AS INTEGER) AS INTEGER) AS months_since,
    count(*) AS customers, any_value(s.cohort_customers) AS cohort_customers,
    count(*) / any_value(s.cohort_customers) AS retention
FROM cm JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, cm.month""")

ORDER_VALUE_BANDS_SQL = _q(f"""
, banded AS (
    SELECT *, {s.parts_value('total')} AS t FROM per_order_parts
)
SELECT order_date, band, orders, {s.parts_value('total')} AS revenue FROM (
    SELECT order_date,
        CASE WHEN isnan(t) THEN 'undefined' WHEN t < 0 THEN 'negative' WHEN t = 0 THEN 'zero'
             WHEN t < 100 THEN 'under_100' WHEN t < 1000 THEN '100_to_1000' ELSE '1000_and_over' END AS band,
        count(*) AS orders, {s.merge_parts('total')}
    FROM banded GROUP BY 1, 2
)""")

SHOP_REVENUE_SHARE_SQL = _q(f"""
, per_shop AS (
    SELECT order_date, split_part(src_file, '/', 1) AS shop, {s.sum_parts('amount', 'amount_exact', 'total')}
    FROM completed_lines GROUP BY 1, 2
),
per_day AS (
    SELECT order_date, {s.parts_value('total')} AS day_revenue
    FROM (SELECT order_date, {s.merge_parts('total')} FROM per_shop GROUP BY order_date)
)
SELECT p.order_date, p.shop, {s.parts_value('total')} AS revenue,
    CASE WHEN d.day_revenue <> 0 THEN {s.parts_value('total')} / d.day_revenue END AS share
FROM per_shop p JOIN per_day d USING (order_date)""")
