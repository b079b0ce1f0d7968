"""Reference SQL (DuckDB dialect) for the full-history queries, used to test them.

Each constant is a complete query over the landing tables registered as views under their
own names. They restate the rules with window functions and plain joins, independently of
the Spark operators, so a test can compare the two results row for row.
"""

from __future__ import annotations

from daybook.functions import sql_text as s

_ORDER_REQUIRED = "['order_id', 'customer_id', 'order_date', 'status', 'ingested_at']"
_ITEM_REQUIRED = "['order_id', 'quantity', 'unit_price', 'ingested_at']"

FILE_CHECK_CTES = f"""
first_delivery AS (
    SELECT src_file, kind, header_line FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY landed_at, delivery_id) = 1
),
file_checks AS (
    SELECT src_file, kind,
        list_transform(string_split(header_line, ','),
            lambda n: lower(regexp_replace(trim(n, {s.WHITESPACE_SQL}), '^"(.*)"$', '\\1'))) AS names,
        CASE kind WHEN 'orders' THEN {_ORDER_REQUIRED} WHEN 'order_items' THEN {_ITEM_REQUIRED}
            ELSE CAST([] AS VARCHAR[]) END AS required
    FROM first_delivery
),
good_files AS (
    SELECT src_file FROM file_checks
    WHERE list_has_all(names, required) AND len(list_distinct(names)) = len(names)
)"""

CLEAN_ORDERS_SELECT = f"""
    SELECT src_file, line_no, run_date,
        {s.clean_text('order_id')} AS order_id,
        {s.clean_text('customer_id')} AS customer_id,
        {s.iso_date(s.clean_text('order_date'))} AS order_date,
        lower({s.clean_text('status')}) AS status,
        {s.iso_timestamp(s.clean_text('ingested_at'))} AS ingested_at,
        {s.clean_text('channel')} AS channel,
        {s.clean_text('note')} AS note"""

CLEAN_ITEMS_SELECT = f"""
    SELECT src_file, line_no, run_date,
        {s.clean_text('item_id')} AS item_id,
        {s.clean_text('order_id')} AS order_id,
        {s.clean_text('product_id')} AS product_id,
        {s.number(s.clean_text('quantity'))} AS quantity,
        {s.number(s.clean_text('unit_price'))} AS unit_price,
        {s.iso_timestamp(s.clean_text('ingested_at'))} AS ingested_at,
        {s.exact_number(s.clean_text('quantity'))} AS quantity_exact,
        {s.exact_number(s.clean_text('unit_price'))} AS unit_price_exact"""

RUN_CHECK_CTES = f"""
{FILE_CHECK_CTES},
run_dates AS (
    SELECT run_date,
        count(DISTINCT CASE WHEN kind = 'orders' THEN src_file END) AS orders_files,
        count(DISTINCT CASE WHEN kind = 'order_items' THEN src_file END) AS item_files,
        count(DISTINCT CASE WHEN src_file NOT IN (SELECT src_file FROM good_files) THEN src_file END) AS bad_files
    FROM landing_files GROUP BY run_date
),
ok_run_dates AS (
    SELECT run_date FROM run_dates
    WHERE regexp_full_match(run_date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}')
      AND try_strptime(run_date, '%Y-%m-%d') IS NOT NULL
      AND orders_files > 0 AND item_files > 0 AND bad_files = 0
)"""


def job_ctes(line_filter: str, scope: str = "", orders_from: str = "", items_from: str = "") -> str:
    """The job's CTEs over lines passing ``line_filter``.

    ``scope`` ('' or 'name, ') names a column splitting the lines into independent runs;
    ``orders_from`` and ``items_from`` replace the distinct-line sources when given (they
    must carry the scope column).
    """
    col = scope.rstrip(", ")
    on_scope = f"i.{col} = v.{col} AND " if scope else ""
    v_scope = f"v.{col} AS {col}_v, " if scope else ""
    keep = f"{col}, " if scope and col != "run_date" else ""
    orders_from = orders_from or f"SELECT DISTINCT ON (src_file, line_no) * FROM order_rows WHERE {line_filter}"
    items_from = items_from or f"SELECT DISTINCT ON (src_file, line_no) * FROM order_item_rows WHERE {line_filter}"
    clean_orders_select = CLEAN_ORDERS_SELECT.replace("SELECT src_file,", f"SELECT {keep}src_file,", 1)
    clean_items_select = CLEAN_ITEMS_SELECT.replace("SELECT src_file,", f"SELECT {keep}src_file,", 1)
    return f"""
order_lines AS ({orders_from}),
item_lines AS ({items_from}),
clean_orders AS ({clean_orders_select} FROM order_lines),
clean_items AS ({clean_items_select} FROM item_lines),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY {scope}order_id) AS versions FROM clean_orders
    QUALIFY row_number() OVER (
        PARTITION BY {scope}order_id ORDER BY ingested_at DESC NULLS LAST, run_date, src_file, line_no) = 1
),
tagged_orders AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN order_date IS NULL THEN 'null_order_date'
        WHEN status IS NULL THEN 'null_status' END AS rejection_reason
    FROM latest
),
valid_keys AS (
    SELECT {scope}order_id, status, order_date FROM tagged_orders
    WHERE rejection_reason IS NULL AND order_id IS NOT NULL
),
tagged_items AS (
    SELECT i.*, {v_scope}v.status AS order_status, v.order_date AS order_date, CASE
        WHEN i.quantity IS NULL THEN 'null_quantity'
        WHEN i.unit_price IS NULL OR i.unit_price <= 0 THEN 'invalid_unit_price'
        WHEN v.order_id IS NULL THEN 'orphan_item' END AS rejection_reason
    FROM clean_items i LEFT JOIN valid_keys v ON {on_scope}i.order_id = v.order_id
),
completed_lines AS (
    SELECT {keep}src_file, line_no, run_date, order_id, order_date, product_id, quantity, unit_price,
        quantity_exact, quantity * unit_price AS amount, quantity_exact * unit_price_exact AS amount_exact
    FROM tagged_items WHERE rejection_reason IS NULL AND order_status = 'completed'
),
per_order_parts AS (
    SELECT {scope}order_date, order_id, {s.sum_parts('amount', 'amount_exact', 'total')}, count(*) AS items
    FROM completed_lines GROUP BY {scope}order_date, order_id
),
per_order AS (
    SELECT {scope}order_date, order_id, {s.parts_value('total')} AS order_total, items FROM per_order_parts
),
daily AS (
    SELECT {scope}order_date, {s.parts_cents('total')} AS total_revenue, orders_count
    FROM (SELECT {scope}order_date, {s.merge_parts('total')}, count(*) AS orders_count
          FROM per_order_parts GROUP BY {scope}order_date)
)"""


JOB_CTES = f"""
{FILE_CHECK_CTES},
{job_ctes("src_file IN (SELECT src_file FROM good_files)")}"""

def _q(body: str) -> str:
    return f"WITH {JOB_CTES}\n{body}"


FULL_HISTORY_RUN_SQL = _q("SELECT order_date, total_revenue, orders_count FROM daily")

LATEST_ORDER_VERSIONS_SQL = _q(
    "SELECT order_id, src_file, line_no, customer_id, order_date, status, ingested_at, channel, note, versions FROM latest"
)

QUARANTINE_ORDERS_SQL = _q(
    "SELECT src_file, line_no, order_id, customer_id, order_date, status, ingested_at, channel, note, rejection_reason "
    "FROM tagged_orders WHERE rejection_reason IS NOT NULL"
)

QUARANTINE_ITEMS_SQL = _q(
    "SELECT src_file, line_no, item_id, order_id, product_id, quantity, unit_price, ingested_at, rejection_reason "
    "FROM tagged_items WHERE rejection_reason IS NOT NULL"
)

VALID_ITEMS_SQL = _q(
    "SELECT src_file, line_no, item_id, order_id, product_id, quantity, unit_price, ingested_at "
    "FROM tagged_items WHERE rejection_reason IS NULL"
)

VALID_ORDER_KEYS_SQL = _q("SELECT order_id, status, order_date FROM valid_keys")

ORPHAN_ITEMS_SQL = _q("""SELECT i.src_file, i.line_no, i.order_id, CASE
        WHEN i.order_id IS NULL THEN 'null_id'
        WHEN i.order_id IN (SELECT order_id FROM tagged_orders WHERE rejection_reason IS NOT NULL AND order_id IS NOT NULL)
            THEN 'rejected_order'
        ELSE 'unknown_order' END AS cause
    FROM tagged_items i WHERE rejection_reason = 'orphan_item'""")

STAGE_COUNTS_SQL = _q("""SELECT 'orders' AS line_table, (SELECT count(*) FROM clean_orders) AS input,
        (SELECT count(*) FROM clean_orders) - (SELECT count(*) FROM latest) AS duplicates,
        (SELECT count(*) FROM tagged_orders WHERE rejection_reason IS NOT NULL) AS rejected,
        (SELECT count(*) FROM tagged_orders WHERE rejection_reason IS NULL) AS valid
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM clean_items), 0,
        (SELECT count(*) FROM tagged_items WHERE rejection_reason IS NOT NULL),
        (SELECT count(*) FROM tagged_items WHERE rejection_reason IS NULL)""")

REASON_HISTOGRAM_SQL = _q("""SELECT 'orders' AS line_table, rejection_reason, count(*) AS rejects
    FROM tagged_orders WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason
    UNION ALL
    SELECT 'order_items', rejection_reason, count(*) FROM tagged_items
    WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason""")

OUTPUT_TOTALS_SQL = _q("""SELECT count(*) AS daily_revenue_rows,
        coalesce(sum(total_revenue), 0.0) AS total_revenue,
        coalesce(sum(orders_count), 0) AS total_orders_count FROM daily""")

REVENUE_PER_ORDER_SQL = _q("SELECT order_date, order_id, order_total, items FROM per_order")

COMPLETED_ORDER_LINES_SQL = _q("SELECT src_file, line_no, order_id, order_date, amount FROM completed_lines")

CLEAN_ORDERS_SQL = f"""WITH lines AS (SELECT DISTINCT ON (src_file, line_no) * FROM order_rows)
{CLEAN_ORDERS_SELECT} FROM lines"""

CLEAN_ITEMS_SQL = f"""WITH lines AS (SELECT DISTINCT ON (src_file, line_no) * FROM order_item_rows),
cleaned AS ({CLEAN_ITEMS_SELECT} FROM lines)
SELECT src_file, line_no, run_date, item_id, order_id, product_id, quantity, unit_price, ingested_at FROM cleaned"""
