"""Reference SQL (DuckDB dialect) for the landing-zone audits."""

from __future__ import annotations

from daybook.functions import sql_text as s
from daybook.plans.history_sql import FILE_CHECK_CTES, JOB_CTES, RUN_CHECK_CTES

_KNOWN = {
    "orders": "['order_id', 'customer_id', 'order_date', 'status', 'ingested_at', 'channel', 'note']",
    "order_items": "['order_id', 'quantity', 'unit_price', 'ingested_at', 'item_id', 'product_id']",
}

VALIDATE_FILE_HEADERS_SQL = f"""WITH {FILE_CHECK_CTES}
SELECT src_file, kind, names,
    list_sort(list_filter(required, lambda r: NOT list_contains(names, r))) AS missing,
    list_sort(list_distinct(list_filter(names, lambda n: len(list_filter(names, lambda m: m = n)) > 1))) AS repeated,
    list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(
        CASE kind WHEN 'orders' THEN {_KNOWN['orders']} WHEN 'order_items' THEN {_KNOWN['order_items']}
        ELSE CAST([] AS VARCHAR[]) END, n)))) AS extra,
    list_has_all(names, required) AND len(list_distinct(names)) = len(names) AS ok
FROM file_checks"""

CHECK_RUN_INPUTS_SQL = f"""WITH {RUN_CHECK_CTES},
req AS (
    SELECT r.run_id, r.run_date,
        regexp_full_match(r.run_date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') AND try_strptime(r.run_date, '%Y-%m-%d') IS NOT NULL AS valid,
        coalesce(d.orders_files, 0) AS of, coalesce(d.item_files, 0) AS itf, coalesce(d.bad_files, 0) AS bad
    FROM run_requests r LEFT JOIN run_dates d ON r.run_date = d.run_date
)
SELECT run_id, run_date,
    CASE WHEN NOT valid THEN 'bad_run_date' WHEN of = 0 THEN 'missing_orders_file'
         WHEN itf = 0 THEN 'missing_items_file' WHEN bad > 0 THEN 'bad_header' ELSE 'ok' END AS status,
    CAST(CASE WHEN valid THEN of ELSE 0 END AS BIGINT) AS orders_files,
    CAST(CASE WHEN valid THEN itf ELSE 0 END AS BIGINT) AS item_files
FROM req"""

REDELIVERED_FILES_SQL = """SELECT src_file, any_value(kind) AS kind, any_value(run_date) AS run_date,
    count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    count(DISTINCT header_line) = 1 AS same_header
FROM landing_files GROUP BY src_file HAVING count(*) >= 2"""

LANDING_RECONCILIATION_SQL = """WITH logged AS (
    SELECT src_file, kind, count(*) AS deliveries, min(landed_at) AS first_landed_at
    FROM landing_files GROUP BY src_file, kind
),
loaded AS (
    SELECT src_file, 'orders' AS kind, count(DISTINCT line_no) AS lines, count(*) AS n FROM order_rows GROUP BY src_file
    UNION ALL
    SELECT src_file, 'order_items', count(DISTINCT line_no), count(*) FROM order_item_rows GROUP BY src_file
)
SELECT coalesce(g.src_file, l.src_file) AS src_file, coalesce(g.kind, l.kind) AS kind,
    coalesce(g.deliveries, 0) AS deliveries, coalesce(l.lines, 0) AS lines,
    coalesce(l.n, 0) - coalesce(l.lines, 0) AS repeated_copies, g.first_landed_at,
    coalesce(l.lines, 0) = 0 AS header_only
FROM logged g FULL JOIN loaded l ON g.src_file = l.src_file AND g.kind = l.kind"""

STATUS_SPELLINGS_SQL = f"""WITH lines AS (SELECT DISTINCT ON (src_file, line_no) * FROM order_rows)
SELECT status AS raw_status, lower({s.clean_text('status')}) AS clean_status, count(*) AS lines,
    coalesce(lower({s.clean_text('status')}) = 'completed', false) AS counts_as_completed
FROM lines GROUP BY status"""


def _profile(table: str, label: str, columns: list[str], typed: dict) -> str:
    parts = []
    for c in columns:
        cleaned = s.clean_text(c)
        tokens = s.TOKENS_SQL.replace("'', ", "")
        blank = f"{c} IS NOT NULL AND trim({c}, {s.WHITESPACE_SQL}) = ''"
        padded = f"{c} IS NOT NULL AND trim({c}, {s.WHITESPACE_SQL}) <> '' AND trim({c}, {s.WHITESPACE_SQL}) <> {c}"
        unread = f"{cleaned} IS NOT NULL AND {typed[c](cleaned)} IS NULL" if c in typed else "false"
        parts.append(f"""SELECT '{label}' AS line_table, '{c}' AS column_name, count(*) AS lines,
    count(*) FILTER (WHERE {c} IS NULL) AS raw_null,
    count(*) FILTER (WHERE {c} IN ({tokens})) AS null_token,
    count(*) FILTER (WHERE {blank}) AS blank,
    count(*) FILTER (WHERE {padded}) AS padded,
    count(*) FILTER (WHERE {unread}) AS unreadable,
    count(*) FILTER (WHERE {cleaned} IS NULL OR ({unread})) AS clean_null
FROM (SELECT DISTINCT ON (src_file, line_no) * FROM {table})""")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = (
    _profile("order_rows", "order_rows",
             ["order_id", "customer_id", "order_date", "status", "ingested_at", "channel", "note"],
             {"order_date": s.iso_date, "ingested_at": s.iso_timestamp})
    + "\nUNION ALL\n"
    + _profile("order_item_rows", "order_item_rows",
               ["item_id", "order_id", "product_id", "quantity", "unit_price", "ingested_at"],
               {"quantity": s.number, "unit_price": s.number, "ingested_at": s.iso_timestamp})
)

PADDED_ID_VARIANTS_SQL = f"""WITH ids AS (
    SELECT {s.clean_text('order_id')} AS order_id, order_id AS raw, 'o' AS t
    FROM (SELECT DISTINCT ON (src_file, line_no) * FROM order_rows)
    UNION ALL
    SELECT {s.clean_text('order_id')}, order_id, 'i' FROM (SELECT DISTINCT ON (src_file, line_no) * FROM order_item_rows)
)
SELECT order_id, list_sort(list_distinct(list(raw))) AS spellings,
    count(*) FILTER (WHERE t = 'o') AS order_lines, count(*) FILTER (WHERE t = 'i') AS item_lines,
    bool_and(trim(raw, ' ') = order_id) AS space_trim_only_joins
FROM ids WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT raw) > 1"""

REPEATED_ITEM_ROWS_SQL = """SELECT src_file, item_id, order_id, product_id, quantity, unit_price, ingested_at,
    count(*) AS copies, min(line_no) AS first_line
FROM (SELECT DISTINCT ON (src_file, line_no) * FROM order_item_rows)
GROUP BY ALL HAVING count(*) >= 2"""

CONFLICTING_ITEM_IDS_SQL = f"""WITH c AS (SELECT DISTINCT ON (src_file, line_no) src_file,
        {s.clean_text('item_id')} AS item_id, {s.clean_text('order_id')} AS order_id,
        {s.clean_text('product_id')} AS product_id, {s.number(s.clean_text('quantity'))} AS quantity,
        {s.number(s.clean_text('unit_price'))} AS unit_price
    FROM order_item_rows)
SELECT item_id, count(*) AS lines, count(DISTINCT (order_id, product_id, quantity, unit_price)) AS variants,
    count(DISTINCT src_file) AS files
FROM c WHERE item_id IS NOT NULL GROUP BY item_id
HAVING count(DISTINCT (order_id, product_id, quantity, unit_price)) > 1"""

HEAVIEST_ORDERS_SQL = f"""WITH ids AS (
    SELECT {s.clean_text('order_id')} AS order_id FROM (SELECT DISTINCT ON (src_file, line_no) * FROM order_item_rows)
),
c AS (SELECT order_id, count(*) AS lines FROM ids WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, order_id) AS INTEGER) AS place, order_id, lines,
    lines / (SELECT sum(lines) FROM c) AS share
FROM c ORDER BY lines DESC, order_id LIMIT 20"""

SHOP_QUALITY_SCORECARD_SQL = f"""WITH {JOB_CTES},
file_stats AS (
    SELECT src_file, count(*) AS deliveries FROM landing_files GROUP BY src_file
),
shops AS (
    SELECT split_part(f.src_file, '/', 1) AS shop, count(*) AS files,
        count(*) FILTER (WHERE f.src_file NOT IN (SELECT src_file FROM good_files)) AS bad_header_files,
        count(*) FILTER (WHERE deliveries > 1) AS redelivered_files
    FROM file_stats f GROUP BY 1
),
ol AS (SELECT split_part(src_file, '/', 1) AS shop, count(*) AS n
       FROM (SELECT DISTINCT src_file, line_no FROM order_rows) GROUP BY 1),
il AS (SELECT split_part(src_file, '/', 1) AS shop, count(*) AS n
       FROM (SELECT DISTINCT src_file, line_no FROM order_item_rows) GROUP BY 1),
ro AS (SELECT split_part(src_file, '/', 1) AS shop, count(*) AS n FROM tagged_orders
       WHERE rejection_reason IS NOT NULL GROUP BY 1),
ri AS (SELECT split_part(src_file, '/', 1) AS shop, count(*) AS n FROM tagged_items
       WHERE rejection_reason IS NOT NULL GROUP BY 1)
SELECT s.shop, s.files, s.bad_header_files, s.redelivered_files,
    coalesce(ol.n, 0) AS order_lines, coalesce(il.n, 0) AS item_lines,
    coalesce(ro.n, 0) AS rejected_orders, coalesce(ri.n, 0) AS rejected_items
FROM shops s LEFT JOIN ol USING (shop) LEFT JOIN il USING (shop) LEFT JOIN ro USING (shop) LEFT JOIN ri USING (shop)"""

SHOP_REJECT_REASONS_SQL = f"""WITH {JOB_CTES}
SELECT split_part(src_file, '/', 1) AS shop, run_date, 'orders' AS line_table, rejection_reason, count(*) AS rejects
FROM tagged_orders WHERE rejection_reason IS NOT NULL GROUP BY 1, 2, 4
UNION ALL
SELECT split_part(src_file, '/', 1), run_date, 'order_items', rejection_reason, count(*)
FROM tagged_items WHERE rejection_reason IS NOT NULL GROUP BY 1, 2, 4"""
