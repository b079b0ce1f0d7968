"""Build small landing zones (the four landing tables) from Python rows, in a fresh folder."""

from __future__ import annotations

import datetime as dt
import tempfile

ORDER_HEADER = "order_id,customer_id,order_date,status,ingested_at,channel,note"
ITEM_HEADER = "item_id,order_id,product_id,quantity,unit_price,ingested_at"

FILES_SCHEMA = "delivery_id bigint, src_file string, kind string, run_date string, header_line string, landed_at timestamp"
ORDER_SCHEMA = (
    "src_file string, run_date string, line_no int, order_id string, customer_id string, "
    "order_date string, status string, ingested_at string, channel string, note string"
)
ITEM_SCHEMA = (
    "src_file string, run_date string, line_no int, item_id string, order_id string, product_id string, "
    "quantity string, unit_price string, ingested_at string"
)
REQUEST_SCHEMA = "run_id bigint, run_date string, requested_at timestamp"


def write_landing(spark, orders: dict, items: dict, headers: dict | None = None, requests: list | None = None) -> str:
    """Write a landing zone; ``orders``/``items`` map a file name to its lines (tuples of fields).

    A file's run date is taken from its name (``SHOP/KIND_YYYY-MM-DD.csv``); lines are numbered
    from 2 as in a CSV file with a header.
    """
    folder = tempfile.mkdtemp(prefix="daybook-landing-")
    headers = headers or {}
    files, order_rows, item_rows = [], [], []
    landed = dt.datetime(2024, 1, 2, 1, 0, 0)
    for kind, table, out, default in (("orders", orders, order_rows, ORDER_HEADER), ("order_items", items, item_rows, ITEM_HEADER)):
        for name, lines in table.items():
            run_date = name.rsplit("_", 1)[1][:10]
            files.append((len(files) + 1, name, kind, run_date, headers.get(name, default), landed + dt.timedelta(minutes=len(files))))
            for i, fields in enumerate(lines):
                out.append((name, run_date, i + 2, *fields))
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{folder}/landing_files.parquet")
    spark.createDataFrame(order_rows, ORDER_SCHEMA).write.parquet(f"{folder}/order_rows.parquet")
    spark.createDataFrame(item_rows, ITEM_SCHEMA).write.parquet(f"{folder}/order_item_rows.parquet")
    reqs = requests or [(1, "2024-01-01", dt.datetime(2024, 1, 3))]
    spark.createDataFrame(reqs, REQUEST_SCHEMA).write.parquet(f"{folder}/run_requests.parquet")
    return folder


def golden_landing(spark) -> str:
    """The documented sample day: eleven orders and eleven items with planted defects."""
    t = "2024-01-02T00:35:00Z"
    orders = {
        "shop-a/orders_2024-01-01.csv": [
            ("1001", "C001", "2024-01-01", "completed", "2024-01-02T00:30:00Z", None, None),
            ("1001", "C001", "2024-01-01", "completed", t, None, None),
            ("1002", "C002", "2024-01-01", "completed", t, None, None),
            ("1003", "C003", "2024-01-01", "pending", t, None, None),
            ("1004", "C004", "2024-01-01", "completed", t, None, None),
            ("1005", "", "2024-01-01", "completed", t, None, None),
            ("1006", "C006", "", "completed", t, None, None),
            ("1007", "C007", "2024-01-01", "", t, None, None),
            ("", "C008", "2024-01-01", "completed", t, None, None),
            ("1009", "C009", "2024-01-02", "completed", t, None, None),
            ("1010", "C010", "2024-01-01", "cancelled", t, None, None),
        ]
    }
    items = {
        "shop-a/order_items_2024-01-01.csv": [
            ("I001", "1001", "P001", "2", "10.00", t),
            ("I002", "1001", "P002", "1", "20.00", t),
            ("I003", "1002", "P001", "3", "10.00", t),
            ("I004", "1002", "P003", "1", "-5.00", t),
            ("I005", "1003", "P002", "2", "15.00", t),
            ("I006", "1004", "P004", "1", "30.00", t),
            ("I007", "1009", "P005", "2", "25.00", t),
            ("I008", "9999", "P009", "1", "99.00", t),
            ("I009", "1002", "P001", "", "10.00", t),
            ("I010", "1010", "P006", "3", "12.00", t),
            ("I011", "1004", "P007", "0", "5.00", t),
        ]
    }
    return write_landing(spark, orders, items)
