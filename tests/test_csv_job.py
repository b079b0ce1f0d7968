"""The daily job from delivered CSV files: dialect, header rules and failures before writing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from daybook.sinks.files import read_csv, write_csv

# Made-up sample files in the delivered layout: padded, upper-case and reordered headers, an
# extra column, a doubled quote, a quoted newline, a short row and null tokens.
ORDERS = (
    ' ORDER_ID ,Customer_Id,order_date,status,ingested_at,Extra\n'
    'A7,K31,2024-03-09,pending,2024-03-09T18:00:00Z,x\n'
    'A7,K31,2024-03-09,COMPLETED,2024-03-09T21:15:00Z,"say ""hi"""\n'
    'A8,NA,2024-03-09,completed,2024-03-09T21:15:00Z,"two\nlines"\n'
    'A9, NA ,2024-03-08,completed,2024-03-09T21:15:00Z\n'
)
ITEMS = (
    'order_id,quantity,shelf,unit_price,ingested_at\n'
    'A7,3,s1,12.50,2024-03-09T21:20:00Z\n'
    'A7,1,s2,0.75,2024-03-09T21:20:00Z\n'
    'A8,1,s3,5.00,2024-03-09T21:20:00Z\n'
    'A9,1,,NaN,2024-03-09T21:20:00Z\n'
    'A9,2,s4,4.00,2024-03-09T21:20:00Z\n'
)
DAY = "2024-03-09"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


@pytest.fixture()
def input_dir():
    folder = tempfile.mkdtemp(prefix="daybook-csv-in-")
    _write(folder, f"orders_{DAY}.csv", ORDERS)
    _write(folder, f"order_items_{DAY}.csv", ITEMS)
    return folder


def _read(spark, path):
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).collect()


def test_daily_revenue_is_written_in_date_order(spark):
    out = tempfile.mkdtemp(prefix="daybook-order-") + "/daily.csv"
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=k * 37 % 101), float(k), k) for k in range(101)]
    df = spark.createDataFrame(rows, "order_date date, total_revenue double, orders_count bigint").repartition(7)
    write_csv(df, out, money=("total_revenue",), single_part=True, order="order_date")
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part)) as file:
        dates = [line.split(",")[0] for line in file][1:]
    assert dates == sorted(dates) and len(dates) == 101


def test_money_text_round_trips(spark):
    out = tempfile.mkdtemp(prefix="daybook-money-") + "/daily.csv"
    rows = [(dt.date(2024, 1, 1), 12345678.9, 1), (dt.date(2024, 1, 2), float("inf"), 2), (dt.date(2024, 1, 3), -0.5, 3)]
    write_csv(spark.createDataFrame(rows, "order_date date, total_revenue double, orders_count bigint"), out, money=("total_revenue",))
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert "12345678.90" in text and "E7" not in text
    back = sorted(tuple(r) for r in read_csv(spark, out, "order_date date, total_revenue double, orders_count bigint").collect())
    assert back == sorted(rows)
