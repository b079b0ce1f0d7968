"""Edge cases of cleaning, deduplication, validation and revenue on small made-up landings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import analytics, history, models
from landing_fixture import write_landing

T = "2024-01-02T00:00:00Z"
O = "s/orders_2024-01-01.csv"
I = "s/order_items_2024-01-01.csv"


def order(oid, cust="C1", date="2024-01-01", status="completed", ts=T):
    return (oid, cust, date, status, ts, None, None)


def item(iid, oid, qty="1", price="10.00", pid="P1"):
    return (iid, oid, pid, qty, price, T)


@pytest.fixture(scope="module")
def landing(spark):
    orders = [
        order(None), order(""), order("  "),                               # three id-less lines
        order("10", ts="2024-01-02T05:00:00Z"), order("10", status="pending", ts="2024-01-02T05:00:00Z"),
        order("11", status="pending", ts=None), order("11", ts=None),      # all times null
        order("12", status="pending", ts="2024-01-02T01:00:00+07:00"),      # 18:00Z the day before
        order("12", ts="2024-01-02T00:00:00Z"),
        order("13", ts="2024-01-01T00:00:00Z"), order("13", cust="", ts="2024-01-03T00:00:00Z"),
        order("14", cust="NA"), order("15", cust=" NA "),
        order("\t16 "), order("17"), order("18"), order("19", date="not-a-date"),
        order("20"), order("21"), order("22", cust="   "),
    ]
    items = [
        item("a", "10"), item("b", "11"), item("c", "12"), item("d", "13"),
        item("e", "99", qty=""),                                           # no quantity, unknown order
        item("f", None),                                                   # no order id
        item("g", "16"),                                                   # joins after trimming
        item("h", "17", qty="-1"), item("h", "17", qty="3"), item("h", "17", qty="3"),
        item("i", "18", qty="0"),
        item("j", "20", price="NaN"), item("k", "20", price="1d"), item("l", "20", qty="1e2", price="1.00"),
        item("m", "21", qty="1", price="0.125"), item("n", "15", price="0.004"),
    ]
    return write_landing(spark, {O: orders}, {I: items})


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_id_less_orders_collapse(spark, landing):
    rejected = history.quarantine_orders(spark, landing).where(F.col("order_id").isNull()).collect()
    assert [r["rejection_reason"] for r in rejected] == ["null_order_id"]
    stages = {r["line_table"]: r for r in history.stage_counts(spark, landing).collect()}
    latest = history.latest_order_versions(spark, landing).where(F.col("order_id").isNull()).first()
    assert latest["versions"] == 3
    assert stages["orders"]["input"] == stages["orders"]["duplicates"] + stages["orders"]["rejected"] + stages["orders"]["valid"]
    staged = {r["order_id"] for r in models.stg_orders(spark, landing).collect()}
    assert None not in staged and "" not in staged


def test_ties_and_null_times_go_to_the_earliest_line(spark, landing):
    latest = _by(history.latest_order_versions(spark, landing), "order_id")
    assert latest["10"]["status"] == "completed" and latest["10"]["line_no"] == 5
    assert latest["11"]["status"] == "pending" and latest["11"]["versions"] == 2


def test_versions_compare_as_instants(spark, landing):
    latest = _by(history.latest_order_versions(spark, landing), "order_id")
    assert latest["12"]["status"] == "completed"
    assert latest["12"]["ingested_at"] == dt.datetime(2024, 1, 2, 0, 0)


def test_newer_invalid_version_hides_older_valid_one(spark, landing):
    rejected = _by(history.quarantine_orders(spark, landing).where(F.col("order_id").isNotNull()), "order_id")
    assert rejected["13"]["rejection_reason"] == "null_customer_id"
    superseded = _by(analytics.superseded_valid_orders(spark, landing), "order_id")
    assert superseded["13"]["valid_versions"] == 1 and superseded["13"]["orphaned_items"] == 1
    causes = {r["src_file"] + str(r["line_no"]): r["cause"] for r in history.orphan_items(spark, landing).collect()}
    assert sorted(causes.values()) == ["null_id", "rejected_order"]


def test_null_tokens_are_checked_before_trimming(spark, landing):
    rejected = _by(history.quarantine_orders(spark, landing).where(F.col("order_id").isNotNull()), "order_id")
    valid = {r["order_id"] for r in history.valid_order_keys(spark, landing).collect()}
    assert rejected["14"]["rejection_reason"] == "null_customer_id"
    assert "15" in valid and rejected["22"]["rejection_reason"] == "null_customer_id"
    assert "16" in valid


def test_unreadable_date_is_null_in_rejects(spark, landing):
    rejected = _by(history.quarantine_orders(spark, landing).where(F.col("order_id").isNotNull()), "order_id")
    assert rejected["19"]["rejection_reason"] == "null_order_date" and rejected["19"]["order_date"] is None


def test_item_rules(spark, landing):
    reasons = {(r["item_id"], r["quantity"], r["unit_price"]): r["rejection_reason"]
               for r in history.quarantine_items(spark, landing).collect()}
    assert reasons[("e", None, 10.0)] == "null_quantity"
    assert reasons[("f", 1.0, 10.0)] == "orphan_item"
    assert reasons[("j", 1.0, None)] == "invalid_unit_price"
    assert reasons[("k", 1.0, None)] == "invalid_unit_price"
    valid = {(r["item_id"], r["quantity"]) for r in history.valid_items(spark, landing).collect()}
    assert ("g", 1.0) in valid and ("l", 100.0) in valid and ("n", 1.0) in valid


def test_revenue_rules(spark, landing):
    per_order = _by(history.revenue_per_order(spark, landing), "order_id")
    assert per_order["17"]["order_total"] == 50.0 and per_order["17"]["items"] == 3
    assert per_order["18"]["order_total"] == 0.0
    assert per_order["21"]["order_total"] == 0.125
    daily = {r["order_date"]: r for r in history.full_history_run(spark, landing).collect()}
    # Orders 10, 12 and 16 add 10 each, 17 adds 50, 18 adds 0, 20 adds 100, 21 adds 0.125 and
    # 15 adds 0.004; order 11's current version is pending and order 13 is rejected.
    assert daily[dt.date(2024, 1, 1)]["total_revenue"] == 180.13
    assert daily[dt.date(2024, 1, 1)]["orders_count"] == 8


def test_models_differ_on_blank_customers_and_tiny_prices(spark, landing):
    staged = _by(models.stg_orders(spark, landing), "order_id")
    assert staged["22"]["customer_id"] == "" and staged["14"]["customer_id"] == "NA"
    items = {r["item_id"]: r for r in models.stg_order_items(spark, landing).collect()}
    assert str(items["n"]["unit_price"]) == "0.00"


def test_half_cent_totals_round_half_to_even(spark):
    landing = write_landing(
        spark,
        {O: [order("1"), order("2", date="2024-01-02")]},
        {I: [item("a", "1", qty="1", price="0.125"), item("b", "2", qty="1", price="1.015")]},
    )
    daily = {r["order_date"]: r["total_revenue"] for r in history.full_history_run(spark, landing).collect()}
    assert daily == {dt.date(2024, 1, 1): 0.12, dt.date(2024, 1, 2): 1.02}


def test_header_only_inputs_give_empty_revenue_and_zero_totals(spark):
    landing = write_landing(spark, {O: []}, {I: []})
    assert history.full_history_run(spark, landing).count() == 0
    assert tuple(history.output_totals(spark, landing).first()) == (0, 0.0, 0)
