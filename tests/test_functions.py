"""Column rules on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from daybook.functions.exact import merge_parts, parts_cents, parts_value, sum_parts
from daybook.functions.parse import (
    is_valid_run_date,
    parse_decimal_2,
    parse_exact_number,
    parse_iso_date,
    parse_iso_timestamp,
    parse_number,
)
from daybook.functions.rounding import round_cents
from daybook.functions.text import clean_text, space_trim


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_rule_tokens_before_trim(spark):
    values = [None, "", "NA", " NA ", "N/A", "  ", "\t1001 ", "　x　", "null", "Null", "\x1fA\x1f"]
    assert _one(spark, values, clean_text) == [None, None, None, "NA", None, None, "1001", "x", None, "Null", "A"]


def test_space_trim_keeps_tabs_and_tokens(spark):
    assert _one(spark, [" 1 ", "\t1", "", "N/A"], space_trim) == ["1", "\t1", "", "N/A"]


def test_iso_dates(spark):
    values = ["2024-02-29", "2024-02-30", "2024-01-01T23:59:59+02:00", "2024-01-01 14:22:01",
              "01/02/2024", "20240102", "2024", "TBD", "2024-1-5"]
    got = _one(spark, values, parse_iso_date)
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, None, None, None, None]


def test_iso_timestamps_are_utc_instants(spark):
    values = ["2024-01-02T08:35:51+07:00", "2024-01-02T01:35:51Z", "2024-01-02 01:35:51",
              "2024-01-02T01:35:51.250000Z", "01:00:00", "bad-ts", "1712345678", "2024-02-30T00:00:00Z"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_timestamp(F.col("v")))).collect()]
    base = int(dt.datetime(2024, 1, 2, 1, 35, 51, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base, base, base + 250_000, None, None, None, None]


def test_numbers(spark):
    values = ["1e2", "+5", "-1", "0", "1.5", ".5", "5.", "1d", "0x1p3", "1,5", "$12.99", "12.99 USD",
              "inf", "-Infinity", "NaN", "abc"]
    got = _one(spark, values, parse_number)
    assert got[:7] == [100.0, 5.0, -1.0, 0.0, 1.5, 0.5, 5.0]
    assert got[7:12] == [None] * 5
    assert got[12] == math.inf and got[13] == -math.inf
    assert got[14:] == [None, None]


def test_staging_decimal_rounds_half_away_and_caps(spark):
    values = ["0.004", "0.005", "-0.005", "123456789", "99999999.995", "1e2", "NaN", "inf"]
    got = [None if v is None else str(v) for v in _one(spark, values, parse_decimal_2)]
    assert got == ["0.00", "0.01", "-0.01", None, None, "100.00", None, None]


def test_run_dates(spark):
    values = ["2024-01-05", "2024-1-5", "2024-13-01", "2024-02-30", "2024/03/05", "20240305", " 2024-01-05", ""]
    assert _one(spark, values, is_valid_run_date) == [True, True, False, False, False, False, False, False]


def test_round_cents_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(round_cents(F.col("x"))).collect()] == [0.12, 1.01, 2.5, -0.12]


def test_exact_sums_do_not_depend_on_grouping(spark):
    # Amounts whose double products carry binary noise, and a half-cent exact total.
    rows = [("d", "7", "540.08"), ("d", "10", "308.92"), ("d", "1", "1.015"), ("d", "3", "0.1")]
    df = spark.createDataFrame(rows, "k string, q string, p string").select(
        "k",
        (parse_number(F.col("q")) * parse_number(F.col("p"))).alias("amount"),
        (parse_exact_number(F.col("q")) * parse_exact_number(F.col("p"))).cast("decimal(38,9)").alias("exact"),
    )
    one = df.groupBy("k").agg(*sum_parts(F.col("amount"), F.col("exact"), "t"))
    split = (
        df.repartition(4).groupBy("k", F.rand(seed=1).alias("r"))
        .agg(*sum_parts(F.col("amount"), F.col("exact"), "t"))
        .groupBy("k").agg(*merge_parts("t"))
    )
    for frame in (one, split):
        value, cents = frame.select(parts_value("t"), parts_cents("t")).first()
        assert value == 3780.56 + 3089.2 + 1.015 + 0.3 or math.isclose(value, 6871.075)
        assert cents == 6871.08  # half to even on the exact total 6871.075


def test_exact_sums_keep_infinities(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),)], "amount double").withColumn(
        "exact", F.col("amount").try_cast("decimal(38,9)")
    )
    got = df.agg(*sum_parts(F.col("amount"), F.col("exact"), "t")).select(parts_value("t")).first()[0]
    assert got == math.inf
