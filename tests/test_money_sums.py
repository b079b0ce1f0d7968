"""Money sums lose no amount, however small or large, and still round half cents exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook.functions.exact import exact_amount, merge_parts, parts_cents, parts_value, sum_parts
from daybook.functions.parse import parse_exact_number, parse_number


@pytest.mark.parametrize(
    "lines, total, cents",
    [
        ([("1000000", "0.000000001")], 0.001, 0.0),
        ([("1", "10000000000000000000000000000")] * 12, 1.2e29, 1.2e29),
        ([("0.00001", "0.00001")], 1e-10, 0.0),
        ([("1", "1.015")], 1.015, 1.02),
        ([("3", "0.1"), ("1", "0.2")], 0.5, 0.5),
        ([("5\n", "1"), ("2", "1")], 2.0, 2.0),
    ],
)
def test_sum_of_written_amounts(spark, lines, total, cents):
    rows = spark.createDataFrame(lines, "q string, p string")
    quantity, price = parse_number(F.col("q")), parse_number(F.col("p"))
    exact = exact_amount(parse_exact_number(F.col("q")), parse_exact_number(F.col("p")))
    parts = rows.groupBy("q").agg(*sum_parts(quantity * price, exact, "t")).agg(*merge_parts("t"))
    row = parts.select(parts_value("t").alias("total"), parts_cents("t").alias("cents")).head()
    assert row.total == pytest.approx(total, rel=1e-12)
    assert row.cents == pytest.approx(cents, rel=1e-12)
