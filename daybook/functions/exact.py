"""Exact, order-independent money sums.

A plain ``SUM`` of doubles depends on the order of additions, so with Spark it depends on
partitioning, and a total near a half cent can round either way from one run to the next.
Amounts are therefore carried twice: as the double ``quantity * unit_price`` and as the exact
decimal product of the written numbers. Sums add the exact decimals (associative, so the
same total comes out however rows are split), track infinities and NaN separately, and
re-aggregate exactly (per order, then per day). Rounding to cents is half-to-even on the
exact total. The rare finite amount that the decimal would cut (more places than it holds) or
that could make a sum overflow is summed as a double, so no amount is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.rounding import round_cents

SUM_TYPE = "decimal(38,9)"
_INF = float("inf")
# Decimals may differ from the double product by its own rounding, not by cut digits.
LEAST_LOSS = 1e-12
# 10^14 amounts below this size still fit the sum type.
LARGEST_EXACT = 1e15


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def fitting(amount: Column, exact: Column) -> Column:
    """The decimal as the sum type where it holds all of ``amount`` and is safe to add up; else null."""
    lossless = F.abs(exact.cast("double") - amount) <= F.abs(amount) * F.lit(LEAST_LOSS)
    return F.when(lossless & (F.abs(amount) < F.lit(LARGEST_EXACT)), exact.cast(SUM_TYPE))


def exact_amount(qty_exact: Column, price_exact: Column) -> Column:
    """The exact product of two decimals, as the sum type."""
    return (qty_exact * price_exact).cast(SUM_TYPE)


def sum_parts(amount: Column, exact: Column, prefix: str) -> list[Column]:
    """Aggregates for the partial sum of ``amount`` (columns named ``prefix_*``)."""
    finite = _finite(amount)
    exact = fitting(amount, exact)
    return [
        F.try_sum(F.when(finite, exact)).alias(f"{prefix}_dec"),
        F.sum(F.when(finite & exact.isNull(), amount)).alias(f"{prefix}_rest"),
        F.max(amount == F.lit(_INF)).alias(f"{prefix}_pinf"),
        F.max(amount == F.lit(-_INF)).alias(f"{prefix}_ninf"),
        F.max(F.isnan(amount)).alias(f"{prefix}_nan"),
    ]


def merge_parts(prefix: str) -> list[Column]:
    """Aggregates combining partial sums produced by :func:`sum_parts`."""
    return [
        F.try_sum(f"{prefix}_dec").alias(f"{prefix}_dec"),
        F.sum(f"{prefix}_rest").alias(f"{prefix}_rest"),
        F.max(f"{prefix}_pinf").alias(f"{prefix}_pinf"),
        F.max(f"{prefix}_ninf").alias(f"{prefix}_ninf"),
        F.max(f"{prefix}_nan").alias(f"{prefix}_nan"),
    ]


def _special(prefix: str, finite_value: Column) -> Column:
    pinf, ninf, nan = F.col(f"{prefix}_pinf"), F.col(f"{prefix}_ninf"), F.col(f"{prefix}_nan")
    return (
        F.when(nan | (pinf & ninf), F.lit(float("nan")))
        .when(pinf, F.lit(_INF))
        .when(ninf, F.lit(-_INF))
        .otherwise(finite_value)
    )


def parts_value(prefix: str) -> Column:
    """The double value of a partial sum: NaN, an infinity, or the exact sum as a double."""
    dec = F.coalesce(F.col(f"{prefix}_dec"), F.lit(0).cast(SUM_TYPE))
    rest = F.col(f"{prefix}_rest")
    return _special(prefix, F.when(rest.isNull(), dec.cast("double")).otherwise(dec.cast("double") + rest))


def parts_cents(prefix: str) -> Column:
    """The sum rounded once to cents, half to even on the exact total."""
    dec = F.coalesce(F.col(f"{prefix}_dec"), F.lit(0).cast(SUM_TYPE))
    rest = F.col(f"{prefix}_rest")
    return _special(
        prefix,
        F.when(rest.isNull(), F.bround(dec, 2).cast("double")).otherwise(round_cents(dec.cast("double") + rest)),
    )


def parts_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{p}" for p in ("dec", "rest", "pinf", "ninf", "nan")]
