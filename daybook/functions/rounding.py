"""Rounding of money amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(col: Column) -> Column:
    """Round a double to cents, half to even on the scaled value: ``rint(x * 100) / 100``.

    ``F.round`` and ``F.bround`` round the decimal expansion instead, which differs on values
    such as 1.015 (stored just below) and 0.125.
    """
    return F.rint(col * F.lit(100.0)) / F.lit(100.0)
