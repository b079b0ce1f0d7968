"""Typed parsing of cleaned text: ISO dates, ISO timestamps and plain decimal numbers.

Each parser first checks the shape of the text with a regular expression and only then
casts with a ``try_`` function, so malformed values become null instead of failing the job
(ANSI mode stays on) and Spark's looser casts (``2023`` as a date, ``1d`` as a double, a bare
time of day as today's timestamp) never leak through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally followed by 'T' or a space, a time and an optional zone.
DATE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?\z"
)

# YYYY-MM-DD, 'T' or space, HH:MM:SS, optional fraction, optional 'Z' or +HH:MM / -HH:MM.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Optional sign, digits with an optional point (digits on at least one side), optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

# Optional sign and 'inf' or 'infinity' in any case.
INFINITY_PATTERN = r"(?i)^[+-]?inf(?:inity)?\z"

# A run date: four-digit year, one- or two-digit month and day, nothing else.
RUN_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"


def parse_iso_date(col: Column) -> Column:
    """The written calendar day of an ISO date or date-time; null when malformed or unreal.

    A zone offset never moves the day: ``2024-01-01T23:59:59+02:00`` is 2024-01-01.
    """
    return F.when(col.rlike(DATE_PATTERN), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def parse_iso_timestamp(col: Column) -> Column:
    """The UTC instant of an ISO 8601 date-time; text without a zone is taken as UTC."""
    has_zone = col.endswith("Z") | F.substring(col, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def parse_number(col: Column) -> Column:
    """A double from plain decimal or scientific text, or signed infinity; else null."""
    infinite = F.when(col.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))
        .when(col.rlike(INFINITY_PATTERN), infinite)
    )


def parse_decimal_2(col: Column) -> Column:
    """A finite number rounded half away from zero to two places, as ``DECIMAL(10,2)``.

    Null when the text is not a plain number or when the rounded absolute value is 10^8 or
    more, which is what a lenient ``CAST(x AS DECIMAL(10,2))`` gives.
    """
    exact = F.when(col.rlike(NUMBER_PATTERN), col.try_cast("decimal(38,18)"))
    rounded = F.round(exact, 2)
    return F.when(F.abs(rounded) < F.lit(10**8), rounded.cast("decimal(10,2)"))


def is_valid_run_date(col: Column) -> Column:
    """True when the text is a real calendar date written as Y-M-D with 1-2 digit parts."""
    return col.rlike(RUN_DATE_PATTERN) & F.try_to_date(col, "yyyy-M-d").isNotNull()


EXACT_NUMBER_TYPE = "decimal(22,8)"


def parse_exact_number(col: Column) -> Column:
    """The same plain-number text as an exact ``DECIMAL(22,8)`` (null when out of that range).

    Money is summed from these exact values, so a total is the exact sum of
    ``quantity * unit_price`` as written, free of binary rounding noise.
    """
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast(EXACT_NUMBER_TYPE))
