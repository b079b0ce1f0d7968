"""The cleaning rules written as portable SQL text, for reference queries run outside Spark.

These mirror :mod:`daybook.functions.text` and :mod:`daybook.functions.parse` expression for
expression (same tokens, same whitespace set, same patterns), so a reference query in plain
SQL states the same rules without going through Spark. The dialect is DuckDB's.
"""

from __future__ import annotations

from daybook.functions.exact import LARGEST_EXACT, LEAST_LOSS
from daybook.functions.parse import DATE_PATTERN, INFINITY_PATTERN, NUMBER_PATTERN, TIMESTAMP_PATTERN
from daybook.functions.text import NULL_TOKENS, WHITESPACE


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
TOKENS_SQL = ", ".join(quote(t) for t in NULL_TOKENS)


def clean_text(col: str) -> str:
    return f"(CASE WHEN {col} IN ({TOKENS_SQL}) THEN NULL ELSE NULLIF(trim({col}, {WHITESPACE_SQL}), '') END)"


def iso_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, {quote(DATE_PATTERN)}) "
        f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def iso_timestamp(col: str) -> str:
    local = (
        f"try_cast(substr({col}, 1, 10) || ' ' || "
        f"regexp_extract({col}, '[T ](\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)', 1) AS TIMESTAMP)"
    )
    sign = f"(CASE WHEN regexp_extract({col}, '([+-])\\d{{2}}:\\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END)"
    hours = f"coalesce(try_cast(regexp_extract({col}, '[+-](\\d{{2}}):\\d{{2}}$', 1) AS BIGINT), 0)"
    minutes = f"coalesce(try_cast(regexp_extract({col}, '[+-]\\d{{2}}:(\\d{{2}})$', 1) AS BIGINT), 0)"
    return (
        f"(CASE WHEN regexp_full_match({col}, {quote(TIMESTAMP_PATTERN)}) "
        f"THEN {local} - to_minutes({sign} * ({hours} * 60 + {minutes})) END)"
    )


def number(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, {quote(NUMBER_PATTERN)}) THEN try_cast({col} AS DOUBLE) "
        f"WHEN regexp_full_match({col}, {quote(INFINITY_PATTERN)}) "
        f"THEN (CASE WHEN starts_with({col}, '-') THEN -CAST('inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END)"
    )


def decimal_2(col: str) -> str:
    rounded = f"round(try_cast({col} AS DECIMAL(38,18)), 2)"
    return (
        f"(CASE WHEN regexp_full_match({col}, {quote(NUMBER_PATTERN)}) AND abs({rounded}) < 100000000 "
        f"THEN CAST({rounded} AS DECIMAL(10,2)) END)"
    )


def round_cents(col: str) -> str:
    return f"(round_even(({col}) * 100, 0) / 100)"



def exact_number(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, {quote(NUMBER_PATTERN)}) THEN try_cast({col} AS DECIMAL(22,8)) END)"


def sum_parts(amount: str, exact: str, prefix: str) -> str:
    """Aggregates for an exact, order-independent sum, as in :mod:`daybook.functions.exact`."""
    finite = f"isfinite({amount})"
    lossless = f"abs(CAST({exact} AS DOUBLE) - {amount}) <= abs({amount}) * {LEAST_LOSS!r}"
    exact = f"(CASE WHEN {lossless} AND abs({amount}) < {LARGEST_EXACT!r} THEN CAST({exact} AS DECIMAL(38,9)) END)"
    return (
        f"sum(CASE WHEN {finite} THEN {exact} END) AS {prefix}_dec, "
        f"sum(CASE WHEN {finite} AND {exact} IS NULL THEN {amount} END) AS {prefix}_rest, "
        f"bool_or({amount} = CAST('inf' AS DOUBLE)) AS {prefix}_pinf, "
        f"bool_or({amount} = -CAST('inf' AS DOUBLE)) AS {prefix}_ninf, "
        f"bool_or(isnan({amount})) AS {prefix}_nan"
    )


def merge_parts(prefix: str) -> str:
    return (
        f"sum({prefix}_dec) AS {prefix}_dec, sum({prefix}_rest) AS {prefix}_rest, "
        f"bool_or({prefix}_pinf) AS {prefix}_pinf, "
        f"bool_or({prefix}_ninf) AS {prefix}_ninf, bool_or({prefix}_nan) AS {prefix}_nan"
    )


def _special(prefix: str, finite: str) -> str:
    return (
        f"(CASE WHEN {prefix}_nan OR ({prefix}_pinf AND {prefix}_ninf) THEN CAST('nan' AS DOUBLE) "
        f"WHEN {prefix}_pinf THEN CAST('inf' AS DOUBLE) WHEN {prefix}_ninf THEN -CAST('inf' AS DOUBLE) "
        f"ELSE {finite} END)"
    )


def _to_double(dec: str) -> str:
    return f"CAST(CAST({dec} AS VARCHAR) AS DOUBLE)"


def parts_value(prefix: str) -> str:
    dec = _to_double(f"coalesce({prefix}_dec, 0)")
    return _special(prefix, f"(CASE WHEN {prefix}_rest IS NULL THEN {dec} ELSE {dec} + {prefix}_rest END)")


def parts_cents(prefix: str) -> str:
    dec = f"coalesce({prefix}_dec, 0)"
    return _special(
        prefix,
        f"(CASE WHEN {prefix}_rest IS NULL THEN {_to_double(f'round_even({dec}, 2)')} "
        f"ELSE {round_cents(_to_double(dec) + ' + ' + prefix + '_rest')} END)",
    )
