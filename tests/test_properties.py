"""Property checks of the column rules against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.functions.parse import parse_number
from daybook.functions.text import NULL_TOKENS, WHITESPACE, clean_text

PIECES = st.sampled_from(["1", "2", "0", ".", "e", "E", "+", "-", "x", "d", "inf", "Infinity", "NaN", "NA", "a", ",", "$"])
PADDING = st.sampled_from(["", " ", "\t", " ", "　", " ", "\x1f", "\x85"])
TEXT = st.one_of(
    st.none(),
    st.sampled_from(NULL_TOKENS),
    st.builds(lambda a, body, b: a + "".join(body) + b, PADDING, st.lists(PIECES, max_size=5), PADDING),
)


def python_text_rule(value):
    if value is None or value in NULL_TOKENS:
        return None
    return value.strip() or None


NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
INFINITY = re.compile(r"[+-]?inf(inity)?", re.IGNORECASE)


def python_number_rule(text):
    if text is None:
        return None
    if NUMBER.fullmatch(text):
        return float(text)
    if INFINITY.fullmatch(text):
        return -math.inf if text.startswith("-") else math.inf
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=60))
def test_text_and_number_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    cleaned = df.select("i", clean_text(F.col("v")).alias("c")).select("i", "c", parse_number(F.col("c")).alias("n"))
    got = {r["i"]: (r["c"], r["n"]) for r in cleaned.collect()}
    for i, v in enumerate(values):
        text = python_text_rule(v)
        assert got[i][0] == text, (v, got[i])
        assert got[i][1] == python_number_rule(text), (v, got[i])


def test_whitespace_set_is_pythons():
    assert WHITESPACE == "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())
