"""Text cleaning rules shared by every table.

A raw field goes through three steps: an exact, case-sensitive null token check on the raw
text, Unicode whitespace trimming, and empty-to-null. The token check happens before trimming,
so ``NA`` is missing while `` NA `` survives as ``NA``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw field values read as missing, compared exactly and before trimming. These are the
# default missing-value markers of common CSV readers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every Unicode whitespace code point (Python's definition), derived from the rule rather
# than listed: tab to carriage return, the file/group/record/unit separators, space, next
# line, no-break space, the typographic spaces and the ideographic space.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Most values have no padding, so the first and last characters are checked with a hash
    lookup first and the (slower) trim with a character set runs only on padded values.
    """
    edge = F.substring(col, 1, 1).isin(*WHITESPACE) | F.substring(col, -1, 1).isin(*WHITESPACE)
    return F.when(edge, F.btrim(col, F.lit(WHITESPACE))).otherwise(col)


def is_null_token(col: Column) -> Column:
    """True when the raw value is one of the null tokens other than the empty string."""
    return col.isin(*[t for t in NULL_TOKENS if t])


def clean_text(col: Column) -> Column:
    """The text rule: null tokens become null, then trim whitespace, then empty becomes null."""
    trimmed = unicode_trim(col)
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(
        F.nullif(trimmed, F.lit(""))
    )


def space_trim(col: Column) -> Column:
    """SQL ``TRIM``: remove ASCII spaces (U+0020) only, keeping empty text and tokens."""
    return F.btrim(col, F.lit(" "))


def is_blank(col: Column) -> Column:
    """True when the raw value is empty or only whitespace."""
    return col.isNotNull() & (unicode_trim(col) == F.lit(""))


def is_padded(col: Column) -> Column:
    """True when the raw value has leading or trailing whitespace but is not blank."""
    trimmed = unicode_trim(col)
    return col.isNotNull() & (trimmed != F.lit("")) & (trimmed != col)
