"""Skew-safe many-to-one joins.

Item lines join their order on ``order_id``. A single standing order can hold a large share of
all item lines, and a plain shuffle join would send all of them to one reducer. The join here
splits the work by key heat:

* hot keys (at least ``min_rows`` lines, at most ``max_keys`` of them, the heaviest first) are
  found by a partial-aggregated count over a cheap projection of the key;
* lines with a hot key join a broadcast of the matching right-side rows, which is bounded by
  ``max_keys`` rows because the right side is unique per key, so those lines never shuffle;
* all other lines take an ordinary shuffle join, where adaptive execution may still split
  oversized partitions at runtime.

Both broadcasts are bounded by construction (a ``limit`` of ``max_keys`` rows), never by an
estimate of a table that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_ROWS = 1_000_000
DEFAULT_MAX_KEYS = 1_000


def hot_keys(keys: DataFrame, key: list[str], min_rows: int = DEFAULT_MIN_ROWS, max_keys: int = DEFAULT_MAX_KEYS) -> DataFrame:
    """Keys holding at least ``min_rows`` rows, the ``max_keys`` heaviest at most."""
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    counts = keys.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    heaviest = counts.where(F.col("_rows") >= min_rows).orderBy(F.col("_rows").desc(), *key)
    return heaviest.limit(max_keys).select(*key)


def left_join_on_key(left: DataFrame, right: DataFrame, key: list[str], hot: DataFrame | None = None) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` where ``right`` has at most one row per key.

    ``hot`` is an optional frame of hot keys from :func:`hot_keys`; without it the join is a
    plain shuffle join left to the optimizer and adaptive execution.
    """
    if hot is None:
        return left.join(right, key, "left")
    marker = F.broadcast(hot.select(*key, F.lit(True).alias("_hot_key")))
    marked = left.join(marker, key, "left")
    hot_right = F.broadcast(right.join(F.broadcast(hot.select(*key)), key, "left_semi"))
    hot_part = marked.where(F.col("_hot_key")).drop("_hot_key").join(hot_right, key, "left")
    cold_part = marked.where(F.col("_hot_key").isNull()).drop("_hot_key").join(right, key, "left")
    return hot_part.unionByName(cold_part)
