"""Approximate aggregates for dashboards over long histories.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``); both merge partial sketches from every map
task, so their memory is fixed per group whatever the data size. Heavy hitters are found with
a partial-aggregated count and a threshold on the total, which is exact and still one
shuffle of small (key, partial count) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: about 1%, so estimates fall
# well inside a few percent of the exact count.
DISTINCT_RSD = 0.01

# Accuracy parameter of the quantile summaries: rank error about 1 / 10,000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: Column, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(col, probabilities, accuracy)


def heavy_hitters(df: DataFrame, key: str, support: float) -> DataFrame:
    """Keys holding at least ``support`` of the non-null-key rows, with their row counts."""
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    # ``total`` is a single-row aggregate attached to each key's count.
    return counts.crossJoin(total).where(F.col("n") >= F.lit(support) * F.col("total")).select(key, "n")
