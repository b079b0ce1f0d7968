"""Running totals over whole tables without putting a table, or one large group, into one task.

Rows are dealt into buckets that follow the wanted order. Totals of whole buckets are summed
first, over one row per bucket; a window then works inside each bucket only. Rows of a large
group spread over as many buckets as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one bucket holds on average.
BUCKET_ROWS = 20_000


def buckets_for(rows: int) -> int:
    """How many buckets a table of so many rows needs."""
    return max(1, -(-rows // BUCKET_ROWS))


def with_running_total(
    df: DataFrame, value: Column, share: Column, buckets: int, order: list[str], groups: list[str]
) -> DataFrame:
    """Adds ``before``, the sum of ``value`` over the group's earlier rows, and ``total``, over all.

    ``share`` (0 to 1) must rise with ``order`` and spread the rows about evenly. ``order`` must
    decide between any two rows that differ, so that a repeated task gives the same result.
    Null group keys form a group of their own.
    """
    keys = [*groups, "_bucket"]
    dealt = df.withColumn("_value", value.cast("long")).withColumn(
        "_bucket", F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("int")
    )
    whole = Window.partitionBy(*groups)
    sums = (
        dealt.groupBy(*keys)
        .agg(F.sum("_value").alias("_sum"))
        .withColumn("_earlier", F.sum("_sum").over(whole.orderBy("_bucket")) - F.col("_sum"))
        .withColumn("total", F.sum("_sum").over(whole))
        .select(*[F.col(k).alias(f"_of{k}") for k in keys], "_earlier", "total")
    )
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of{k}"))
    inside = F.sum("_value").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        dealt.withColumn("_inside", inside - F.col("_value"))
        .join(sums, same)
        .withColumn("before", F.col("_earlier") + F.col("_inside"))
        .drop("_value", "_bucket", "_inside", "_earlier", *[f"_of{k}" for k in keys])
    )


def uniform(hashed: Column) -> Column:
    """A 64-bit hash as a share of its range, from 0 up to 1."""
    return F.shiftrightunsigned(hashed, 11).cast("double") / float(1 << 53)
