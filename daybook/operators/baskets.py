"""Pairs of products that share many orders.

Listing all pairs of a basket costs the square of its size, which one standing order with most of
the catalogue would make the whole cost. Two things keep that small, and neither changes a count:

* a pair cannot be frequent unless both products are, so rare products are dropped first;
* a pair found in ``least`` baskets is also found outside the ``least - 1`` largest ones. So these
  list no pairs. Each product notes in which of them it lies as bits, and the pairs found elsewhere
  add the number of bits that their products share.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest baskets that are noted as bits, at most; a multiple of 64.
LARGE_BASKETS = 1024


def frequent_pairs(baskets: DataFrame, number: int, min_share: float, large: int = LARGE_BASKETS) -> DataFrame:
    """Pairs of products in two baskets or more and in ``min_share`` of ``number`` baskets or more.

    ``baskets`` holds distinct (order_id, product_id). Returns product_a, product_b (in the order of
    their code points), orders, orders_a, orders_b and lift, how many times more often than chance
    the two come together.
    """
    least = max(2, ceil(Fraction(str(min_share)) * number))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    usual = baskets.join(sold.select("product_id"), "product_id", "left_semi")
    sizes = usual.groupBy("order_id").agg(F.count("*").alias("size")).where("size > 1")
    largest = sizes.orderBy(F.desc("size"), "order_id").limit(min(large, least - 1))
    # One small table: a number for each of the largest baskets.
    ids = [row.order_id for row in largest.collect()]
    numbered = baskets.sparkSession.createDataFrame(list(enumerate(ids)), "place int, order_id string")
    placed = usual.join(F.broadcast(numbered), "order_id", "left")
    words = range(-(-len(ids) // 64))
    bit = F.expr("shiftleft(1L, place % 64)")
    noted = placed.where("place is not null").groupBy("product_id").agg(
        F.array(*[F.coalesce(F.bit_or(F.when(F.expr(f"place div 64 = {w}"), bit)), F.lit(0).cast("long")) for w in words]).alias("bits")
    )
    products = sold.join(noted, "product_id", "left")

    small = placed.where("place is null").select("order_id", "product_id")
    other = small.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        small.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("listed"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            products.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"), F.col("bits").alias(f"bits_{side}")),
            f"product_{side}",
        )
    shared = F.lit(0).cast("long")
    for w in words:
        both = F.col("bits_a")[w].bitwiseAND(F.col("bits_b")[w])
        shared = shared + F.coalesce(F.bit_count(both), F.lit(0))
    counted = pairs.withColumn("orders", F.col("listed") + shared).where(F.col("orders") >= least)
    lift = F.col("orders").cast("double") * number / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
