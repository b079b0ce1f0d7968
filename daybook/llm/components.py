"""Connected components of a table of links, by joins that stay in proportion to the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Links every neighbour of a node to the least of them: the larger ones, or all up to the node."""
    if large:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = near.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked id with the smallest id that links lead to, as (id, component).

    ``links`` has the columns a and b. Alternating large and small stars flatten each component
    into a star around its smallest id in a few passes, however long its chains are. Links of an
    id with itself and links with null do nothing. Without links the result is empty.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = saved(edges, "links")
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if tuple(sums) == before or not sums[0]:
            break
        before = tuple(sums)
        edges = _stars(_stars(edges, large=True), large=False)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
