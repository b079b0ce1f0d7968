"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.running_totals import buckets_for, uniform, with_running_total


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17, source: str = "source") -> DataFrame:
    """Deals documents into shards by proportional stratified interleaving.

    Each source's rows are shuffled by a seeded hash and ranked. A row's place in the whole is
    its rank as a fraction of its source, so every stretch of that order holds each source in
    proportion. Cutting the order into equal stretches gives shards whose row counts differ by
    one at most and whose mixture is that of the table.

    Returns doc_id, the source, size (bytes of text and one for its end), text_crc32, shard and
    slot (the place in the shard, without gaps from 0). A null text counts as empty, a null source
    as a source of its own. Repeated rows each get their own slot. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.col(source).alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("_shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    buckets = buckets_for(docs.count())
    decides = ["doc_id", "text_crc32", "size"]
    # A signed hash rises with its share once its sign bit is flipped.
    rows = rows.withColumn("_share", uniform(F.col("_shuffled").bitwiseXOR(F.lit(-(1 << 63)))))
    ranked = with_running_total(rows, F.lit(1), F.col("_share"), buckets, ["_share", *decides], ["source"])
    placed = ranked.withColumn("_place", (F.col("before") + 0.5) / F.col("total")).drop("before", "total")
    placed = with_running_total(placed, F.lit(1), F.col("_place"), buckets, ["_place", "source", *decides], [])
    return placed.select(
        *["doc_id", "source", "size", "text_crc32"],
        F.expr(f"int(before * {shards} div total)").alias("shard"),
        F.expr(f"before - ((before * {shards} div total) * total + {shards - 1}) div {shards}").alias("slot"),
    )
