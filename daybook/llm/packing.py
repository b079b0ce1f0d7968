"""Token sequences of one length whose windows follow a mixture of sources."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.running_totals import buckets_for, uniform, with_running_total
from daybook.llm.tokens import encoding, token_ids
from daybook.llm.word_hashes import text_slices
from daybook.session import work_dir

#: The id that ends every document.
END_ID = 1
#: Bytes of text that are encoded together; their arrays take many times as much memory.
_SLICE_BYTES = 1 << 21
ENCODED_SCHEMA = "row_id long, doc_id long, source string, tokens long, ids binary"


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a vocabulary's ranks file (a few MB), local to the driver or in a store."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).head().content)
    with open(path, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks: bytes, source: str = "source") -> DataFrame:
    """Every document's ids with the end id, as little-endian numbers of two or four bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    wide = len(encoding(ranks)[1]) > 1 << 16

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                part = batch.slice(at, upto - at)
                ids, places = token_ids(part["text"], shared.value)
                places = places + np.arange(len(places))
                kept = np.full(places[-1], END_ID, dtype="<u4" if wide else "<u2")
                own = np.ones(len(kept), dtype=bool)
                own[places[1:] - 1] = False
                kept[own] = ids
                bounds = pa.py_buffer((places * kept.itemsize).astype(np.int32))
                column = pa.Array.from_buffers(pa.binary(), len(part), [None, bounds, pa.py_buffer(kept)])
                columns = [part["row_id"], part["doc_id"], part["source"], pa.array(np.diff(places)), column]
                yield pa.RecordBatch.from_arrays(columns, ["row_id", "doc_id", "source", "tokens", "ids"])

    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(encode, ENCODED_SCHEMA)


def deficit_round_robin(
    lengths: DataFrame, window: int, quantum: int, mixture: dict[str, float] | None, seed: int
) -> DataFrame:
    """Cuts documents into pieces and gives each its sequence and offset.

    Each source is a queue of documents in a seeded order, served one quantum of tokens at a
    time. A source earns credit in proportion to its share and is served as soon as its credit
    reaches the next quantum, so what a window could not give it is carried into the next. The
    moment of a source's k-th service is therefore known from k and its share alone: quanta
    sorted by that moment are the round robin's order, whatever partition holds them.
    """
    rows = lengths.count()
    queued = lengths.withColumn("_share", uniform(F.xxhash64(F.lit(seed), "doc_id", "row_id")))
    queued = with_running_total(
        queued, F.col("tokens"), F.col("_share"), buckets_for(rows), ["_share", "row_id"], ["source"]
    )
    if mixture:
        named = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        weight = F.coalesce(F.try_element_at(named, F.col("source")), F.lit(min(mixture.values()) / 1000))
    else:
        weight = F.col("total").cast("double")
    pieces = (
        queued.withColumn("_weight", weight)
        .withColumn("_turn", F.explode(F.expr(f"sequence(before div {quantum}, (before + tokens - 1) div {quantum})")))
        .withColumn("_from", F.greatest(F.col("before"), F.col("_turn") * quantum))
        .withColumn("_upto", F.least(F.col("before") + F.col("tokens"), (F.col("_turn") + 1) * quantum))
        .select(
            *["row_id", "source", (F.col("_from") - F.col("before")).alias("start")],
            (F.col("_upto") - F.col("_from")).alias("length"),
            ((F.col("_turn") + 0.5) * quantum / F.col("_weight")).alias("_moment"),
            (F.col("total") / F.col("_weight")).alias("_last"),
            F.col("_from").alias("_queue_place"),
        )
    )
    sums = lengths.agg(F.sum("tokens").alias("tokens")).head()
    buckets = buckets_for((sums.tokens or 0) // quantum + rows)
    last = pieces.agg(F.max(F.greatest("_last", "_moment")).alias("last")).head().last or 1.0
    order = ["_moment", "source", "_queue_place"]
    placed = with_running_total(pieces, F.col("length"), F.col("_moment") / F.lit(last), buckets, order, [])
    # A piece over the edge of a sequence goes on in the next one.
    return (
        placed.withColumn(
            "sequence_id", F.explode(F.expr(f"sequence(before div {window}, (before + length - 1) div {window})"))
        )
        .withColumn("_from", F.greatest(F.col("before"), F.col("sequence_id") * window))
        .withColumn("_upto", F.least(F.col("before") + F.col("length"), (F.col("sequence_id") + 1) * window))
        .select(
            "row_id",
            (F.col("start") + F.col("_from") - F.col("before")).alias("start"),
            (F.col("_upto") - F.col("_from")).alias("length"),
            "sequence_id",
            (F.col("_from") - F.col("sequence_id") * window).alias("offset"),
        )
    )


def packed(
    docs: DataFrame,
    ranks_path: str,
    window: int = 2048,
    quantum: int = 256,
    mixture: dict[str, float] | None = None,
    seed: int = 29,
    source: str = "source",
) -> DataFrame:
    """Packs all documents into sequences of ``window`` tokens that follow the mixture of sources.

    ``mixture`` gives target shares by source; without it, each source's share is that of its
    tokens, so that all queues end together. A source that runs out leaves its place to the
    others, and one that is not named comes last. Only the last sequence can be short.

    Returns one row per piece: doc_id, source, start (the document's ids before it), length, ids
    (little-endian unsigned numbers of two bytes, or four if the vocabulary needs them),
    doc_tokens (all ids of the document with the end id), sequence_id and offset. A null or empty text is its end id alone; a null source
    is a source of its own; repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    ranks = read_ranks(spark, ranks_path)
    width = 4 if len(encoding(ranks)[1]) > 1 << 16 else 2
    path = work_dir(spark, "encoded")
    encoded(docs, ranks, source).write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(ENCODED_SCHEMA).parquet(path)
    pieces = deficit_round_robin(table.drop("ids"), window, quantum, mixture, seed)
    cuts = pieces.groupBy("row_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("cut"))
    sliced = F.transform(
        "cut",
        lambda c: F.struct(
            *[c.start.alias("start"), c.length.alias("length")],
            F.substring("ids", c.start.cast("int") * width + 1, c.length.cast("int") * width).alias("ids"),
            *[c.sequence_id.alias("sequence_id"), c.offset.alias("offset")],
        ),
    )
    whole = table.join(cuts, "row_id").select("doc_id", "source", "tokens", F.explode(sliced).alias("cut"))
    return whole.select(
        *["doc_id", "source", "cut.start", "cut.length", "cut.ids", F.col("tokens").alias("doc_tokens")],
        *["cut.sequence_id", "cut.offset"],
    )


def ids_crc32(pieces: DataFrame) -> DataFrame:
    """Replaces ``ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    kept = [c for c in pieces.columns if c != "ids"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["ids"].to_pylist(), batch["length"].to_pylist(), strict=True)
            found = [zlib.crc32(np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4")) for ids, length in pairs]
            columns = [*[batch[c] for c in kept], pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids")
    return pieces.mapInArrow(digest, f"{schema}, ids_crc32 long")
