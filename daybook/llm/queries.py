"""The operators of this package applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import benchmark_passages
from daybook.llm.language_id import fit_languages, identify_languages
from daybook.llm.likelihood import pseudo_likelihood, train
from daybook.llm.line_dedup import without_boilerplate
from daybook.llm.ngram_join import similar_documents
from daybook.llm.packing import ids_crc32, packed
from daybook.llm.sentence_pieces import decoded_pieces, encoded_pieces, read_model
from daybook.llm.sharding import interleaved_shards
from daybook.llm.top_k import nearest_vectors, whole_vectors
from daybook.llm.toxicity import fit_toxicity, toxicity
from daybook.llm.url_filter import url_verdicts

#: Hosts, with the beginning of a path, whose pages are always taken or never.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The ranks file of the byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _in_fold(folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _in_fold(4, 2))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), fit_languages(docs.where("not held_out")))
    return found.select(
        *["doc_id", "held_out", F.col("language_id.language").alias("lang_pred")],
        *[F.col("language_id.confidence").alias("score"), "language_id.rejected"],
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of a third of them are never learned from."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _in_fold(3, 1))
    network = fit_toxicity(docs.where("not held_out"), _table(spark, sf_dir, "labels"))
    return toxicity(docs.select("doc_id", "held_out", "text", "lang"), network).select(
        *["doc_id", "held_out", F.col("toxicity_score").alias("score")],
        *[(F.col("toxicity_score") >= 0.7).cast("int").alias("predicted"), "toxic"],
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_documents(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the number of edits."""
    return benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of equal row counts in which every source has its share."""
    shards = interleaved_shards(_table(spark, sf_dir, "documents"))
    return shards.select(
        *["doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"],
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens that follow the mixture of sources, one row per piece."""
    pieces = ids_crc32(packed(_table(spark, sf_dir, "documents"), vocabulary_path()))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = whole_vectors(_table(spark, sf_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    return url_verdicts(_table(spark, sf_dir, "pages"), URL_RULES)


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats over its pages."""
    return without_boilerplate(_table(spark, sf_dir, "documents")).select("doc_id", "source", "text", "lines_dropped")


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document's wording is under a network trained on all documents."""
    docs = _table(spark, sf_dir, "documents")
    return pseudo_likelihood(docs.select("doc_id", "text"), train(docs)).select("doc_id", "likelihood.*")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded as sentence pieces and decoded again, as digests of both."""
    model = read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = decoded_pieces(encoded_pieces(_table(spark, sf_dir, "documents"), model), model)
    return pieces.select(
        *["doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens")],
        *[F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")],
    )
