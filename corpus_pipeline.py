"""From raw documents to packed training sequences, in stages that are written one by one.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. All but the
last return documents in the columns of the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import saved
from daybook.llm.decontamination import benchmark_passages, without_passages
from daybook.llm.line_dedup import without_boilerplate
from daybook.llm.ngram_join import similar_documents
from daybook.llm.packing import packed
from daybook.llm.queries import vocabulary_path
from daybook.llm.toxicity import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity classifier rejects by their language's threshold."""
    network = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity(docs, network).where("not toxic").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that a source repeats over its pages; n_chars follows the text."""
    cleaned = without_boilerplate(docs)
    length = F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of similar ones."""
    repeated = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    found = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_passages(docs, saved(found, "passages"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens that follow the mixture of sources."""
    return packed(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram join", drop_similar),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each stage's result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
