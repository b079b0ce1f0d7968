"""The whole corpus pipeline on small tables with copies, a benchmark leak and odd texts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.conftest import sentence


@pytest.fixture
def run(spark):
    def build(docs, items=(), toxic=()):
        folder = tempfile.mkdtemp(prefix="pipeline-")
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame(list(toxic), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        return corpus_pipeline.run(spark, folder)

    return build


def test_copies_leaks_and_boilerplate_go_and_the_rest_is_packed_whole(run, table, odd_texts):
    clean = [sentence(k, 80) for k in range(30)]
    copies = [clean[0], clean[0], clean[1] + " end"]
    item = sentence(900, 30)
    texts = [*[f"{text}\nShared line" for text in clean], *copies, f"{sentence(901, 40)} {item}", *odd_texts]
    # Extra columns may have names that the stages use themselves.
    docs = table(texts).withColumns({"component_id": F.lit(7), "lines": F.lit("x"), "edits": F.lit(None).cast("int")})
    pieces = run(docs, [item], [(k, 0) for k in range(30)]).orderBy("doc_id", "start").collect()

    first_odd = len(clean) + len(copies) + 1
    repeated = first_odd + odd_texts.index("same text here") + 1
    assert {p.doc_id for p in pieces} == {*range(30), *range(first_odd, len(texts))} - {repeated}
    ends = {}
    for piece in pieces:
        assert piece.start == ends.get(piece.doc_id, 0)
        ends[piece.doc_id] = piece.start + piece.length
    assert all(ends[p.doc_id] == p.doc_tokens for p in pieces)


def test_an_empty_table_gives_no_sequences(run, table):
    assert run(table(["x"]).where("doc_id < 0")).count() == 0
