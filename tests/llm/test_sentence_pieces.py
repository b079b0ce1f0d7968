"""Sentence pieces against the library that defines them."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from daybook.llm.sentence_pieces import PieceTable, decoded_pieces, encoded_pieces, read_model


@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_same_ids_as_the_library(model, library):
    table, rng = PieceTable(model), random.Random(5)
    pieces = [text.replace("▁", " ") for text in table.ids]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(5000)]
    for letters in ("aeinorst th  ", "a b.=-_*\\/(){};:'\"01\n\t <>", "日本語のテ文字русскийéèà ▁"):
        texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(2000)]
    texts += [" " * k + "a" * k for k in range(40)]
    ids, places = table.encode_all(pa.array(texts))
    wanted = library.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(places, places[1:])] == wanted
    assert [table.decode(np.array(w, dtype="<u4")) for w in wanted] == library.decode(wanted)


def test_documents_round_trip(table, model, library, odd_texts):
    texts = [*odd_texts, "<s> a </s> <0x41>", "  two  spaces ", "nul \u0000 byte"]
    docs = table(texts)
    found = {r.doc_id: r for r in decoded_pieces(encoded_pieces(docs, model), model).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = np.frombuffer(found[k].ids, dtype="<u4").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert found[k].text == library.decode(ids) == (text or "")
    assert encoded_pieces(docs.where("false"), model).count() == 0
