"""Builds small document tables for the tests of this folder."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def table(spark):
    def build(texts, source="site", lang="en"):
        rows = [(k, text, lang, source, len(text or "")) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, repeated rows, symbols, another script and a long text."""
    return [None, "", " \n\t ", "word", "same text here", "same text here", "😀 !!! 123", "日本語 の 文", sentence(1, 20_000)]
