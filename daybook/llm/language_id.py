"""Language of a text by character language models with interpolated Kneser-Ney smoothing.

Each language has a model of order four: per order one sorted array of hashed character
sequences with their probabilities, and one of contexts with the weight that goes to the next
lower order. A text gets the language whose length-normalised cross-entropy is lowest. Texts that
even that model finds unlikelier than its own language's texts are marked as rejected.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.word_hashes import text_bytes, text_slices

#: About how many documents each language's model learns from.
TRAINING_DOCUMENTS = 1_500
ORDER = 4
UNDETERMINED = "und"
#: The share of the sample that is held back to calibrate confidence and rejection.
HELD_BACK = 0.2
#: Deviations from a language's usual cross-entropy from which a text is rejected.
REJECTED_FROM = 6.0
_SLICE_BYTES = 1 << 21


@functools.cache
def _letters() -> np.ndarray:
    """Each character's 16-bit symbol in lower case; 0 for what is no letter."""
    table = np.zeros(0x110000, dtype=np.uint16)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = max(1, ord(lower if len(lower) == 1 else letter) & 0xFFFF)
    return table


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every letter and every end of a word, it and the three symbols before it, as one number.

    Contexts do not reach over the beginning of a word. Also returns the documents' places.
    """
    data, places = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    places = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[places]
    symbols = np.zeros(len(codes) + len(places), dtype=np.uint64)
    shifted = places + np.arange(len(places))  # room for an end after each document
    own = np.ones(len(symbols), dtype=bool)
    own[shifted[1:] - 1] = False
    own[-1] = False
    symbols[own] = _letters()[codes]
    keys, nearer = symbols.copy(), None
    for back in range(1, ORDER):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        if nearer is not None:
            before[nearer == 0] = 0
        keys |= before << np.uint64(16 * back)
        nearer = before
    counted = (keys & np.uint64(0xFFFFFFFF)) != 0
    return keys[counted], np.concatenate([[0], np.cumsum(counted)])[shifted]


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclasses.dataclass
class CharacterModel:
    """Interpolated probabilities by order, and each context's weight for the order below."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), self.floor)
        for order in range(1, ORDER + 1):
            own = keys & np.uint64((1 << 16 * order) - 1)
            context, known = _find(self.contexts[order - 1][0], own >> np.uint64(16))
            found = np.where(known, found * self.contexts[order - 1][1][context], found)
            at, seen = _find(self.grams[order - 1][0], own)
            found = np.where(seen, self.grams[order - 1][1][at], found)
        return np.log(found)


def character_model(keys: np.ndarray, alphabet: int = 2000) -> CharacterModel:
    """Kneser-Ney estimates: lower orders count in how many contexts a sequence occurs."""
    floor = 1 / alphabet
    grams, counts = np.unique(keys, return_counts=True)
    orders = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):
        orders.append(np.unique(orders[-1][0] & np.uint64((1 << 16 * order) - 1), return_counts=True))
    kept, contexts = [], []
    for grams, counts in reversed(orders):
        discount = min(0.95, max(0.1, (counts == 1).sum() / max(1, (counts == 1).sum() + 2 * (counts == 2).sum())))
        context, owner, followers = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
        totals = np.bincount(owner, counts)
        rest = discount * followers / totals
        if kept:
            mask = np.uint64((1 << 16 * len(kept)) - 1)
            below = kept[-1][1][np.searchsorted(kept[-1][0], grams & mask)]
        else:
            below = floor
        kept.append((grams, (counts - discount) / totals[owner] + rest[owner] * below))
        contexts.append((context, rest))
    return CharacterModel(kept, contexts, floor)


@dataclasses.dataclass
class LanguageModels:
    """All languages' models with what is needed for confidence and rejection."""

    names: list[str]
    models: list[CharacterModel]
    usual: np.ndarray  # mean cross-entropy of the language's own texts, and its deviation for one letter
    spread: np.ndarray
    sharpness: float = 1.0

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each document under each model, and the number of letters."""
        entropy, counts = [np.zeros((0, len(self.names)))], [np.zeros(0, np.int64)]
        for at, upto in text_slices(texts, _SLICE_BYTES):
            keys, places = sequences(texts.slice(at, upto - at))
            rows, distinct = pd.factorize(keys)
            own = np.diff(places)
            total = np.zeros((len(own), len(self.names)))
            filled = np.flatnonzero(own)
            for k, model in enumerate(self.models):
                if len(filled):
                    total[filled, k] = np.add.reduceat(model.log_probabilities(distinct)[rows], places[filled])
            entropy.append(-total / np.maximum(own, 1)[:, None])
            counts.append(own)
        return np.concatenate(entropy), np.concatenate(counts)

    def shares(self, entropy: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How sure each language is, from the distance between the cross-entropies."""
        power = -entropy * self.sharpness * np.sqrt(np.maximum(counts, 1))[:, None]
        power = np.exp(power - power.max(axis=1, keepdims=True))
        return power / power.sum(axis=1, keepdims=True)

    def languages(self, texts: pa.Array) -> pd.DataFrame:
        """Language, confidence and rejection of every text; UNDETERMINED without any letter."""
        entropy, counts = self.entropies(texts)
        some = (counts > 0) & bool(self.names)
        if not self.names:
            return pd.DataFrame({"language": [UNDETERMINED] * len(texts), "confidence": 0.0, "rejected": True})
        best = entropy.argmin(axis=1)
        at = np.arange(len(best))
        limit = self.usual[best] + REJECTED_FROM * self.spread[best] / np.sqrt(np.maximum(counts, 1))
        return pd.DataFrame(
            {
                "language": np.where(some, np.array(self.names, dtype=object)[best], UNDETERMINED),
                "confidence": np.where(some, self.shares(entropy, counts)[at, best], 0.0),
                "rejected": ~some | (entropy[at, best] > limit),
            }
        )


def train(texts: pa.Array, languages: list[str], seed: int = 11) -> LanguageModels:
    """One model for each language, calibrated on documents held back from all of them."""
    rng = np.random.default_rng(seed)
    labels, names = np.array(languages, dtype=object), sorted(set(languages))
    held = rng.random(len(labels)) < HELD_BACK
    models = []
    for name in list(names):
        own = [i for i in np.flatnonzero((labels == name) & ~held)] or np.flatnonzero(labels == name).tolist()
        parts = texts.take(pa.array(own, pa.int64()))
        keys = [sequences(parts.slice(at, upto - at))[0] for at, upto in text_slices(parts, _SLICE_BYTES)]
        keys = np.concatenate(keys)
        if len(keys):
            models.append(character_model(keys))
        else:
            names.remove(name)
    found = LanguageModels(names, models, np.full(len(names), 3.0), np.full(len(names), 3.0))
    entropy, counts = found.entropies(texts.take(pa.array(np.flatnonzero(held))))
    truth = np.array([names.index(x) if x in names else -1 for x in labels[held]])
    for k in range(len(names)):
        own = entropy[(truth == k) & (counts > 0), k]
        if len(own) >= 5:
            letters = np.sqrt(counts[(truth == k) & (counts > 0)])
            found.usual[k] = np.median(own)
            found.spread[k] = max(0.5, np.sqrt(np.mean(((own - found.usual[k]) * letters) ** 2)))
    some = (truth >= 0) & (counts > 0)
    if some.any():
        tried = []
        for found.sharpness in (0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0):
            sure = found.shares(entropy[some], counts[some])[np.arange(some.sum()), truth[some]]
            tried.append((-np.log(np.maximum(sure, 1e-6)).mean(), found.sharpness))
        found.sharpness = min(tried)[1]
    return found


def fit_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, seed: int = 11) -> LanguageModels:
    """Trains on about ``documents`` documents of each value of ``lang``, chosen by a seeded hash."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, int(min(1.0, documents / n) * 1_000_000)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < share)
    table = chosen.orderBy("doc_id").select("text", "lang").toArrow()
    texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
    return train(texts, table["lang"].to_pylist(), seed)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Adds the struct ``language_id``: language, confidence (0 to 1) and rejected.

    Only the text is looked at. A null text, or one without any letter, has the language ``und``,
    confidence 0 and is rejected. A column named language_id is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("language string, confidence double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.value.languages(pa.array(batch, pa.string()))

    return docs.withColumn("language_id", identify(F.col("text").cast("string")))
