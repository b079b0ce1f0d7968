"""Masked pseudo-likelihood of texts under a window network trained on the whole corpus.

For every word, the network sees the two words before and the two after it, never the word
itself, and gives a probability to each of 4,096 hashed word classes. This times the word's share
of its class in the whole corpus is the word's probability. The logs of the probabilities of the
words that do stand there add up to the text's score.

The network is trained in numpy. A short start on a bounded sample gives all tasks the same
ground to stand on; then each partition trains a copy on all of its own texts, and the copies'
weights are averaged, each counting by its words. The words are counted by Spark: the few frequent
ones go to every task, and the others are looked up by a join.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import saved
from daybook.llm.word_hashes import text_slices, word_hashes

#: A word's class is a pair of two parts; the second is predicted knowing the first.
PART = 64
CLASSES = PART * PART
NEAR = (-2, -1, 1, 2)
HIDDEN = 16
WORDS_AT_ONCE = 4_096
START_DOCUMENTS = 400
RATE = 0.05
#: Words that make up a greater share of the corpus than this go to every task: 100,000 at most.
FREQUENT = 1e-5
#: A word that the corpus lacks counts as so many occurrences in its class.
UNSEEN = 0.5
#: Weight arrays that the driver adds up; more are added up by tasks first.
MOST_COPIES = 16
_SLICE_BYTES = 1 << 22


def classes(hashes: np.ndarray) -> np.ndarray:
    """Every word's class, from the word's hash."""
    return (hashes >> np.uint64(52)).astype(np.int32)


def windows(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The classes around every word; CLASSES stands for a place outside the document."""
    owner = np.repeat(np.arange(len(places) - 1), np.diff(places))
    around = np.full((len(NEAR), len(words)), CLASSES, dtype=np.int32)
    for row, step in zip(around, NEAR, strict=True):
        here, there = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        if len(words) > abs(step):
            row[here] = np.where(owner[here] == owner[there], words[there], CLASSES)
    return around


@dataclasses.dataclass
class WindowNetwork:
    """Embeddings by place in the window, and the layers that predict a class's two parts."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 13) -> WindowNetwork:
        rng = np.random.default_rng(seed)
        shapes = {
            "near": (len(NEAR), CLASSES + 1, HIDDEN),
            **{"first": (HIDDEN, PART), "second": (HIDDEN, PART)},
            **{"first_bias": (1, PART), "second_bias": (PART, PART)},
        }
        return cls({k: rng.normal(0, 0.0 if "bias" in k else 0.1, x).astype(np.float32) for k, x in shapes.items()})

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.weights.values()])

    def filled(self, values: np.ndarray) -> WindowNetwork:
        """A network of this shape with other weights."""
        ends = np.cumsum([x.size for x in self.weights.values()])[:-1]
        parts = zip(self.weights.items(), np.split(values.astype(np.float32), ends), strict=True)
        return WindowNetwork({k: part.reshape(x.shape).copy() for (k, x), part in parts})

    def _forward(self, words: np.ndarray, around: np.ndarray):
        w = self.weights
        hidden = np.tanh(sum(table.take(own, axis=0) for table, own in zip(w["near"], around, strict=True)))
        first, second = words // PART, words % PART
        chances, logs, at = [], np.zeros(len(words), np.float32), np.arange(len(words))
        for scores, truth in (
            (hidden @ w["first"] + w["first_bias"], first),
            (hidden @ w["second"] + w["second_bias"].take(first, axis=0), second),
        ):
            scores -= scores.max(axis=1, keepdims=True)
            right = scores[at, truth]
            np.exp(scores, out=scores)
            total = scores.sum(axis=1, keepdims=True)
            logs += right - np.log(total[:, 0])
            chances.append((scores, total, truth))
        return hidden, chances, logs

    def log_probabilities(self, words: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The log of the probability that the network gives to each word's class."""
        parts = range(0, len(words), WORDS_AT_ONCE)
        found = [self._forward(words[k : k + WORDS_AT_ONCE], around[:, k : k + WORDS_AT_ONCE])[2] for k in parts]
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def learn(self, words: np.ndarray, around: np.ndarray, moved: dict[str, np.ndarray]) -> None:
        """One pass of gradient descent with steps that shrink where a weight has moved much."""
        at = np.arange(HIDDEN)
        for k in range(0, len(words), WORDS_AT_ONCE):
            own, near = words[k : k + WORDS_AT_ONCE], around[:, k : k + WORDS_AT_ONCE]
            hidden, chances, _ = self._forward(own, near)
            slopes, back = {}, np.zeros_like(hidden)
            for name, (scores, total, truth) in zip(("first", "second"), chances, strict=True):
                error = scores / total
                error[np.arange(len(own)), truth] -= 1
                slopes[name] = hidden.T @ error
                back += error @ self.weights[name].T
                if name == "first":
                    slopes["first_bias"] = error.sum(axis=0, keepdims=True)
                else:
                    known = np.zeros((PART, len(own)), np.float32)
                    known[own // PART, np.arange(len(own))] = 1
                    slopes["second_bias"] = known @ error
            back *= 1 - hidden**2
            for table, before, ids in zip(self.weights["near"], moved["near"], near, strict=True):
                rows, places = np.unique(ids, return_inverse=True)
                slope = np.bincount((places[:, None] * HIDDEN + at).ravel(), back.ravel(), len(rows) * HIDDEN)
                slope = slope.reshape(-1, HIDDEN).astype(np.float32)
                before[rows] += slope**2
                table[rows] -= RATE * slope / np.sqrt(before[rows] + 1)
            for name, slope in slopes.items():
                moved[name] += slope**2
                self.weights[name] -= RATE * slope / np.sqrt(moved[name] + 1)


def _learn_texts(network: WindowNetwork, texts: pa.Array, moved: dict[str, np.ndarray]) -> int:
    total = 0
    for at, upto in text_slices(texts, _SLICE_BYTES):
        hashes, places = word_hashes(texts.slice(at, upto - at))
        words = classes(hashes)
        network.learn(words, windows(words, places), moved)
        total += len(words)
    return total


@dataclasses.dataclass
class LanguageModel:
    """The network for word classes, and what the words' counts in the corpus add to it."""

    network: WindowNetwork
    counts: DataFrame  # word (its hash) and n, for every word of the corpus
    class_logs: np.ndarray  # log of each class's size, with UNSEEN occurrences more
    frequent: np.ndarray  # sorted hashes of the frequent words
    frequent_logs: np.ndarray  # logs of their counts


def word_counts(texts: DataFrame) -> DataFrame:
    """How often every word occurs in the column ``text``: word, its hash, and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                words, n = np.unique(word_hashes(batch["text"].slice(at, upto - at))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sums of all rows' words and weights."""
    words, weights = 0, 0.0
    for batch in batches:
        for count, row in zip(batch["words"].to_pylist(), batch["weights"], strict=True):
            words, weights = words + count, weights + row.values.to_numpy()
    if words:
        yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([weights], pa.list_(pa.float64()))], ["words", "weights"])


def _train_network(docs: DataFrame, texts: DataFrame, seed: int) -> WindowNetwork:
    share = min(1.0, START_DOCUMENTS / max(1, texts.count()))
    start = WindowNetwork.new(seed)
    chosen = docs.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = chosen.orderBy("doc_id").select(F.col("text").cast("string").alias("text")).toArrow()["text"]
    empty = {k: np.zeros_like(x) for k, x in start.weights.items()}
    if len(sample):
        _learn_texts(start, sample.combine_chunks(), empty)
    shared = docs.sparkSession.sparkContext.broadcast((start, empty))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, moved = shared.value
        own, moved, total = first.filled(first.flat()), {k: x.copy() for k, x in moved.items()}, 0
        for batch in batches:
            total += _learn_texts(own, batch["text"], moved)
        if total:
            weights = pa.array([own.flat().astype(np.float64) * total], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.int64()), weights], ["words", "weights"])

    schema = "words long, weights array<double>"
    copies = saved(texts.mapInArrow(learn, schema), "weights")
    while (left := copies.count()) > MOST_COPIES:
        copies = saved(copies.repartition(math.isqrt(left)).mapInArrow(_added, schema), "weights")
    total = list(_added(copies.toArrow().to_batches()))
    return start.filled(total[0]["weights"][0].values.to_numpy() / total[0]["words"][0].as_py()) if total else start


def train(docs: DataFrame, seed: int = 13) -> LanguageModel:
    """Trains the network on every text of the table and counts all words.

    Each partition trains a copy of its own, so weights, and with them scores, depend a little on
    how the table is partitioned.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = saved(word_counts(texts), "word-counts")
    sizes = np.zeros(CLASSES)
    for row in counts.groupBy(F.shiftrightunsigned("word", 52).alias("part")).agg(F.sum("n").alias("n")).collect():
        sizes[row.part] = row.n
    frequent = counts.where(F.col("n") > FREQUENT * float(sizes.sum())).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    logs = np.log(frequent["n"].to_numpy()[order])
    return LanguageModel(_train_network(docs, texts, seed), counts, np.log(sizes + UNSEEN), words[order], logs)


def pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds the struct ``likelihood``: words, log_likelihood (their summed logs) and per_word.

    Texts of usual wording have a per_word nearer to 0; rare, misspelt and unknown words lower it.
    A null or empty text has no words, a sum of 0 and a null per_word. Repeated rows all get their
    score. A column named likelihood is replaced.
    """
    parts = (model.network, model.class_logs, model.frequent, model.frequent_logs)
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, class_logs, frequent, frequent_logs = shared.value
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                hashes, places = word_hashes(batch["text"].slice(at, upto - at))
                words = classes(hashes)
                logs = network.log_probabilities(words, windows(words, places)) - class_logs[words]
                found = np.searchsorted(frequent, hashes)
                known = np.append(frequent, np.uint64(0))[found] == hashes
                known &= found < len(frequent)
                logs[known] += frequent_logs[found[known]]
                running = np.concatenate([[0.0], np.cumsum(logs)])
                rare = np.concatenate([[0], np.cumsum(~known)])[places].astype(np.int32)
                columns = [
                    *[batch["row_key"].slice(at, upto - at), pa.array(np.diff(places))],
                    pa.array(running[places[1:]] - running[places[:-1]]),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row_key", "words", "logs", "rare"])

    text = F.col("text").cast("string")
    # Rows with the same id and text have the same score, which is found once.
    key = F.xxhash64("doc_id", text)
    scored = docs.select(key.alias("row_key"), text.alias("text")).mapInArrow(score, "row_key long, words long, logs double, rare array<long>")
    scored = saved(scored.dropDuplicates(["row_key"]), "scored-texts")
    counted = scored.select("row_key", F.explode("rare").alias("word")).join(model.counts, "word", "left")
    share = F.log(F.coalesce(F.col("n").cast("double"), F.lit(UNSEEN)))
    rare = counted.groupBy("row_key").agg(F.sum(share).alias("rare_logs"))
    total = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    found = scored.drop("rare").join(rare, "row_key", "left").select(
        F.col("row_key").alias("_row_key"),
        F.struct(
            *["words", total.alias("log_likelihood")],
            F.when(F.col("words") > 0, total / F.col("words")).alias("per_word"),
        ).alias("likelihood"),
    )
    return docs.drop("likelihood").withColumn("_key", key).join(found, F.col("_key") == F.col("_row_key")).drop("_key", "_row_key")
