"""Toxicity scores from a convolutional text classifier trained on labelled documents.

A word's embedding is the sum of hashed embeddings of the word and of its first four and five
bytes, so that inflected and decorated forms share what was learned. Filters over one, two and
three words read the text, each filter keeps its largest answer, and a logistic layer weighs
them. The network learns from every labelled document: a small table's in one process, those of a
larger one in tasks that start from the same network and whose results are averaged after each pass.
Scoring reads every whole text.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.components import saved
from daybook.llm.id_filter import id_filter, passing
from daybook.llm.word_hashes import hashed_spans, text_bytes, text_slices, word_spans

#: How many labelled documents, and bytes of text, one process learns from; more are dealt out to tasks.
TRAINING_DOCUMENTS, TRAINING_BYTES = 8_000, 1 << 26
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
#: Single-document steps of the training in one process; few documents are gone through more often.
STEPS, MOST_EPOCHS, RATE = 14_000, 30, 0.05
#: The share of the labelled documents that is held back to calibrate scores and thresholds.
HELD_BACK = 0.25
#: A language with fewer toxic documents held back uses the threshold of all languages.
LEAST_TOXIC = 15
#: Thresholds to choose from: the lowest that errs least, with a false alarm weighing double.
TRIED = np.arange(0.5, 0.91, 0.05)
_SLICE_BYTES = 1 << 22
#: Answers of all filters at all words take many times the text's memory, so they go by smaller runs of text.
_SMALL_SLICE = 1 << 20


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's row in a table of distinct words, that table's three buckets, the documents' places."""
    data, places = text_bytes(texts)
    begins, ends = word_spans(data, places)
    rows, distinct = pd.factorize(hashed_spans(data, begins, ends))
    first = np.zeros(len(distinct), dtype=np.int64)
    first[rows[::-1]] = np.arange(len(rows))[::-1]
    stem, buckets = np.zeros(len(distinct), dtype=np.uint64), [distinct]
    for k in range(5):
        at = begins[first] + k
        letter = data[np.minimum(at, len(data) - 1)] if len(data) else np.zeros(0, np.uint8)
        letter = letter + np.where((letter >= ord("A")) & (letter <= ord("Z")), 32, 0).astype(np.uint8)
        stem = stem * np.uint64(257) + np.where(at < ends[first], letter, 0).astype(np.uint64)
        if k >= 3:
            buckets.append((stem + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15))
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return rows, np.stack(buckets, axis=1) >> shift, np.searchsorted(begins, places)


def sliced_word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_codes`, one run of texts after the other. A word has a row for each run that it is in."""
    rows, tables, places, known = [], [], [np.zeros(1, dtype=np.int64)], 0
    for at, upto in text_slices(texts, _SMALL_SLICE):
        own, table, ends = word_codes(texts.slice(at, upto - at))
        rows.append((own + known).astype(np.int32))
        tables.append(table.astype(np.int32))
        places.append(ends[1:] + places[-1][-1])
        known += len(table)
    if not rows:
        return np.zeros(0, np.int32), np.zeros((0, 3), np.int32), places[0]
    return np.concatenate(rows), np.concatenate(tables), np.concatenate(places)


@dataclasses.dataclass
class Network:
    """Embeddings, one filter bank for each width, the logistic layer and what was calibrated."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str | None, float] = dataclasses.field(default_factory=dict)

    def answers(self, rows: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
        """Every filter's answer at every word. Each distinct word meets each filter once."""
        words = self.embeddings[table.astype(np.int64)].sum(axis=1)
        found = []
        for width, bank in zip(WIDTHS, self.filters, strict=True):
            total = (words @ bank[0])[rows]
            for k in range(1, width):
                total[:-k] += (words @ bank[k])[rows[k:]]
            found.append(total)
        return found

    def features(self, texts: pa.Array) -> np.ndarray:
        """The largest answers of all filters in each document; zeros for one without words."""
        rows, table, places = word_codes(texts)
        features = np.zeros((len(places) - 1, len(WIDTHS) * FILTERS), dtype=np.float32)
        filled = np.flatnonzero(np.diff(places))
        if len(filled):
            largest = [np.maximum.reduceat(x, places[filled]) for x in self.answers(rows, table)]
            features[filled] = np.maximum(np.concatenate(largest, axis=1), 0)
        return features

    def scores(self, texts: pa.Array) -> np.ndarray:
        raw = self.features(texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30).astype(np.float64)))


def _bucket_counts(rows: np.ndarray, table: np.ndarray, places: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """In how many documents of either label each bucket occurs."""
    counts = np.zeros((2, BUCKETS))
    for first in range(0, len(toxic), 256):
        bounds = places[first : first + 257]
        owner = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
        for column in table.T:
            pairs = np.unique(owner * BUCKETS + column[rows[bounds[0] : bounds[-1]]])
            for label in (0, 1):
                counts[label] += np.bincount(pairs[toxic[pairs // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
    return counts


def _first_embeddings(counts: np.ndarray, share: float, rng) -> np.ndarray:
    """Random embeddings whose first dimension is the bucket's smoothed log odds of toxicity."""
    share, prior = np.clip(share, 0.01, 0.99), 4
    odds = np.log((counts[1] + prior * share) / (counts[0] + prior * (1 - share))) - np.log(share / (1 - share))
    odds[counts.sum(axis=0) < 3] = 0
    embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds / 2
    return embeddings


def _untrained(counts: np.ndarray, share: float | None, rng) -> Network:
    """A network that knows no more than the counts of the buckets; without documents, not even these."""
    filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for bank in filters:
        bank[0, 0] += 1
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32) if share is None else _first_embeddings(counts, share, rng)
    return Network(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -2.0)


def train(texts: pa.Array, toxic: np.ndarray, languages: list[str | None], seed: int = 3) -> Network:
    """Fits the network, then calibrates scores and thresholds on documents held back from that."""
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=np.int64)
    held = rng.random(len(toxic)) < HELD_BACK
    learned = np.flatnonzero(~held)
    rows, table, places = sliced_word_codes(texts.take(pa.array(learned)))
    labels = toxic[learned]
    network = _untrained(_bucket_counts(rows, table, places, labels), labels.mean() if len(labels) else None, rng)
    filled = np.flatnonzero(np.diff(places))
    epochs = min(MOST_EPOCHS, -(-STEPS // max(1, len(filled))))
    for epoch in range(epochs):
        _learn(network, rows, table, places, labels, rng.permutation(filled), RATE / (1 + 5 * epoch / epochs))
    _calibrate(network, texts.take(pa.array(np.flatnonzero(held))), toxic[held], [x for x, h in zip(languages, held, strict=True) if h])
    return network


def _learn(network: Network, rows, table, places, labels, order, rate) -> None:
    """A step of gradient descent for each document; only the words that a filter answered most to are moved."""
    for doc in order.tolist():
        own = rows[places[doc] : places[doc + 1]]
        distinct, local = np.unique(own, return_inverse=True)
        answers = network.answers(local, table[distinct])
        best = [x.argmax(axis=0) for x in answers]
        largest = np.concatenate([x[at, np.arange(FILTERS)] for x, at in zip(answers, best, strict=True)])
        features = np.maximum(largest, 0)
        guess = 1 / (1 + np.exp(-np.clip(features @ network.weights + network.bias, -30, 30)))
        error = np.float32(rate * (guess - labels[doc]))
        back = error * network.weights * (largest > 0)
        network.weights -= error * features / 10
        network.bias -= float(error)
        for bank, at, part in zip(network.filters, best, np.split(back, len(WIDTHS)), strict=True):
            for k in range(len(bank)):
                inside = at + k < len(own)
                buckets = table[own[np.minimum(at + k, len(own) - 1)]].astype(np.int64)
                words = network.embeddings[buckets].sum(axis=1)
                moved = np.where(inside, part, 0).astype(np.float32)
                np.subtract.at(network.embeddings, buckets, (moved[:, None] * bank[k].T)[:, None, :])
                bank[k] -= words.T * moved / 10


def _calibrate(network: Network, texts: pa.Array, toxic: np.ndarray, languages: list[str | None]) -> None:
    """Fits slope and shift of the scores by Newton's method, then a threshold for each language."""
    network.thresholds = {None: 0.7}
    if len(toxic) < 20 or not 0 < toxic.sum() < len(toxic):
        return
    slices = [texts.slice(at, upto - at) for at, upto in text_slices(texts, _SMALL_SLICE)]
    features = np.concatenate([network.features(part) for part in slices])
    raw = (features @ network.weights + network.bias).astype(np.float64)
    network.slope, network.shift = _fitted(raw, toxic, np.ones(len(raw)))
    scores = 1 / (1 + np.exp(-np.clip(network.slope * raw + network.shift, -30, 30)))
    names = np.array([x or "" for x in languages])
    for language in [None, *sorted(set(names) - {""})]:
        own = np.ones(len(toxic), bool) if language is None else names == language
        if toxic[own].sum() < LEAST_TOXIC:
            continue
        wrong = [2 * ((scores[own] >= t) & (toxic[own] == 0)).sum() + ((scores[own] < t) & (toxic[own] == 1)).sum() for t in TRIED]
        network.thresholds[language] = float(TRIED[int(np.argmin(wrong))])


def _fitted(raw: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw answers, each of which counts so many times, into probabilities."""
    inputs, fit = np.stack([raw, np.ones(len(raw))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (times * (guess - toxic)) + 0.1 * (fit - [1, 0])
        curve = (inputs * (times * guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(0.1, float(fit[0])), float(fit[1])


def _as_rows(network: Network) -> np.ndarray:
    """All that the network learns as rows of DIMENSIONS values: a row for each bucket, then the layers."""
    layers = np.concatenate([*[bank.ravel() for bank in network.filters], network.weights, [network.bias]])
    layers = np.append(layers, np.zeros(-len(layers) % DIMENSIONS)).astype(np.float32)
    return np.concatenate([network.embeddings, layers.reshape(-1, DIMENSIONS)])


def _from_rows(rows: np.ndarray) -> Network:
    sizes = [width * DIMENSIONS * FILTERS for width in WIDTHS]
    *banks, weights, rest = np.split(rows[BUCKETS:].ravel(), np.cumsum([*sizes, len(WIDTHS) * FILTERS]))
    filters = [bank.reshape(-1, DIMENSIONS, FILTERS).copy() for bank in banks]
    return Network(rows[:BUCKETS].copy(), filters, weights.copy(), float(rest[0]))


def _counts_of_all(learned: DataFrame) -> np.ndarray:
    """As :func:`_bucket_counts`, for a table of any size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS))
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                part = batch.slice(at, upto - at)
                counts += _bucket_counts(*sliced_word_codes(part["text"]), part["toxic"].to_numpy())
        found = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts[:, found])], ["bucket", "clean", "toxic"])

    counted = learned.select("text", "toxic").mapInArrow(count, "bucket long, clean double, toxic double")
    rows = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy()] = rows["clean"].to_numpy(), rows["toxic"].to_numpy()
    return counts


def _pass_over_all(network: Network, dealt: DataFrame, rate: float, seed: int) -> Network:
    """Every task learns from its documents; what several tasks have moved becomes their mean."""
    before = _as_rows(network)
    shared = dealt.sparkSession.sparkContext.broadcast(before)
    names = [f"v{k}" for k in range(DIMENSIONS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng = _from_rows(shared.value), np.random.default_rng(seed)
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                part = batch.slice(at, upto - at)
                rows, table, places = sliced_word_codes(part["text"])
                order = rng.permutation(np.flatnonzero(np.diff(places)))
                _learn(own, rows, table, places, part["toxic"].to_numpy(), order, rate)
        after = _as_rows(own)
        moved = np.flatnonzero((after != shared.value).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(moved), *[pa.array(x) for x in after[moved].T.copy()]], ["row", *names])

    schema = ", ".join(["row long", *[f"{name} float" for name in names]])
    means = [F.avg(name).cast("float").alias(name) for name in names]
    found = dealt.select("text", "toxic").mapInArrow(learn, schema).groupBy("row").agg(*means).toArrow()
    after = before.copy()
    after[found["row"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], axis=1)
    return _from_rows(after)


def _calibrate_on_all(network: Network, held: DataFrame) -> None:
    """As :func:`_calibrate`, for a table of any size; the fit takes raw answers to a hundredth."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SMALL_SLICE):
                part = batch.slice(at, upto - at)
                raw = network.features(part["text"]) @ network.weights + network.bias
                yield pa.RecordBatch.from_arrays([part["lang"], part["toxic"], pa.array(raw.astype(np.float64))], ["lang", "toxic", "raw"])

    network.thresholds = {None: 0.7}
    answers = saved(held.select("text", "lang", "toxic").mapInArrow(answer, "lang string, toxic long, raw double"), "answers")
    steps = F.round(F.greatest(F.lit(-100.0), F.least(F.lit(100.0), "raw")), 2)
    found = answers.groupBy("toxic", steps.alias("raw")).agg(F.count("*").alias("n")).orderBy("toxic", "raw").toPandas()
    if found.n.sum() < 20 or found.toxic.nunique() < 2:
        return
    network.slope, network.shift = _fitted(found.raw.to_numpy(), found.toxic.to_numpy(), found.n.to_numpy())
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), network.slope * F.col("raw") + network.shift))))
    scored = answers.select("lang", "toxic", score.alias("score"))
    wrong = [
        F.sum(F.when((F.col("toxic") == 0) & (F.col("score") >= t), 2).when((F.col("toxic") == 1) & (F.col("score") < t), 1).otherwise(0))
        for t in TRIED.tolist()
    ]
    sums = [F.sum("toxic").alias("toxic"), F.array(*wrong).alias("wrong")]
    languages = scored.where("lang != ''").groupBy("lang").agg(*sums)
    for row in scored.agg(*sums).select(F.lit(None).cast("string").alias("lang"), "*").unionByName(languages).where(f"toxic >= {LEAST_TOXIC}").collect():
        network.thresholds[row.lang] = float(TRIED[int(np.argmin(row.wrong))])


def dealt_documents(rows: DataFrame, known: DataFrame, tasks: int) -> DataFrame:
    """The labelled documents with their labels, dealt out to so many ``tasks`` by doc_id.

    Texts without a label stay where they are; those with one are moved once.
    """
    key = F.xxhash64("doc_id")
    wanted = rows.sparkSession.sparkContext.broadcast(id_filter(known.select(key).distinct()))

    @F.pandas_udf("boolean")
    def asked(keys: pd.Series) -> pd.Series:
        return passing(wanted.value, pa.array(keys, pa.int64())).to_pandas()

    texts = rows.where("doc_id is not null").where(asked(key)).withColumn("is_text", F.lit(True))
    labels = known.select("doc_id", F.col("toxic").cast("long").alias("label"))
    dealt = texts.unionByName(labels, allowMissingColumns=True).repartition(tasks, "doc_id")
    # A join would deal both sides again, to as many tasks as the session's shuffles have.
    found = F.collect_list("label").over(Window.partitionBy("doc_id"))
    return dealt.withColumn("found", found).where("is_text").select(*rows.columns, F.explode("found").alias("toxic"))


def train_on_all(rows: DataFrame, known: DataFrame, tasks: int, seed: int = 3) -> Network:
    """As :func:`train`, for documents (doc_id, text, lang) and labels (doc_id, toxic) of any number.

    So many ``tasks`` share them. Every pass reads the same dealt documents, which are kept on disk until the end.
    """
    rng = np.random.default_rng(seed)
    back = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1000)) < int(1000 * HELD_BACK)
    dealt = dealt_documents(rows, known, tasks).withColumn("back", back).persist(StorageLevel.DISK_ONLY)
    try:
        learned = dealt.where("not back")
        number, share = learned.agg(F.count("*"), F.avg("toxic")).head()
        network = _untrained(_counts_of_all(learned), share, rng)
        passes = min(MOST_EPOCHS, -(-STEPS * tasks // max(1, number)))
        for turn in range(passes):
            network = _pass_over_all(network, learned, RATE / (1 + 5 * turn / passes), seed + turn)
        _calibrate_on_all(network, dealt.where("back"))
    finally:
        dealt.unpersist()
    return network


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, most_bytes: int = TRAINING_BYTES, seed: int = 3
) -> Network:
    """Trains on all labelled documents.

    More than ``documents``, or than ``most_bytes`` of text, are dealt out to tasks of about that size.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), language.alias("lang"))
    sizes = rows.select("doc_id", F.octet_length("text").alias("size")).join(known, "doc_id")
    number, size = sizes.agg(F.count("*"), F.sum("size")).head()
    tasks = max(-(-number // documents), -(-(size or 0) // most_bytes))
    if tasks > 1:
        return train_on_all(rows, known, tasks, seed)
    table = rows.join(known, "doc_id").orderBy("doc_id").toArrow()
    texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
    return train(texts, table["toxic"].to_numpy().astype(np.int64), table["lang"].to_pylist(), seed)


def toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Adds ``toxicity_score`` (0 to 1, from the text alone) and ``toxic`` to every document.

    ``toxic`` compares the score with the threshold of the document's ``lang``; a null or unknown
    language uses that of all languages. A null or empty text gets the score of a text without
    any sign of toxicity. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = pa.array(batch, pa.string())
            parts = [shared.value.scores(texts.slice(at, upto - at)) for at, upto in text_slices(texts, _SMALL_SLICE)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    threshold = F.lit(network.thresholds[None])
    for language, own in network.thresholds.items():
        if language is not None and "lang" in docs.columns:
            threshold = F.when(F.col("lang") == language, own).otherwise(threshold)
    return docs.withColumn("toxicity_score", score(F.col("text").cast("string"))).withColumn(
        "toxic", F.col("toxicity_score") >= threshold
    )
