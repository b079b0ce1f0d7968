"""Words of a corpus grouped with the more usual word that they are a slip of.

Two words are near if one edit of a letter leads from one to the other. A word may have well over a
thousand neighbours that nobody wrote, so generated edits first ask a Bloom filter of the
vocabulary. The filter is sharded by word length, and the bits of a word lie in one block of 64.
Only edits that it lets through are moved, to a join with the vocabulary that removes the false ones.

Near is mutual, so each word generates half of its edits: deletions, and letters replaced by later
ones. Every pair of near words is found from one side, once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import saved
from daybook.llm.word_hashes import mixed, text_slices

#: A word is a run of Latin letters; À to ÿ include the signs × and ÷.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Bits of the filter for each word, and how many of them a word sets.
BITS_PER_WORD, BITS_SET = 24, 4
#: Words in one filter, 48 MB. A larger vocabulary is asked for in parts, one filter after the other.
WORDS_PER_FILTER = 16_000_000
#: Edits made at a time.
_BATCH_EDITS = 1 << 21
_BASE = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame, least_letters: int = 7, least: int = 2) -> DataFrame:
    """Every word of whole texts with its number of occurrences ``n``, where both reach a minimum.

    A-Z count as a-z, other capitals as letters of their own. Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in text_slices(batch["text"]):
                found: Counter[str] = Counter()
                for text in batch["text"].slice(at, upto - at).to_pylist():
                    # bytes.lower changes A-Z alone.
                    found.update(WORD.findall((text or "").encode().lower().decode()))
                kept = [(word, n) for word, n in found.items() if len(word) >= least_letters]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"]
                )

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words, dtype=f"<U{length}").view("<u4").reshape(len(words), length)


def _weights(length: int) -> np.ndarray:
    """What each place of a word counts in its hash."""
    return np.array([pow(_BASE, k + 1, 1 << 64) for k in range(length)], dtype=np.uint64)


def _values(letters: np.ndarray) -> np.ndarray:
    return mixed(letters.astype(np.uint64) + np.uint64(1))


def _slot(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter for so many words, and its bits there."""
    hashes = mixed(hashes)
    blocks = np.uint64(max(1, words * BITS_PER_WORD // 64))
    bits = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(BITS_SET):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * blocks) >> np.uint64(32), bits


def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of the batch by word length."""
    lengths = batch["length"].to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def _filters(words: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """One blocked Bloom filter for each word length; blocks are put together on the executors."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _grouped(batch):
                values = _values(_letters(batch["word"].take(pa.array(rows)).to_pylist(), length))
                block, bits = _slot((values * _weights(length)).sum(axis=1, dtype=np.uint64), sizes[length])
                columns = [np.full(len(rows), length), block.astype(np.int64), bits.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "block", "bits"])

    joined = words.mapInArrow(blocks, "length long, block long, bits long").groupBy("length", "block").agg(
        F.bit_or("bits").alias("bits")
    )
    table = joined.toArrow()
    lengths, block, bits = (table[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {}
    for length, size in sizes.items():
        own = lengths == length
        filters[length] = np.zeros(max(1, size * BITS_PER_WORD // 64), dtype=np.uint64)
        filters[length][block[own]] = bits[own].view(np.uint64)
    return filters


def _passes(hashes: np.ndarray, known: np.ndarray | None, words: int) -> np.ndarray:
    """Which hashes the filter of a length lets through."""
    if known is None:
        return np.zeros(len(hashes), dtype=bool)
    block, bits = _slot(hashes, words)
    return known[block.astype(np.int64)] & bits == bits


def _edits(
    letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray], sizes: dict[int, int]
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Generated edits that the filters let through: the rows of ``letters`` they come from, and their texts."""
    length = letters.shape[1]
    values, weights, steps = _values(letters), _weights(length), _values(alphabet)
    whole = (values * weights).sum(axis=1, dtype=np.uint64)
    shorter = (values[:, 1:] * weights[:-1]).sum(axis=1, dtype=np.uint64)
    for k in range(length):
        # Without letter k: those before keep their weights, those after move up by one. In a run
        # of equal letters only the last is deleted, as all of them leave the same word.
        if length > 1:
            if k:
                shorter = shorter + values[:, k - 1] * weights[k - 1] - values[:, k] * weights[k - 1]
            last = letters[:, k] != letters[:, k + 1] if k + 1 < length else np.ones(len(letters), dtype=bool)
            rows = np.flatnonzero(last & _passes(shorter, filters.get(length - 1), sizes.get(length - 1, 0)))
            left = np.ascontiguousarray(np.delete(letters[rows], k, axis=1))
            yield rows, left.view(f"<U{length - 1}").ravel().tolist()
        changed = (whole - values[:, k] * weights[k])[:, None] + steps[None, :] * weights[k]
        found = _passes(changed.ravel(), filters.get(length), sizes.get(length, 0)).reshape(changed.shape)
        rows, column = np.nonzero(found & (alphabet[None, :] > letters[:, k, None]))
        replaced = letters[rows]
        replaced[:, k] = alphabet[column]
        yield rows, np.ascontiguousarray(replaced).view(f"<U{length}").ravel().tolist()


def near_words(words: DataFrame, words_per_filter: int = WORDS_PER_FILTER) -> DataFrame:
    """Pairs of near words as (word, n, near, near_n), each pair in both directions.

    ``words`` has distinct words with their n and must be a written table, as it is read repeatedly.
    """
    words = words.select("word", "n", F.char_length("word").alias("length"), F.xxhash64("word").alias("hash"))
    total = words.count()
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.where("letter != ''").collect()), dtype=np.uint32)
    parts = max(1, -(-total // words_per_filter))
    pairs = None
    for part in range(parts):
        asked = words.where(F.pmod("hash", F.lit(parts)) == part)
        sizes = {r.length: r.n for r in asked.groupBy("length").agg(F.count("*").alias("n")).collect()}
        shared = words.sparkSession.sparkContext.broadcast((_filters(asked, sizes), sizes))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            filters, sizes = shared.value
            for batch in batches:
                for length, rows in _grouped(batch):
                    step = max(1, _BATCH_EDITS // (len(alphabet) or 1))
                    for at in range(0, len(rows), step):
                        own = batch.take(pa.array(rows[at : at + step]))
                        for found, texts in _edits(_letters(own["word"].to_pylist(), length), alphabet, filters, sizes):
                            taken = own.take(pa.array(found))
                            columns = [taken["word"], taken["n"], pa.array(texts, pa.string())]
                            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near"])

        # Edits are made from every word, in tasks that hold about equally many.
        probed = words.repartition("hash").mapInArrow(probe, "word string, n long, near string")
        known = asked.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        found = probed.join(known, "near").select("word", "n", "near", "near_n")
        pairs = found if pairs is None else pairs.unionByName(found)
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word's forms end, as (word, root). Every round doubles the steps taken."""
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        ends = saved(ends, "roots")
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = ends.join(further, "root", "left")
        if stepped.where("_next is not null").isEmpty():
            return ends
        ends = stepped.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Every word of the corpus with its near words and the usual word that it is a variant of.

    Returns word, n, n_near, form, form_n and root. Words have ``least_letters`` letters or more and
    occur ``least`` times or more. ``form`` is the near word that occurs most, the first in code
    point order on ties, if it occurs ``times`` times as often as the word; else null. ``root``
    follows forms to the last one and is the word itself without a form. Repeated rows count again.
    Null and empty texts add nothing, and a table without words gives no rows.
    """
    words = saved(word_counts(docs, least_letters, least), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.near_n") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        *["word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")],
        *[F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")],
    )
    found = saved(found, "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
