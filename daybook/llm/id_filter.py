"""A Bloom filter of row ids, so that a scan leaves out nearly all texts that nobody asked for.

A join would send every text over the network to find out which are wanted. The filter is sent to
the tasks instead: about two bytes for an id. All ids in it pass, and about one in 300 others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.word_hashes import mixed

BITS, HASHES = 12, 4


def _slots(ids: np.ndarray, size: int) -> np.ndarray:
    """The bits of every id, one row for each hash."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return mixed(mixed(ids.astype(np.int64).view(np.uint64)) + seeds) % np.uint64(size)


def id_filter(ids: DataFrame) -> np.ndarray:
    """The filter's 64-bit words for a table whose only column holds distinct ids without nulls."""
    words = ids.count() * BITS // 64 + 1

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.unique(_slots(batch.column(0).to_numpy(), 64 * words))
            bits = np.uint64(1) << (slots % np.uint64(64))
            yield pa.RecordBatch.from_arrays(
                [pa.array((slots // np.uint64(64)).view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"]
            )

    found = ids.mapInArrow(marked, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(words, dtype=np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def passing(table: np.ndarray, ids: pa.Array) -> pa.Array:
    """Which of the ids pass the filter; null does not."""
    slots = _slots(ids.fill_null(0).to_numpy(zero_copy_only=False), 64 * len(table))
    inside = (table[slots // np.uint64(64)] >> (slots % np.uint64(64))) & np.uint64(1)
    return pa.array(inside.all(axis=0) & ids.is_valid().to_numpy(zero_copy_only=False))
