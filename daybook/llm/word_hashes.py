"""Hashes of the words and word shingles of whole texts, computed on Arrow's own buffers.

A word is a run of characters other than space and tab to carriage return; A-Z count as a-z. All
functions take an Arrow string column and keep its document order. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the arrays made on the way take about 30 times as much memory.
BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (the usual xor-shift-multiply finish)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(_LOWER.astype(np.uint64) + np.uint64(1))
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and their inverses modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < size:
        ones = np.ones(size, dtype=np.uint64)
        _powers, _inverses = ones.copy(), ones
        _powers[1:] = np.uint64(_BASE)
        _inverses[1:] = np.uint64(pow(_BASE, -1, 1 << 64))
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)
    return _powers, _inverses


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 places where its documents begin and end."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, places, data = texts.buffers()
    places = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[places[0] : places[-1]], places - places[0]


def text_slices(texts: pa.Array, most_bytes: int = 1 << 24) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows with about so many bytes; a longer text is a run of its own."""
    places = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(places, places[at] + most_bytes, side="right")) - 1)
        yield at, upto
        at = upto


def word_spans(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word begins and ends; the edge of a document ends a word as well."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = places[1:-1]
    begins[edges[edges < len(data)]] = inside[edges[edges < len(data)]]
    ends = inside[:-1] & ~inside[1:]
    edges = edges[edges > 0]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hashed_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans stand in order and do not overlap."""
    hashes = np.empty(len(begins), dtype=np.uint64)
    at = 0
    while at < len(begins):
        upto = max(at + 1, int(np.searchsorted(ends, begins[at] + BLOCK_BYTES, side="right")))
        low, high = int(begins[at]), int(ends[upto - 1])
        powers, inverses = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * powers[: high - low], out=sums[1:])
        first, last = begins[at:upto] - low, ends[at:upto] - low
        hashes[at:upto] = (sums[last] - sums[first]) * inverses[first]
        at = upto
    return mixed(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the n + 1 places where the documents' words begin and end."""
    data, places = text_bytes(texts)
    begins, ends = word_spans(data, places)
    return hashed_spans(data, begins, ends), np.searchsorted(begins, places)


def shingle_hashes(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of five words, repeats included, and the documents' places.

    A document with fewer words has its whole sequence as its one shingle; without words, none.
    """
    counts = np.diff(places)
    full = np.maximum(counts - SHINGLE_WORDS + 1, 0)
    sizes = np.where(counts > 0, np.maximum(full, 1), 0)
    at = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(counts)), sizes)
    first = np.arange(at[-1]) - at[owner] + places[owner]
    left = places[owner + 1] - first
    hashes = np.zeros(at[-1], dtype=np.uint64)
    for j in range(SHINGLE_WORDS):
        inside = left > j
        step = words[np.minimum(first + j, max(len(words) - 1, 0))] if len(words) else hashes
        hashes = hashes * _WORD_BASE + np.where(inside, step, np.uint64(j))
    return mixed(hashes), at


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every document."""
    hashes, at = shingle_hashes(*word_hashes(texts))
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
