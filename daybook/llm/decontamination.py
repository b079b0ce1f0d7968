"""Benchmark passages inside documents, edited ones included.

Edits leave some run of bytes of a passage whole. Every place where a document and an item share
such a run lays a window over the document, wide enough for the whole item. An edit breaks at most
five of an item's runs of five bytes, so windows with too few of these cannot hold the item and are
passed over without loss; the others are measured by exact edit distance.

The length of the shared runs is chosen for each item so that edited copies are found as often as
asked for. Items too short to be recognised when edited are looked for as they are.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.word_hashes import SPACE, hashed_spans, mixed, text_bytes, text_slices, word_spans

#: Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
#: Shorter items are matched without edits only.
LEAST_EDITED_BYTES = 40
#: Lengths of shared runs, the most selective first; at 15 % of edits one of the last is always whole.
RUN_BYTES = (12, 10, 8, 6, 5)
#: An edit breaks at most so many of an item's runs of so many bytes.
MARKED_BYTES = 5
#: Bits that stand for these runs.
MARKS = 1 << 13
#: Document text searched at a time; its hashes take about 40 times as much memory.
SLICE_BYTES = 1 << 21
#: Bytes of windows that are compared at a time.
WINDOW_BYTES = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_PAD = 16
#: Letters and digits; all bytes of other scripts count as letters.
_LETTER = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def plain(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in lower case with one space after each, and where each begins."""
    lengths = ends - begins
    at = np.cumsum(lengths + 1) - lengths - 1
    text = np.full(int((lengths + 1).sum()) + _PAD, 0x20, dtype=np.uint8)
    own = np.ones(len(text), dtype=bool)
    own[at + lengths] = False
    own[len(text) - _PAD :] = False
    text[own] = _LOWER[data[~SPACE[data]]]
    return text, at


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of a padded text as one number."""
    numbers = np.empty(len(text) - _PAD + 8, dtype=np.uint64)
    for first in range(8):
        part = numbers[first::8]
        part[:] = np.frombuffer(text, "<u8", len(part), first)
    return numbers


def _runs(eights: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place."""
    if size <= 8:
        return mixed(eights[:-8] & np.uint64((1 << 8 * size) - 1))
    return mixed(eights[:-8] * np.uint64(0x9E3779B97F4A7C15) + eights[size - 8 : size - 16 or None])


def _marks(eights: np.ndarray) -> np.ndarray:
    return (_runs(eights, MARKED_BYTES) >> np.uint64(65 - MARKS.bit_length())).astype(np.int32)


def nearest(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between the item and any stretch of the text, and where that ends.

    Bit-parallel: one number holds a whole column of the distance table.
    """
    at: dict[int, int] = {}
    for k, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for place, c in enumerate(text, 1):
        match = at.get(c, 0)
        across = (((match & up) + up) ^ up) | match | down
        more, less = down | (~(across | up) & full), up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        match |= down
        up, down = less | (~(match | more) & full), more & match
        if distance < best:
            best, end = distance, place
    return best, end


@dataclasses.dataclass
class Index:
    """One block of benchmark items, ready to be searched for."""

    ids: list[int]
    items: list[bytes]
    sizes: np.ndarray
    most: np.ndarray  # edits that an item may have
    marks: np.ndarray  # a row of MARKS bits for each item
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: sorted hashes, item, place in it
    whole: dict[int, tuple[np.ndarray, np.ndarray]]  # short items by length: sorted hashes, item


def run_length(size: int, edits: int, recall: float, rng: np.random.Generator) -> int:
    """The longest run that stays whole in a share ``recall`` of copies with so many edits, at any places."""
    places = np.sort(rng.integers(0, size, (2000, edits)), axis=1)
    longest = np.diff(places, axis=1, prepend=-1, append=size).max(axis=1) - 1
    return next((run for run in RUN_BYTES if (longest >= run).mean() >= recall), RUN_BYTES[-1])


def _sorted(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(c[order] for c in columns)


def index_items(rows: list[tuple[int, str]], edit_share: float, recall: float, seed: int = 5) -> Index:
    """The items with their runs; ``recall`` is the share of copies with all allowed edits to be found."""
    ids, items, marks, runs, whole = [], [], [], {}, {}
    rng, lengths = np.random.default_rng(seed), {}
    for item_id, content in rows:
        data, places = text_bytes(pa.array([content]))
        begins, ends = word_spans(data, places)
        if not len(begins):
            continue
        text = plain(data, begins, ends)[0][:-1]
        size, own = len(text) - _PAD, np.array([len(ids)])
        eights = _eights(text)
        bits = np.zeros(MARKS, dtype=bool)
        bits[_marks(eights)[: max(size - MARKED_BYTES + 1, 0)]] = True
        if size < LEAST_EDITED_BYTES:
            whole.setdefault(size, []).append((hashed_spans(text, np.array([0]), np.array([size])), own))
        else:
            if size not in lengths:
                lengths[size] = run_length(size, int(size * edit_share), recall, rng)
            hashes = _runs(eights, lengths[size])[: size - lengths[size] + 1]
            runs.setdefault(lengths[size], []).append((hashes, np.repeat(own, len(hashes)), np.arange(len(hashes))))
        ids.append(item_id)
        items.append(text[:size].tobytes())
        marks.append(np.packbits(bits))
    sizes = np.array([len(x) for x in items], dtype=np.int64)
    runs, whole = ({size: _sorted(parts) for size, parts in kind.items()} for kind in (runs, whole))
    return Index(ids, items, sizes, (sizes * edit_share).astype(np.int64), np.array(marks), runs, whole)


def _matches(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in ``hashes`` and a place in the sorted ``wanted`` that are equal."""
    known = np.zeros(1 << 22, dtype=bool)
    known[wanted >> np.uint64(42)] = True
    hits = np.flatnonzero(known[hashes >> np.uint64(42)])
    first = np.searchsorted(wanted, hashes[hits])
    counts = np.searchsorted(wanted, hashes[hits], side="right") - first
    return np.repeat(hits, counts), np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _likely(marks: np.ndarray, index: Index, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether windows have as many of the item's runs of five bytes as the allowed edits must leave."""
    likely = np.zeros(len(item), dtype=bool)
    width = np.arange(int((high - low).max(initial=0)))
    step = max(1, WINDOW_BYTES // max(1, len(width)))
    for at in range(0, len(item), step):
        own, begin, end = (x[at : at + step, None] for x in (item, low, high))
        mark = marks.take(begin + width, mode="clip")
        shared = index.marks[own, mark >> 3] >> (7 - (mark & 7)).astype(np.uint8) & 1
        left = (shared.astype(bool) & (begin + width < end)).sum(axis=1)
        likely[at : at + step] = left >= (index.sizes - MARKED_BYTES + 1 - MARKED_BYTES * index.most)[own[:, 0]]
    return likely


def passages(texts: pa.Array, index: Index) -> list[tuple[int, int, int, int]]:
    """(row, item, edits, place) for every item found in a text; place counts the words before it."""
    data, places = text_bytes(texts)
    begins, ends = word_spans(data, places)
    if not len(begins) or not index.ids:
        return []
    text, at = plain(data, begins, ends)
    firsts = np.searchsorted(begins, places)
    bounds = np.append(at, len(text) - _PAD)[firsts]
    best: dict[tuple[int, int], tuple[int, int]] = {}

    def keep(row: int, item: int, edits: int, place: int) -> None:
        before = max(0, int(np.searchsorted(at, place, side="right")) - 1 - int(firsts[row]))
        best[row, item] = min(best.get((row, item), (edits, before)), (edits, before))

    eights = _eights(text)
    marks = _marks(eights) if index.runs else None
    for size, (wanted, items, offsets) in index.runs.items():
        place, run = _matches(_runs(eights, size), wanted)
        item, row = items[run], np.searchsorted(bounds, place, side="right") - 1
        # Windows begin at multiples of the allowed edits, so that neighbouring runs share one.
        stride = np.maximum(index.most[item], 1)
        window = (place - offsets[run]) // stride + len(text)
        _, one = np.unique((window * len(index.ids) + item) * (len(texts) + 1) + row, return_index=True)
        item, row, stride, window = item[one], row[one], stride[one], window[one] - len(text)
        low = np.maximum((window - 1) * stride, bounds[row])
        high = np.minimum((window + 2) * stride + index.sizes[item], bounds[row + 1])
        for k in np.flatnonzero(_likely(marks, index, item, low, high)).tolist():
            key = (int(row[k]), int(item[k]))
            if key in best and best[key][0] == 0:
                continue
            edits, end = nearest(index.items[key[1]], text[low[k] : high[k]].tobytes())
            if edits <= index.most[key[1]]:
                keep(*key, edits, max(int(low[k]), int(low[k]) + end - len(index.items[key[1]])))
    if index.whole:
        letter = _LETTER[text]
        starts = np.flatnonzero(~(letter & np.append(False, letter[:-1]))[: len(text) - _PAD])
        for size, (wanted, items) in index.whole.items():
            begin = starts[starts + size <= len(text) - _PAD]
            begin = begin[~(letter[begin + size - 1] & letter[begin + size])]
            place, run = _matches(hashed_spans(text, begin, begin + size), wanted)
            place, item = begin[place], items[run]
            row = np.searchsorted(bounds, place, side="right") - 1
            _, one = np.unique(row * len(index.ids) + item, return_index=True)
            for k in one[place[one] + size <= bounds[row[one] + 1]].tolist():
                keep(int(row[k]), int(item[k]), 0, int(place[k]))
    return [(row, index.ids[item], *found) for (row, item), found in best.items()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.15, recall: float = 0.98) -> DataFrame:
    """Finds the documents that contain a benchmark item, whole or edited.

    A passage counts when its edit distance to the item, in bytes of lower-case text with single
    spaces, is at most ``edit_share`` of the item. At least ``recall`` of passages with that many
    edits at random places are found; fewer edits, or edits close together, are found more surely.
    Items of fewer than LEAST_EDITED_BYTES bytes are found where they stand unchanged, not inside
    a longer word.

    Returns one row for each document and item: doc_id, item_id, edits and words_before (about
    how many words of the document precede it). Null and empty texts are never part of a result.
    A benchmark of any size is searched for in blocks of a fixed size, one pass over the documents
    each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        index = index_items([(r.item_id, r.text) for r in own.collect()], edit_share, recall)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                for at, upto in text_slices(batch["text"], SLICE_BYTES):
                    hits = passages(batch["text"].slice(at, upto - at), shared.value)
                    columns = list(zip(*[(ids[at + row], *rest) for row, *rest in hits], strict=True)) or [[]] * 4
                    names = ["doc_id", "item_id", "edits", "words_before"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        part = rows.mapInArrow(search, "doc_id long, item_id long, edits long, words_before long")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(
        F.min(F.struct("edits", "words_before")).alias("best")
    ).select("doc_id", "item_id", "best.edits", "best.words_before")


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, in the columns they came with."""
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
