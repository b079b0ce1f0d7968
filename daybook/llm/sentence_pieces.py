"""Encoding and decoding with a SentencePiece BPE model, without a queue of merges.

Merging pairs by priority leaves every prefix of a text with one last token, whatever follows it.
So one pass over the text fills a table: an automaton names the tokens that end at each place, and
the one that merging would really leave there is the one that stays apart from the last token of
the prefix before it. The ids are then read off the table backwards. Whether two tokens stay apart
depends on the merges that make them up, and is worked out once per pair.

Nothing merges between two characters that no token holds side by side, such as a letter and the
space after it. Texts are cut there, and every distinct cut of a run of texts is encoded once.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.word_hashes import text_bytes, text_slices

#: How the model writes a space.
SPACE = "▁"
#: Distinct cuts and pairs of tokens that a Python worker remembers from one run of texts to the next.
REMEMBERED = 100_000
#: Bytes of text that are encoded together; their arrays take many times as much memory.
_SLICE_BYTES = 1 << 21
_NEVER = float("inf")
_PROBE = " Á ﬁ\t 　 "


class ModelError(ValueError):
    """The model normalises text or joins tokens in a way that is not supported here."""


@dataclasses.dataclass
class _Node:
    """A token at the edge of another, and when the merge happens that takes it into the next larger one."""

    token: int
    until: float


class PieceTable:
    """A model's tokens with the merges that make them up."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize(_PROBE) != (SPACE + _PROBE).replace(" ", SPACE):
            raise ModelError("the model normalises text")
        ids = range(processor.vocab_size())
        special = [i for i in ids if processor.is_control(i) or processor.is_unknown(i)]
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        self.bytes = {int(processor.id_to_piece(i)[1:-1], 16): i for i in ids if processor.is_byte(i)}
        pieces = {i: processor.id_to_piece(i) for i in ids if i not in special and not processor.is_byte(i)}
        if len(self.bytes) < 256:
            raise ModelError("the model lacks byte tokens")
        self.text = [b"" for _ in ids]
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        for i, text in pieces.items():
            self.text[i] = text.replace(SPACE, " ").encode()
        self.ids = {text: i for i, text in pieces.items()}
        self.alphabet = {text for text in self.ids if len(text) == 1}
        if not self.alphabet.issuperset("".join(self.ids)):
            raise ModelError("a token holds a character that is no token itself")
        # Merges happen from the highest score to the lowest.
        self.time = {i: -processor.get_score(i) for i in pieces}
        self.length = {i: len(text) for i, text in pieces.items()}
        self.piece = pieces
        self.left: dict[int, list[_Node]] = {}
        self.right: dict[int, list[_Node]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[bytes, list[int]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in sorted(self.ids.items(), key=lambda item: (len(item[0]) > 1, self.time[item[1]], len(item[0]))):
            self._add(text, i)
        self.automaton.make_automaton()
        #: Bytes that follow one another in some token; nothing ever merges between any others.
        self.joined = np.zeros(1 << 16, dtype=bool)
        for i in pieces:
            found = np.frombuffer(self.text[i], dtype=np.uint8).astype(np.int64)
            self.joined[found[:-1] * 256 + found[1:]] = True

    def _add(self, text: str, token: int) -> None:
        """Takes a token in if merging its own text leads to it, with its edges from small to large."""
        if len(text) == 1:
            self.left[token] = self.right[token] = [_Node(token, _NEVER)]
        else:
            halves = self._last_merge(text)
            if halves is None:
                return
            first, second = halves
            until = self.time[token]
            self.left[token] = [*self.left[first][:-1], _Node(first, until), _Node(token, _NEVER)]
            self.right[token] = [*self.right[second][:-1], _Node(second, until), _Node(token, _NEVER)]
        self.automaton.add_word(text, token)

    def _last_merge(self, text: str) -> tuple[int, int] | None:
        """The two tokens left before the last merge of a token's text; None if merging ends earlier."""
        parts = list(text)
        while len(parts) > 2:
            merged = [(self.time.get(self.ids.get(a + b), _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            when, k = min(merged)
            if when == _NEVER:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        first, second = (self.ids[part] for part in parts)
        return (first, second) if first in self.right and second in self.left else None

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether merging the text of both leaves both.

        Follows the parts that touch, in the order of their merges. A merge over the border comes
        first if it is earlier than those on both sides; at the same time, the leftmost goes first.
        """
        before, after = self.right[first], self.left[second]
        i = j = 0
        while True:
            a, b = before[i], after[j]
            over = self.ids.get(self.piece[a.token] + self.piece[b.token])
            if over is not None and self.time[over] < a.until and self.time[over] <= b.until:
                return False
            if a.until == b.until == _NEVER:
                return True
            if a.until <= b.until:
                i += 1
            else:
                j += 1

    def _tokens(self, text: str) -> list[int]:
        """Ids of a text made of known characters: the table of last tokens, read backwards."""
        last = [-1] * (len(text) + 1)
        length, apart = self.length, self.apart
        for place, token in self.automaton.iter(text):
            place += 1
            if last[place] >= 0:
                continue
            start = place - length[token]
            if start:
                pair = (last[start], token)
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(*pair)
                if not fits:
                    continue
            last[place] = token
        ids, place = [], len(text)
        while place:
            ids.append(last[place])
            place -= length[last[place]]
        return ids[::-1]

    def encode(self, cut: bytes) -> list[int]:
        """Ids of a piece of text, without the space that begins a document."""
        text = cut.decode().replace(" ", SPACE)
        if self.alphabet.issuperset(text):
            return self._tokens(text)
        ids, known = [], ""
        for c in text:
            if c in self.alphabet:
                known += c
                continue
            ids += self._tokens(known) + [self.bytes[b] for b in c.encode()]
            known = ""
        return ids + self._tokens(known)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 places where the documents' ids begin and end."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, places = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype="<u4"), np.zeros(len(places), dtype=np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = ~self.joined[data[:-1] * np.uint16(256) + data[1:]] & (data[1:] & 0xC0 != 0x80)
        cut[places] = True
        at = np.flatnonzero(cut)
        cuts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        found = []
        for text in cuts.dictionary.to_pylist():
            ids = self.known.get(text)
            if ids is None:
                ids = self.encode(text)
                if len(self.known) < REMEMBERED and len(text) < 64:
                    self.known[text] = ids
            found.append(ids)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter((i for ids in found for i in ids), dtype="<u4", count=counts.sum())
        codes = cuts.indices.to_numpy()
        sizes = counts[codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        first = np.cumsum(counts) - counts
        ids = flat[np.arange(upto[-1]) + np.repeat(first[codes] - upto[:-1], sizes)]
        return ids, upto[np.searchsorted(at, places)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. The space that encoding puts in front goes; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.text.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """The table of a model file's content, made once per Python worker."""
    return PieceTable(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The content of a model file (under a MB), local to the driver or in a store."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).head().content)
    with open(path, "rb") as file:
        return file.read()


def encoded_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """The ids of every document's whole text as (doc_id, ids), begin and end ids included.

    ``ids`` are little-endian unsigned 32-bit numbers. A null text counts as empty and has the begin
    and end ids alone. Names of control tokens inside a text are ordinary text, and characters that
    the model does not know become bytes. Rows are encoded each for itself, so repeated rows and
    null ids stay; an empty table gives no rows. Other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(shared.value)
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                ids, places = table.encode_all(batch["text"].slice(at, upto - at))
                bounds = places + 2 * np.arange(len(places))
                kept = np.empty(bounds[-1], dtype="<u4")
                kept[bounds[:-1]], kept[bounds[1:] - 1] = table.begin, table.end
                own = np.ones(len(kept), dtype=bool)
                own[bounds[:-1]] = own[bounds[1:] - 1] = False
                kept[own] = ids
                offsets = pa.py_buffer((bounds * 4).astype(np.int32))
                column = pa.Array.from_buffers(pa.binary(), upto - at, [None, offsets, pa.py_buffer(kept)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, upto - at), column], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decoded_pieces(pieces: DataFrame, model: bytes) -> DataFrame:
    """Adds ``text``, what the ids of :func:`encoded_pieces` stand for; null ids give a null text."""
    shared = pieces.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [x and np.frombuffer(x, dtype="<u4") for x in part["ids"].to_pylist()]
                texts = pa.array([x if x is None else table.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return pieces.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
