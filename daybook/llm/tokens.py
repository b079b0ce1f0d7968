"""Token ids of whole texts by a byte-level BPE, encoding each distinct piece of text once.

Before a space that a visible character follows, the split pattern always ends a piece. Texts
are cut there, and of the many repeated cuts only the distinct ones are encoded. The mark for the end
of a text has an id of its own, which follows the ranks, wherever a text spells it out.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import tiktoken

from daybook.llm.word_hashes import text_bytes

#: The split pattern of the byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"

# First bytes of characters that are no white space: visible ASCII, and lead bytes other than
# C2, E1, E2 and E3, which white space outside ASCII begins with.
_VISIBLE = np.zeros(256, dtype=bool)
for _first, _last in ((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4)):
    _VISIBLE[_first : _last + 1] = True


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a ranks file's content, and the length in bytes of every id's text."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = {base64.b64decode(text): int(rank) for text, rank in pairs}
    mark = max(table.values()) + 1
    lengths = np.zeros(mark + 1, dtype=np.int64)
    for text, rank in [*table.items(), (END_OF_TEXT, mark)]:
        lengths[rank] = len(text)
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: mark}), lengths


def _marks(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where marks for the end of a text begin, inside one document each."""
    if not (data == ord("|")).any():
        return np.zeros(0, dtype=np.int64)
    found = np.array([m.start() for m in re.finditer(re.escape(END_OF_TEXT.encode()), data.tobytes())], dtype=np.int64)
    owner = np.searchsorted(places, found, side="right")
    return found[found + len(END_OF_TEXT) <= places[np.minimum(owner, len(places) - 1)]]


def token_ids(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and the n + 1 places where the documents' ids begin and end.

    A null text has no ids.
    """
    encoder, lengths = encoding(ranks)
    data, places = text_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint32), np.zeros(len(places), dtype=np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[: len(data) - 1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    cut[places] = True
    marks = _marks(data, places)
    cut[marks] = cut[marks + len(END_OF_TEXT)] = True
    at = np.flatnonzero(cut)
    cuts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    distinct = cuts.dictionary.to_pylist()
    # Distinct cuts that begin with a space are encoded as one text; the others begin a document.
    spaced = [k for k, text in enumerate(distinct) if text[0] == 0x20 and text[1:2].strip()]
    begin = sorted(set(range(len(distinct))) - set(spaced))
    joined = np.array(encoder.encode_ordinary(b"".join(distinct[k] for k in spaced).decode()), dtype=np.uint32)
    ends = np.cumsum([len(distinct[k]) for k in spaced], dtype=np.int64)
    counts = np.zeros(len(distinct), dtype=np.int64)
    counts[spaced] = np.diff(np.searchsorted(np.cumsum(lengths[joined]), ends, side="right"), prepend=0)
    single = [encoder.encode(distinct[k].decode(), allowed_special="all") for k in begin]
    counts[begin] = [len(ids) for ids in single]
    flat = np.concatenate([joined, np.array([i for ids in single for i in ids], dtype=np.uint32)])
    first = np.zeros(len(distinct), dtype=np.int64)
    order = np.array([*spaced, *begin], dtype=np.int64)
    first[order] = np.cumsum(counts[order]) - counts[order]
    codes = cuts.indices.to_numpy()
    sizes = counts[codes]
    upto = np.concatenate([[0], np.cumsum(sizes)])
    ids = flat[np.arange(upto[-1]) + np.repeat(first[codes] - upto[:-1], sizes)]
    return ids, upto[np.searchsorted(at, places)]
