"""Texts of an Arrow column as flat numpy arrays.

Working on one byte array for many texts keeps the per-word cost of Python
low. Memory follows `text_slices`: a few megabytes of text at a time, and a
longer text by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20
CHUNKS_AT_ONCE = 100  # the library takes longer for each word of a long string

# First bytes before which a space never starts a new chunk: ASCII white
# space, the lead bytes of all other white space, and "<" of special tokens.
_JOINED = np.zeros(256, bool)
_JOINED[list(b" \t\n\x0b\x0c\r<\xc2\xe1\xe2\xe3")] = True

# Byte-level BPE always splits between a letter or digit and a punctuation mark.
# The marks here stand behind no letter or digit of a special token.
_ALNUM, _MARKS = np.zeros((2, 256), bool)
_ALNUM[list(b"0123456789" + bytes(range(65, 91)) + bytes(range(97, 123)))] = True
_MARKS[list(b".,;:!?")] = True

_LEADS = re.compile(r" [^\s\x85<]").match


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text starts (null is empty)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return flat, starts - starts[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most `size` bytes of text, or one text."""
    for batch in batches:
        _, starts = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def chunks(data: np.ndarray, starts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before single spaces and before punctuation, where byte-level BPE always splits too.

    A chunk is a word with the space before it, or the marks behind a word. Returns the chunks, each
    distinct one stored once, and the index of each text's first chunk.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    spaces = np.flatnonzero(data[:-1] == 32)
    cut[spaces[~_JOINED[data[spaces + 1]] & ~cut[spaces + 1]]] = True
    cut[1:-1] |= _ALNUM[data[:-1]] & _MARKS[data[1:]]
    bounds = np.flatnonzero(cut)
    return distinct(data, bounds), np.searchsorted(bounds, starts)


def distinct(data: np.ndarray, bounds: np.ndarray) -> pa.DictionaryArray:
    """The pieces between `bounds`, dictionary-encoded."""
    if len(bounds) < 2:
        return pa.array([], pa.large_binary()).dictionary_encode()
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()


def gather(flat: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs `flat[first : first + count]`; also returns where each run starts."""
    ends = np.concatenate([[0], np.cumsum(count)])
    return flat[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])], ends


def encode_texts(
    texts: pa.Array, encode: Callable[[list[str]], np.ndarray], token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Byte-level token ids of all texts in a row, and where each text's ids start.

    `encode` gets strings made of the distinct chunks of the texts and returns
    all their ids in a row; `token_bytes` is the length of each token. Before
    a space that leads a word there is always a split, so chunks that start
    with one are joined to longer strings; others are strings of their own.
    """
    data, starts = text_bytes(texts)
    words, first = chunks(data, starts)
    known = words.dictionary.cast(pa.large_string()).to_pylist()
    leads = [_LEADS(w) is not None for w in known]
    order = np.argsort(~np.array(leads, bool), kind="stable")
    ordered = [known[i] for i in order]
    joined = sum(leads)
    strings = ["".join(ordered[i : min(i + CHUNKS_AT_ONCE, joined)]) for i in range(0, joined, CHUNKS_AT_ONCE)]
    ids = encode(strings + ordered[joined:])
    token_ends = np.concatenate([[0], np.cumsum(token_bytes[ids])])
    sizes = pc.binary_length(words.dictionary).to_numpy(zero_copy_only=False)[order]
    edges = np.searchsorted(token_ends, np.concatenate([[0], np.cumsum(sizes)]))
    begins, count = np.zeros((2, len(known)), np.int64)
    begins[order], count[order] = edges[:-1], np.diff(edges)
    which = words.indices.to_numpy()
    flat, ends = gather(ids, begins[which], count[which])
    return flat, ends[first]
