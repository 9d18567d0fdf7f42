"""Byte-level BPE encoding and decoding with an index of pair occurrences."""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlane.llm.texts import distinct, encode_texts, gather, text_bytes, text_slices

# The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """Merges as sorted arrays, and the bytes of every token.

    `pairs` holds left * 2^32 + right of each merge in ascending order,
    `ranks` its rank, `merged` the token that it makes.
    """

    single: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the `tokenizers` library on the driver."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    # Vocabularies write bytes as characters: printable ones as themselves,
    # the others as those from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ids = saved["model"]["vocab"]
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        pieces[i] = bytes(byte[c] for c in token) if token not in special else token.encode()
    for token, i in special.items():
        pieces[i] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        single=np.array([ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])], np.int32),
        pairs=pairs[order],
        ranks=order.astype(np.int32),
        merged=np.array([ids[a + b] for a, b in merges], np.int32)[order],
        data=np.frombuffer(b"".join(pieces), np.uint8),
        starts=np.cumsum([0, *map(len, pieces)]),
        special=special,
    )


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of whole texts; a null or empty text has none.

    Strings of special tokens inside a text become these tokens, as the
    `tokenizers` library has it.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [pa.array([], pa.list_(pa.int32()))]
        sizes = np.diff(vocabulary.starts)
        for part in text_slices(iter([batch]), "text"):
            ids, starts = encode_texts(part.column(0), lambda strings: encode_strings(strings, vocabulary), sizes)
            parts.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts)

    return encode(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Texts of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        return pa.array([t.decode(errors="replace") for t in decode_rows(tokens, vocabulary)], pa.string())

    return decode(ids)


def digests(ids: Column, vocabulary: Vocabulary) -> Column:
    """Number of ids, SHA-256 of the ids as little-endian 32-bit integers, and of their decoded text."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(tokens: pa.Array) -> pa.Array:
        flat, ends = _flat(tokens)
        texts = [t.decode(errors="replace").encode() for t in decode_rows(tokens, vocabulary)]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(ends), pa.int64()),
                pa.array([sha256(flat[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                pa.array([sha256(t).hexdigest() for t in texts], pa.string()),
            ],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digest(ids)


def decode_rows(tokens: pa.Array, vocabulary: Vocabulary):
    """Bytes of each row's tokens, joined; a few rows' worth of memory at a time."""
    flat, ends = _flat(tokens)
    sizes = np.diff(vocabulary.starts)
    row, step = 0, 1 << 21
    while row < len(tokens):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + step, "right")) - 1)
        ids = flat[ends[row] : ends[to]]
        data, at = gather(vocabulary.data, vocabulary.starts[ids], sizes[ids])
        cuts = at[ends[row : to + 1] - ends[row]]
        yield from (data[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))
        row = to


def _flat(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    counts = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(tokens.flatten().to_numpy(), "<i4"), np.concatenate([[0], np.cumsum(counts)]).astype(int)


def encode_strings(strings: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Ids of all strings in a row. Equal pieces are encoded once."""
    pieces = [p for t in strings for p in _split(t, vocabulary)]
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    tokens = distinct(data, letters[np.cumsum([0, *map(len, pieces)])])
    ids, count = encode_pieces(tokens.dictionary, vocabulary)
    which = tokens.indices.to_numpy()
    return gather(ids, (np.cumsum(count) - count)[which], count[which])[0]


def _split(text: str, vocabulary: Vocabulary) -> list[str]:
    pattern = regex.compile(PATTERN)
    if not any(s in text for s in vocabulary.special):
        return pattern.findall(text)
    marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
    return [
        piece
        for i, part in enumerate(marks.split(text))
        for piece in ([part] if i % 2 else pattern.findall(part))
    ]


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """BPE of all pieces at once: ids in a row, and the number of ids of each piece.

    `waiting` maps the rank of each pair to all positions where it occurs.
    Ranks are applied in ascending order, each to all its positions at once;
    a merge puts the new pairs beside it under their ranks. A merge's result
    exists only from its rank on, so new pairs always have higher ranks and
    no rank comes up twice.
    """
    data, bounds = text_bytes(pieces)
    symbol = vocabulary.single[data]
    after = np.arange(1, len(data) + 1)
    before = np.arange(-1, len(data) - 1)
    after[bounds[1:] - 1] = -1
    before[bounds[:-1]] = -1
    for text, i in vocabulary.special.items():
        at = pc.index_in(pa.scalar(text.encode(), pa.large_binary()), value_set=pieces).as_py()
        if at is not None:
            whole = slice(bounds[at], bounds[at + 1])
            symbol[whole] = after[whole] = -1
            symbol[bounds[at]] = i

    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []
    merges: dict[int, tuple[int, int, int]] = {}

    def wait(at: np.ndarray) -> None:
        pair = symbol[at].astype(np.int64) << 32 | symbol[after[at]]
        place = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[place] == pair
        place, at = place[known], at[known]
        if not len(at):
            return
        order = np.argsort(place, kind="stable")
        place, at = place[order], at[order]
        cuts = np.flatnonzero(np.diff(place)) + 1
        for p, group in zip(place[np.append(0, cuts)].tolist(), np.split(at, cuts)):
            rank = int(vocabulary.ranks[p])
            if rank not in waiting:
                waiting[rank] = []
                pair = int(vocabulary.pairs[p])
                merges[rank] = pair >> 32, pair & 0xFFFFFFFF, int(vocabulary.merged[p])
                heapq.heappush(ranks, rank)
            waiting[rank].append(group)

    wait(np.flatnonzero((after >= 0) & (symbol >= 0)))
    while ranks:
        rank = heapq.heappop(ranks)
        groups = waiting.pop(rank)
        left, right, new = merges.pop(rank)
        at = np.sort(np.concatenate(groups))
        nexts = after[at]
        at = at[(symbol[at] == left) & (nexts >= 0) & (symbol[nexts] == right)]
        if len(at) > 1:
            at = at[np.append(True, np.diff(at) > 0)]
            if left == right:
                # Of a run of equal symbols, every other pair is merged.
                joined = np.append(False, after[at[:-1]] == at[1:])
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(joined, 0, index))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbol[at], symbol[gone] = new, -1
        beyond = after[gone]
        after[at] = beyond
        inner = beyond >= 0
        before[beyond[inner]] = at[inner]
        behind = before[at]
        wait(np.concatenate([at[inner], behind[behind >= 0]]))
    kept = symbol >= 0
    return symbol[kept], np.diff(np.concatenate([[0], np.cumsum(kept)])[bounds])
