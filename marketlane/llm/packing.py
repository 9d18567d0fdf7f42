"""Packing of tokenized documents into sequences of one length.

How documents fit together depends on their lengths alone. The table of
lengths and counts has at most one row per length up to the capacity, however
large the corpus is; sequences are planned on it and every document then looks
up its place by its row number.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.tables import number_rows, stored
from marketlane.llm.texts import encode_texts, text_slices

# Largest lengths first: (lengths of one sequence, number of such sequences).
Plan = list[tuple[tuple[int, ...], int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    separator: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Put all documents into as few sequences of `capacity` tokens as can be found.

    `tokenizer_json` is the content of a byte-level BPE file of the
    `tokenizers` library. A document is its token ids and one `separator`; a null or empty text is a
    separator alone. Longer ones are cut into pieces of `capacity`, of which
    the first may be shorter. Returns one row per piece: the id, `piece`, `start`, `length`,
    `ids_crc32`, `sequence_id` and `offset`. Repeated rows are packed like any
    others; other columns are ignored.
    """
    pieces = stored(_pieces(docs, tokenizer_json, capacity, separator, id_column, text_column), "packing-pieces")
    rows = number_rows(pieces, ["length", id_column, "piece", "ids_crc32"], "_row")
    # One row per distinct length, so at most `capacity` of them.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    starts, sequences, copies, offsets, lengths = placement(plan_sequences(counts, capacity), counts)

    @F.arrow_udf("sequence_id long, offset long")
    def place(row: pa.Array) -> pa.Array:
        row = row.to_numpy(zero_copy_only=False)
        part = np.searchsorted(starts, row, "right") - 1
        at = row - starts[part]
        found = [sequences[part] + at // copies[part], offsets[part] + at % copies[part] * lengths[part]]
        return pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], ["sequence_id", "offset"])

    return rows.withColumn("_place", place("_row")).select(
        id_column, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )


def _pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, separator: int, id_column: str, text_column: str
) -> DataFrame:
    """Token pieces of every document, as lengths and checksums."""
    names = [id_column, "piece", "start", "length", "ids_crc32"]
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        vocabulary = tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            sizes[i] = len(token)  # such vocabularies write each byte as one character

        def encode(strings: list[str]) -> np.ndarray:
            found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            return np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])

        for batch in text_slices(batches, "_text"):
            ids, starts = encode_texts(batch.column("_text"), encode, sizes)
            rows = []
            for row, (lo, hi) in enumerate(zip(starts, starts[1:])):
                document = np.append(ids[lo:hi], np.uint32(separator)).astype("<u4")
                begin, end = 0, (len(document) - 1) % capacity + 1
                piece = 0
                while begin < len(document):
                    rows.append((row, piece, begin, end - begin, crc32(document[begin:end])))
                    begin, end, piece = end, end + capacity, piece + 1
            row, piece, start, length, crc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32())]
                + [pa.array(c, pa.int64()) for c in (start, length, crc)],
                names,
            )

    return docs.select(id_column, F.col(text_column).alias("_text")).mapInArrow(
        run, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"
    )


def placement(plan: Plan, counts: dict[int, int]) -> tuple[np.ndarray, ...]:
    """Where rows numbered by ascending length go, as runs of rows.

    Row `starts[i] + n` of run i is copy `n % copies[i]` of its length in
    sequence `sequences[i] + n // copies[i]`; the copies follow each other
    from `offsets[i]`.
    """
    sizes = sorted(counts)
    free = dict(zip(sizes, accumulate((counts[s] for s in sizes), initial=0)))
    runs, first = [], 0
    for lengths, times in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            runs.append((free[length], first, copies, offset, length))
            free[length] += copies * times
            offset += copies * length
        first += times
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def plan_sequences(counts: dict[int, int], capacity: int, most_steps: int = 10_000) -> Plan:
    """Bin completion: fill sequences around the largest document left.

    The best-fit solution is the first incumbent. The search then fills the
    space beside the largest document in every way that no other dominates,
    least waste first, and gives up a branch once its waste rules out a better
    solution than the incumbent. A filling is first used for as many equal
    sequences as the counts allow, then for fewer, so a first solution takes
    steps in proportion to the number of lengths, not of documents. The
    solution is optimal if the search ends by itself or meets the lower bound;
    after `most_steps` fillings it is the best one found.
    """
    total = sum(length * n for length, n in counts.items())
    least = max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    left, path, waste, steps = Counter(counts), [], 0, 0
    available = sum(1 << length for length, n in counts.items() if n)  # bit i: a document of length i is left
    branches = [_fillings(left, available, capacity)] if total else []
    fewer = None  # the filling just taken back, to be used for one sequence less
    while branches and fewest > least and steps < most_steps:
        # Waste that a solution better than the incumbent can still have; negative once a better one was found below.
        spare = (fewest - 1) * capacity - total - waste
        filling, times = fewer or (next(branches[-1], None) if spare >= 0 else None, 0)
        fewer = None
        if filling is None:
            branches.pop()
            if path:
                undone, times = path.pop()
                for length in undone:
                    left[length] += times
                    available |= 1 << length
                waste -= (capacity - sum(undone)) * times
                fewer = (undone, times - 1) if times > 1 else None
            continue
        steps += 1
        if dominated(filling, left, available, capacity):
            continue
        unused = capacity - sum(filling)
        times = times or min(left[length] // n for length, n in Counter(filling).items())
        if unused * times > spare:
            # Fewer equal sequences may still fit into the waste that is left.
            times = spare // unused if spare > 0 and unused else 0
            if not times:
                branches[-1] = iter(())  # the fillings that follow waste no less
                continue
        for length in filling:
            left[length] -= times
            if not left[length]:
                available ^= 1 << length
        waste += unused * times
        path.append((filling, times))
        if available:
            branches.append(_fillings(left, available, capacity))
        else:
            best, fewest = list(path), sum(n for _, n in path)
            branches.append(iter(()))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: each document goes into the fullest sequence that has room, many at a time."""
    # Sequences alike, by the space they have left; empty ones never run out.
    alike: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces = 1 << capacity  # bit i: a sequence has i tokens left
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            roomy = spaces >> length
            space = length + (roomy & -roomy).bit_length() - 1
            filling, times = alike[space].pop() if space < capacity else ((), n)
            # The sequence stays the fullest while it has room.
            copies = min(n, space // length)
            used = min(times, n // copies)
            n -= copies * used
            rest = space - copies * length
            alike.setdefault(rest, []).append((filling + (length,) * copies, used))
            spaces |= 1 << rest
            if space < capacity:
                if times > used:
                    alike[space].append((filling, times - used))
                elif not alike[space]:
                    spaces ^= 1 << space
    return [sequences for group in alike.values() for sequences in group]


def dominated(filling: tuple[int, ...], left: dict[int, int], available: int, capacity: int) -> bool:
    """Whether another filling is at least as good whatever comes after it.

    That is so if a document left out could take the place of some of the
    smaller ones beside the first, of none, or of a shorter one: those are
    easier to place later on. Sums of documents are bits of one number.
    """
    one, more = 0, 0  # sums of single documents, and of several
    for length in filling[1:]:
        more |= (more | one) << length
        one |= 1 << length
    for length, n in Counter(filling).items():
        if left[length] == n:
            available ^= 1 << length
    # Places that a longer document can take: any sum and up to the unused tokens above it.
    unused, places, reach = capacity - sum(filling), (1 | one | more) << 1, 1
    while reach < unused:
        step = min(reach, unused - reach)
        places, reach = places | places << step, reach + step
    return bool((more | (places if unused else 0)) & available)


def _fillings(left: Counter, available: int, capacity: int) -> Iterator[tuple[int, ...]]:
    """All fillings around the largest length left, least waste first."""
    # Most searches need one filling here, so the tables behind it are not kept for the others.
    yield from islice(_all_fillings(left, available, capacity), 1)
    yield from islice(_all_fillings(left, available, capacity), 1, None)


def _all_fillings(left: Counter, available: int, capacity: int) -> Iterator[tuple[int, ...]]:
    largest = available.bit_length() - 1
    space = capacity - largest
    sizes = [s for s in range(1, min(space, largest) + 1) if left.get(s)]
    copies = [min(left[s] - (s == largest), space // s) for s in sizes]
    # Bit t of sums[i]: documents of the i smallest lengths can take exactly t tokens.
    sums, within = [1], (2 << space) - 1
    for size, n in zip(sizes, copies):
        reached, part = sums[-1], 1
        while n:
            part = min(part, n)
            reached |= reached << part * size & within
            n, part = n - part, 2 * part
        sums.append(reached)

    def fill(i: int, tokens: int) -> Iterator[tuple[int, ...]]:
        """Ways to take exactly `tokens` with the i smallest lengths, large documents first."""
        if not tokens:
            yield ()
            return
        i = min(i, bisect_right(sizes, tokens))
        while i and sums[i] >> tokens & 1:
            i -= 1
            for n in range(min(copies[i], tokens // sizes[i]), 0, -1):
                if sums[i] >> tokens - n * sizes[i] & 1:
                    for rest in fill(i, tokens - n * sizes[i]):
                        yield (sizes[i],) * n + rest

    for waste in range(space + 1):
        if sums[-1] >> space - waste & 1:
            for chosen in fill(len(sizes), space - waste):
                yield (largest, *chosen)
