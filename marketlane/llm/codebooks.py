"""Vector compression: each part of a vector becomes the index of a near codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.tables import remove_table, store

SCALE = 4096


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each part position and encode all vectors with them.

    Components become whole numbers, `floor(4096 * x)`. Vectors are cut into
    `parts` runs of one length; a remainder goes to the last of them. The
    codebooks start as the parts of the `entries` smallest ids and are moved
    `rounds` times to the rounded-down mean of the parts nearest to them; an
    entry without any stays. Equal distances go to the lower index.

    Returns the kept rows, with `codes` (a byte for each part) and `error`
    (squared distance to the entries, summed) in place of the vector, and the
    codebooks as an array of part, entry and component; columns already called
    so are replaced. Null and empty vectors, those with null or non-finite components and
    those whose length is not the most frequent one are left out. Rows that
    repeat an id count each, and rows without an id as if it were the largest.
    Components so large that an error would not fit a long are held to that bound.

    Only parts whose entry has moved are compared with the whole codebook. For
    the others the distance is known, and only an entry that has moved can be
    nearer. This state is written with the vectors after each round, so a lost
    executor costs no more than its tasks.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size(vector_column) > 0) & finite)
    size = usable.agg(F.mode(F.size(vector_column), deterministic=True)).first()[0] or 0
    same = usable.where(F.size(vector_column) == size)
    others = [c for c in vectors.columns if c not in (vector_column, "codes", "error")]
    first = same.select(vector_column).orderBy(F.asc_nulls_last(id_column), vector_column).limit(entries).collect()
    books = _parts(whole_numbers(np.array([r[0] for r in first], np.float64).reshape(len(first), size)), parts)
    books = [b.astype(np.int64) for b in books]

    # A null stands for the state that the first assignment has yet to make.
    row = vectors.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row")).schema["row"]
    schema = f"row {row.dataType.simpleString()}, numbers binary, codes binary, distances binary, error long, totals array<long>"
    state = same.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(vector_column).alias("vector"))
    moved, path = [np.ones(len(b), bool) for b in books], None
    for turn in range(rounds + 1):
        state, new_path = store(state.mapInArrow(_assign(books, moved, size), schema), "vector-codes")
        if path:
            remove_table(spark, path)
        path = new_path
        if turn < rounds:
            before, books = books, _means(state, books)
            moved = [(old != new).any(axis=1) for old, new in zip(before, books)]
    return state.select("row.*", "codes", "error"), books


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as integers, small enough for squared distances to fit 64 bits."""
    most = isqrt((2**63 - 1) // max(1, vectors.shape[1])) // 2
    return np.clip(np.floor(vectors * SCALE), -most, most).astype(np.int32)


def _parts(numbers: np.ndarray, parts: int) -> list[np.ndarray]:
    width = numbers.shape[1] // parts
    return np.split(numbers, [width * i for i in range(1, parts)], axis=1)


def _assign(books: list[np.ndarray], moved: list[np.ndarray], size: int):
    """Nearest entry of each part, from the state of the assignment before if there is one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            if "vector" in batch.schema.names:
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                numbers = whole_numbers(flat.astype(np.float64).reshape(rows, size))
                codes, distances = np.zeros((rows, len(books)), np.uint8), np.zeros((rows, len(books)), np.int64)
            else:
                numbers, codes, distances = (
                    _unpacked(batch.column(name), kind).reshape(rows, -1)
                    for name, kind in (("numbers", np.int32), ("codes", np.uint8), ("distances", np.int64))
                )
            own = _parts(numbers, len(books))
            found = [nearest(*each) for each in zip(own, books, moved, codes.T, distances.T)]
            codes, distances = (np.stack(x, axis=1) for x in zip(*found))
            totals = np.concatenate([_totals(p, c, len(b)).ravel() for p, c, b in zip(own, codes.T, books)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    *(_packed(x) for x in (numbers, codes.astype(np.uint8), distances)),
                    pa.array(distances.sum(axis=1)),
                    # The sums of the whole batch stand in its first row.
                    pa.array([totals] + [None] * (rows - 1), pa.list_(pa.int64())),
                ],
                ["row", "numbers", "codes", "distances", "error", "totals"],
            )

    return run


def nearest(
    parts: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry, ties to the lower index.

    `codes` and `distances` are those from before the entries in `moved` changed.
    """
    codes, distances = codes.astype(np.int64), distances.copy()
    fixed = ~moved[codes]
    changed = np.flatnonzero(moved)
    if len(changed) and fixed.any():
        among = squared_distances(parts[fixed], book[changed])
        best = among.argmin(axis=1)
        near, index = among[np.arange(len(best)), best], changed[best]
        better = (near < distances[fixed]) | ((near == distances[fixed]) & (index < codes[fixed]))
        at = np.flatnonzero(fixed)[better]
        codes[at], distances[at] = index[better], near[better]
    if not fixed.all():
        among = squared_distances(parts[~fixed], book)
        codes[~fixed], distances[~fixed] = among.argmin(axis=1), among.min(axis=1)
    return codes, distances


def squared_distances(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distance of every part to every entry."""
    largest = max((int(np.abs(x).max(initial=0)) for x in (parts, book)), default=0)
    # Doubles multiply much faster and are exact below 2**53.
    kind = np.float64 if 4 * parts.shape[1] * largest**2 < 2**53 else np.int64
    a, b = parts.astype(kind), book.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def _totals(parts: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Sum of the parts of each entry, and their number in a last column."""
    chosen = (codes == np.arange(entries)[:, None]).astype(np.float64)
    return np.column_stack([chosen @ parts, chosen.sum(axis=1)]).astype(np.int64)


def _means(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks moved to the means of their parts; the driver gets one sum for each component."""
    sums = state.select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n")).collect()
    if not sums:
        return books
    flat, at, means = np.array([n for _, n in sorted(sums)], np.int64), 0, []
    for book in books:
        entries, width = book.shape
        total = flat[at : at + entries * (width + 1)].reshape(entries, width + 1)
        at += total.size
        count = total[:, -1:]
        means.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), book))
    return means


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    rows = np.ascontiguousarray(rows)
    starts = np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(starts), pa.py_buffer(rows)])


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The values of a binary column without nulls, in a row."""
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]].view(kind) if data else np.zeros(0, kind)
