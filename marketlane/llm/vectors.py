"""Nearest neighbours by inner product, from randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlane.llm.tables import stored

BLOCK_VALUES = 1 << 20  # components of the vectors in a block
LANE_BLOCKS = 16  # blocks that one task searches in turn
CROWD = 32  # times `neighbours`: more vectors than this within the bounds are a crowd


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    certainty: float = 3.0,
    rotations: int = 6,
    seed: int = 0,
) -> DataFrame:
    """The `neighbours` vectors with the largest inner product for each query.

    Returns `query_id`, `rank` from 1, the neighbour's id and `score`, the
    inner product of the original vectors in double precision; equal scores
    are ranked by id. Queries are the rows for which `is_query` holds, and
    every other row is a candidate.

    Each vector has one bit per dimension and rotation, and a few correction
    factors. These give an estimate of each inner product and a bound of its
    error, which is exceeded at about `certainty` standard deviations. Queries
    are compared with the codes alone. Only vectors that could be among the
    nearest within that bound are then fetched and compared exactly.

    The bounds cannot tell apart a large group of copies. Queries with such a
    crowd among their nearest are searched again where codes and vectors lie
    together, so that no task passes on more than `neighbours` of each block.

    Null and zero vectors, those with null or non-finite components, and
    those whose length is not the most frequent one take no part, nor do rows
    without an id. Rows that repeat an id count once, with the smallest vector.
    """
    usable = stored(_usable(vectors, is_query, id_column, vector_column), "vectors")
    size = usable.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    same = usable.where(F.size("vector") == size)
    asked = same.where("is_query")
    turns = random_rotations(size, rotations, seed)
    close = stored(_pairs(asked, same, _directions, lambda v: encode(v, turns), size).mapInArrow(
        _search_codes(turns, neighbours, certainty), "query_id long, id long, least double, most double"
    ), "close-vectors")
    crowded = close.where("id is null").select("query_id").distinct()

    by_least = Window.partitionBy("query_id").orderBy(F.desc("least"))
    needed = F.nth_value("least", neighbours).over(by_least.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    chosen = (
        close.join(crowded, "query_id", "left_anti")
        .withColumn("needed", needed)
        .where("needed is null or most >= needed")
        .join(same.select("id", "vector"), "id")
        .join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
    )
    scored = chosen.select("query_id", "id", _score("query", "vector").alias("score"))
    if not crowded.isEmpty():
        again = asked.join(crowded, F.col("id") == F.col("query_id"), "left_semi")
        scored = scored.union(
            _pairs(again, same, lambda v: [v], lambda v: [*encode(v, turns), v], size).mapInArrow(
                _search_vectors(turns, neighbours, certainty), "query_id long, id long, score double"
            )
        )
    kind = vectors.schema[id_column].dataType.simpleString()
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        scored.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= neighbours)
        .select(F.col("query_id").cast(kind), "rank", F.col("id").cast(kind).alias(id_column), "score")
    )


def _usable(vectors: DataFrame, is_query: Column, id_column: str, vector_column: str) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("q"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.coalesce(F.max("q"), F.lit(False)).alias("is_query"))
    )


def random_rotations(size: int, count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.array([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def encode(vectors: np.ndarray, rotations: np.ndarray) -> list[np.ndarray]:
    """Packed signs (vector, rotation, byte), their scales, and (norm, error) of each vector.

    Each rotation encodes what those before it have left over. The scales make
    the estimate of an inner product unbiased; `error` is its standard
    deviation for a query of length 1.
    """
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / norms[:, None]
    rest, codes, scales = unit, [], []
    for rotation in rotations:
        turned = rest @ rotation
        scale = np.abs(turned).mean(axis=1)
        codes.append(np.packbits(turned > 0, axis=1))
        scales.append(scale)
        rest = (turned - np.where(turned > 0, 1, -1) * scale[:, None]) @ rotation.T
    part = 1 - (rest * unit).sum(axis=1)
    missed = np.linalg.norm(unit - (unit - rest) / part[:, None], axis=1)
    # The estimate is computed in single precision.
    error = missed / np.sqrt(max(1, vectors.shape[1] - 1)) + 1e-6
    factors = np.stack([norms, norms * error], axis=1)
    return [np.stack(codes, axis=1), (np.stack(scales, axis=1) / part[:, None]).astype(np.float32), factors]


def decode(codes: np.ndarray, scales: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The direction that each code stands for."""
    size = rotations.shape[1]
    total = np.zeros((len(codes), size), np.float32)
    for i, rotation in enumerate(rotations.astype(np.float32)):
        signs = np.unpackbits(codes[:, i], axis=1, count=size).astype(np.float32) * 2 - 1
        total += (signs * scales[:, i, None]) @ rotation.T
    return total


def _directions(vectors: np.ndarray) -> list[np.ndarray]:
    return [(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)]


def _pairs(queries: DataFrame, candidates: DataFrame, of_query: Callable, of_candidate: Callable, size: int) -> DataFrame:
    """Each block of queries beside each block of candidates, dealt to tasks in lanes of blocks."""
    left, n_left = _blocks(queries, "query", of_query, size)
    right, n_right = _blocks(candidates, "candidate", of_candidate, size)
    lanes = -(-n_right // LANE_BLOCKS)
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(n_right - 1).cast("long"))
    everywhere = left.withColumn("candidate_block", F.explode(numbers))
    # The planner takes `everywhere` for as small as the stored queries and would broadcast all their copies.
    return everywhere.join(right.hint("merge"), "candidate_block").repartition(
        n_left * lanes, "query_block", F.col("candidate_block") % lanes
    )


def _blocks(vectors: DataFrame, name: str, cells: Callable, size: int) -> tuple[DataFrame, int]:
    """Vectors in rows of a bounded size: their ids and what `cells` makes of them, as bytes."""
    count = max(1, -(-vectors.count() * size // BLOCK_VALUES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).flatten().to_numpy()) for b in batches if b.num_rows]
        if rows:
            ids = np.concatenate([i for i, _ in rows]).astype(np.int64)
            data = np.concatenate([v for _, v in rows]).astype(np.float64).reshape(len(ids), -1)
            made = [np.ascontiguousarray(c).tobytes() for c in cells(data)]
            columns = [[TaskContext.get().partitionId()], [ids.tobytes()], [made]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.list_(pa.binary())))],
                [f"{name}_block", f"{name}_ids", f"{name}_cells"],
            )

    schema = f"{name}_block long, {name}_ids binary, {name}_cells array<binary>"
    return stored(vectors.select("id", "vector").repartition(count).mapInArrow(pack, schema), f"{name}-blocks"), count


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list, np.ndarray, list]]:
    """Of each row: the query block's number, ids and cells, and the candidates' ids and cells."""
    names = ("query_block", "query_ids", "query_cells", "candidate_ids", "candidate_cells")
    for batch in batches:
        for row in range(batch.num_rows):
            number, asked, query, ids, cells = (batch.column(n)[row] for n in names)
            yield (
                number.as_py(),
                np.frombuffer(asked.as_buffer(), np.int64),
                [c.as_buffer() for c in query],
                np.frombuffer(ids.as_buffer(), np.int64),
                [c.as_buffer() for c in cells],
            )


def _bounds(
    queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, cells: list, rotations: np.ndarray, certainty: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its place and the least and the most that its inner products may be, from the codes."""
    codes = np.frombuffer(cells[0], np.uint8).reshape(len(ids), len(rotations), -1)
    scales = np.frombuffer(cells[1], np.float32).reshape(len(ids), -1)
    norms, error = np.frombuffer(cells[2]).reshape(-1, 2).T
    known, reach = decode(codes, scales, rotations).T, certainty * error
    for at in range(0, len(asked), 128):
        for place, cosines in enumerate(queries[at : at + 128] @ known, at):
            guess = cosines * norms
            guess[ids == asked[place]] = -np.inf
            yield place, guess - reach, guess + reach


def _search_codes(rotations: np.ndarray, neighbours: int, certainty: float) -> Callable:
    """Find the vectors that may be among the nearest, or a null id for a crowd of them.

    The best lower bounds of each query go on from block to block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        for number, asked, (query,), ids, cells in _block_pairs(batches):
            queries = np.frombuffer(query, np.float32).reshape(len(asked), -1)
            floors = best.setdefault(number, np.full((len(asked), neighbours), -np.inf))
            out = []
            for place, least, most in _bounds(queries, asked, ids, cells, rotations, certainty):
                better = least[least > floors[place].min()]
                if len(better):
                    floors[place] = np.partition(np.append(floors[place], better), -neighbours)[-neighbours:]
                near = np.flatnonzero((most >= floors[place].min()) & (most > -np.inf))
                if len(near) > CROWD * neighbours:
                    out.append((asked[place : place + 1], np.array([-1]), np.zeros(1), np.zeros(1), np.ones(1, bool)))
                else:
                    out.append((np.full(len(near), asked[place]), ids[near], least[near], most[near], np.zeros(len(near), bool)))
            query_ids, near_ids, least, most, crowd = (np.concatenate(c) for c in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids), pa.array(near_ids, mask=crowd), pa.array(least), pa.array(most)],
                ["query_id", "id", "least", "most"],
            )

    return run


def _search_vectors(rotations: np.ndarray, neighbours: int, certainty: float) -> Callable:
    """The nearest of each block by exact scores of those that the codes leave open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, asked, (query,), ids, cells in _block_pairs(batches):
            queries = np.frombuffer(query).reshape(len(asked), -1)
            data = np.frombuffer(cells[3]).reshape(len(ids), -1)
            out = []
            for place, least, most in _bounds(*_directions(queries), asked, ids, cells, rotations, certainty):
                floor = np.partition(least, -neighbours)[-neighbours] if len(ids) > neighbours else -np.inf
                near = np.flatnonzero((most >= floor) & (most > -np.inf))
                scores = inner_products(data[near], queries[place])
                first = np.lexsort((ids[near], -scores))[:neighbours]
                out.append((np.full(len(first), asked[place]), ids[near][first], scores[first]))
            columns = [np.concatenate(c) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return run


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row in double precision; equal rows give equal results, wherever they stand."""
    return (left.astype(np.float64) * right).sum(axis=1)


@F.arrow_udf(DoubleType())
def _score(left: pa.Array, right: pa.Array) -> pa.Array:
    if not len(left):
        return pa.array([], pa.float64())
    sides = [side.flatten().to_numpy().reshape(len(side), -1) for side in (left, right)]
    return pa.array(inner_products(*sides))
