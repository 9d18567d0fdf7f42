"""Reproducible shuffle into shards of equal length, computable from row numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.tables import number_rows

ROUNDS = 6


def shuffle_into_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (0, 1, ... within the shard).

    Rows are numbered in the order of `order_by`; a keyed permutation of these
    numbers is the shuffle. Shard sizes differ by one row at most, whatever
    the rows hold: nulls, repeated rows and large groups of equal rows count
    like any others. The same rows, shard count and seed give the same
    result on any cluster, and `row_at` computes which row number sits in a
    slot. Rows equal in all of `order_by` are interchangeable. Columns that
    are already called `shard` or `slot` are replaced.
    """
    numbered = number_rows(rows, order_by, "_row")
    total = numbered.count()

    @F.arrow_udf("long")
    def place(row: pa.Array) -> pa.Array:
        return pa.array(permute(row.to_numpy(zero_copy_only=False), total, seed))

    return (
        numbered.withColumn("_place", place("_row"))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_row", "_place")
    )


def row_at(shard: np.ndarray, slot: np.ndarray, shards: int, total: int, seed: int = 0) -> np.ndarray:
    """Row numbers that `shuffle_into_shards` puts into these slots."""
    return permute(np.asarray(slot) * shards + np.asarray(shard), total, seed, inverse=True)


def permute(numbers: np.ndarray, total: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Permutation of 0 .. `total` - 1: a Feistel network with cycle walking.

    The network permutes the smallest range of 4^k numbers that holds
    `total`; a number that leaves the range below `total` is sent through
    again until it is back, fewer than four times on average.
    """
    half = np.uint64(max(1, -(-(max(total, 2) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def _mix(values: np.ndarray, key: np.uint64) -> np.ndarray:
    mixed = (values + key) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))
