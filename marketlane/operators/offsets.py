"""Sets of topic offsets, kept as ranges instead of single ids.

Ranges are cut at multiples of `BLOCK` offsets. A block is a join key that
spreads a busy topic partition over tasks, and it bounds how many ranges one
message is compared with, however many offsets a topic skips.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The functions this module runs inside tasks travel by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 4_096
RANGE_COLUMNS = ["partition", "block", "first_offset", "last_offset"]


def block_of(offset: str = "offset") -> F.Column:
    return F.floor(F.col(offset) / BLOCK).alias("block")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of distinct messages as ranges without a gap, per topic partition and block."""
    ids = messages.select("partition", block_of(), "offset")
    # Offset minus rank is the same all along a range and changes at each gap.
    rank = F.row_number().over(Window.partitionBy("partition", "block").orderBy("offset"))
    ranges = ids.withColumn("_range", F.col("offset") - rank).groupBy("partition", "block", "_range")
    return ranges.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).select(RANGE_COLUMNS)


def distinct_messages(messages: DataFrame, at_once: int | None = None) -> DataFrame:
    """One copy of each message.

    Copies meet in one task, which sorts its messages with their values. It
    gets about `at_once` of them, however many there are. That takes a count
    beforehand; without `at_once` the session's shuffle partitions hold.
    """
    keys = ["partition", "offset"]
    tasks = -(-messages.count() // at_once) if at_once else 0
    more = tasks > int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out first: otherwise each task that reads would sort all that it has read, too.
    dealt = messages.repartition(tasks, *keys) if more else messages.repartition(*keys)
    return dealt.dropDuplicates(keys)


def longest_ranges(ranges: DataFrame) -> DataFrame:
    """Per topic partition, the longest run of offsets that the ranges cover without a gap.

    The window sorts one small row per range, about 250,000 for a billion
    messages in a row.
    """
    w = Window.partitionBy("partition").orderBy("first_offset")
    reached = F.max("last_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first_offset") > reached + 1).cast("int"), F.lit(1))
    runs = ranges.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(w)).groupBy("partition", "_run")
    spans = runs.agg(F.struct((F.max("last_offset") - F.min("first_offset")).alias("n"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).alias("_s"))
    return spans.groupBy("partition").agg(F.max("_s").alias("_s")).select("partition", "_s.first_offset", "_s.last_offset")


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose offset no range holds. Spark broadcasts the ranges
    while they are small, and joins on partition and block beyond that."""
    held = (
        (F.col("m.partition") == F.col("r.partition"))
        & (F.floor(F.col("m.offset") / BLOCK) == F.col("r.block"))
        & F.col("m.offset").between(F.col("r.first_offset"), F.col("r.last_offset"))
    )
    return messages.alias("m").join(ranges.alias("r"), held, "left_anti")


def first_copies(messages: DataFrame) -> DataFrame:
    """The first copy of each (partition, offset) of a stream: its `partition`, `offset` and `value`.

    The state is one row for each topic partition and block: the ranges of its
    offsets seen so far. It stays as small as that however many messages come
    without a gap, and no first copy is ever too late, since nothing expires.
    """
    columns = messages.select("partition", "offset", "value", block_of())
    return columns.groupBy("partition", "block").applyInPandasWithState(
        _unseen,
        "partition int, offset bigint, value binary",
        "starts array<int>, ends array<int>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block at offsets not seen before; ranges are [start, end) within the block."""
    seen = np.zeros(BLOCK, dtype=bool)
    for start, end in zip(*(state.get if state.exists else ([], []))):
        seen[start:end] = True
    for frame in frames:
        at = frame["offset"] % BLOCK
        fresh = ~seen[at] & ~at.duplicated()
        seen[at] = True
        yield frame.loc[fresh, ["partition", "offset", "value"]]
    edges = np.flatnonzero(np.diff(seen.astype(np.int8), prepend=0, append=0))
    state.update((edges[::2].tolist(), edges[1::2].tolist()))
