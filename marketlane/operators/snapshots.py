"""Message-level views of the markets topic: coin snapshots, each coin's
latest state and a repeatable preview.

The topic repeats itself in two ways. A slice of the log may be landed twice,
so the same (partition, offset) occurs more than once with identical content;
and the API serves cached snapshots again, so one (gecko_id, last_updated)
arrives under several offsets. Every choice of "one row per key" here is an
aggregate of a struct whose leading fields order the candidates, so Spark
combines map-side before the shuffle and a hot coin never lands whole in one
task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.schemas import MARKET_DOCUMENT_FIELDS

ORDER_META = ["timestamp", "partition", "offset"]


def pick_by(order: list[str], columns: list[str], *, largest: bool) -> F.Column:
    """Aggregate choosing the row with the smallest or largest `order` values.

    Returns a struct whose first fields are `order`, followed by `columns`.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in columns if c not in order])
    return F.max(packed) if largest else F.min(packed)


def snapshot_rows(decoded: DataFrame) -> DataFrame:
    """One row per distinct (gecko_id, last_updated), both non-NULL.

    Values come from the message with the smallest (timestamp, partition,
    offset); `n_messages` counts input rows with the key (repeats included),
    `first_seen` and `last_seen` bound their message timestamps. All 25
    decoded columns are kept, with the chosen message's partition, offset and
    timestamp.
    """
    keyed = decoded.where(F.col("gecko_id").isNotNull() & F.col("last_updated").isNotNull())
    rest = [c for c in MARKET_DOCUMENT_FIELDS if c not in ("gecko_id", "last_updated")]
    grouped = keyed.groupBy("gecko_id", "last_updated").agg(
        pick_by(ORDER_META, rest, largest=False).alias("_first"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return grouped.select(
        "gecko_id",
        "last_updated",
        *[F.col(f"_first.{c}").alias(c) for c in rest + ORDER_META],
        "n_messages",
        "first_seen",
        "last_seen",
    )


SNAPSHOT_COLUMNS = [
    "gecko_id",
    "last_updated",
    "current_price",
    "market_cap",
    "total_volume",
    "circulating_supply",
    "circulating_movement",
    "n_messages",
    "first_seen",
    "last_seen",
]


def market_snapshots(decoded: DataFrame) -> DataFrame:
    """Distinct coin snapshots with their message counts and first/last sighting."""
    return snapshot_rows(decoded).select(*SNAPSHOT_COLUMNS)


LATEST_COLUMNS = [
    "gecko_id",
    "last_updated",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "circulating_movement",
    "days_from_ath",
]


def latest_rows(decoded: DataFrame) -> DataFrame:
    """Each coin's decoded row with the greatest non-NULL last_updated; ties go
    to the greatest (timestamp, partition, offset). All 25 columns."""
    keyed = decoded.where(F.col("gecko_id").isNotNull() & F.col("last_updated").isNotNull())
    order = ["last_updated", *ORDER_META]
    rest = [c for c in MARKET_DOCUMENT_FIELDS if c not in ("gecko_id", "last_updated")]
    grouped = keyed.groupBy("gecko_id").agg(pick_by(order, rest, largest=True).alias("_last"))
    return grouped.select("gecko_id", *[F.col(f"_last.{c}").alias(c) for c in order[:1] + rest + ORDER_META])


def latest_market_per_coin(decoded: DataFrame) -> DataFrame:
    """Current market state: each coin's most recent snapshot."""
    return latest_rows(decoded).select(*LATEST_COLUMNS)


def smallest_message_ids(messages: DataFrame, n: int) -> list[tuple[int, int]]:
    """The n smallest distinct (partition, offset) pairs of a topic.

    A top-k over (partition, offset) keeps a heap of k rows per task and
    brings k rows to the driver. Copies of a message can fill some of
    the k places, so k doubles until the k smallest rows hold n distinct ids
    or the log is exhausted; each round reads just the two id columns.
    """
    ids = messages.select("partition", "offset")
    k = n
    while True:
        top = ids.orderBy("partition", "offset").limit(k).collect()
        distinct = sorted({(r["partition"], r["offset"]) for r in top})
        if len(distinct) >= n or len(top) < k:
            return distinct[:n]
        k *= 2


def market_preview(messages: DataFrame, decode, n: int = 5) -> DataFrame:
    """Decoded values of the first n distinct messages in log order.

    The scan gets their ids as literals, so it can skip row groups and files
    without any of them before it reads payloads.
    """
    offsets: dict[int, list[int]] = {}
    for partition, offset in smallest_message_ids(messages, n):
        offsets.setdefault(partition, []).append(offset)
    wanted = [(F.col("partition") == p) & F.col("offset").isin(o) for p, o in offsets.items()]
    chosen = messages.where(reduce(or_, wanted, F.lit(False)))
    decoded = decode(chosen.dropDuplicates(["partition", "offset"]))
    return decoded.select(
        "partition", "offset", "gecko_id", "current_price", "last_updated", "circulating_movement"
    )
