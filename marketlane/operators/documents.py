"""The markets collection: compaction, keyed merges, repair and replay.

Documents carry the 25 market columns plus a unique `_id`. Reruns of the
original append-only load left identical documents under new ids; the
operators here remove or merge them with grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import encode_json_value
from marketlane.schemas import MARKET_DOCUMENT_FIELDS, MARKET_FIELDS, NUMERIC_MESSAGE_FIELDS


def market_documents_compact(documents: DataFrame) -> DataFrame:
    """One document per identical content (all 25 columns, NULLs and NaNs
    equal), keeping the smallest `_id` and counting the copies."""
    grouped = documents.groupBy(*MARKET_DOCUMENT_FIELDS).agg(
        F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select("_id", *MARKET_DOCUMENT_FIELDS, "copies")


def market_upsert(documents: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Merge decoded messages into the collection by (gecko_id, last_updated).

    A key held by any message takes the message with the greatest
    (timestamp, partition, offset); other keys keep their document with the
    smallest `_id`. Rows with a NULL key part are left out (see
    `upsert_quarantine`). Both sides are reduced per key before they meet, so
    the merge is two aggregations and a union, with no join.
    """
    key_ok = F.col("gecko_id").isNotNull() & F.col("last_updated").isNotNull()
    rest = [c for c in MARKET_DOCUMENT_FIELDS if c not in ("gecko_id", "last_updated")]
    docs = documents.where(key_ok).groupBy("gecko_id", "last_updated").agg(
        F.min(F.struct("_id", *rest)).alias("_d")
    )
    doc_rank = F.struct(
        F.lit(0).alias("m"),
        F.lit(None).cast("timestamp").alias("t"),
        F.lit(None).cast("int").alias("p"),
        F.lit(None).cast("bigint").alias("o"),
    )
    doc_rows = docs.select(
        "gecko_id",
        "last_updated",
        doc_rank.alias("_rank"),
        F.struct(*[F.col(f"_d.{c}").alias(c) for c in rest]).alias("_v"),
        F.lit("document").alias("source"),
    )
    msg_rank = F.struct(
        F.lit(1).alias("m"),
        F.col("timestamp").alias("t"),
        F.col("partition").alias("p"),
        F.col("offset").alias("o"),
    )
    msg_rows = decoded_messages.where(key_ok).select(
        "gecko_id",
        "last_updated",
        msg_rank.alias("_rank"),
        F.struct(*[F.col(c) for c in rest]).alias("_v"),
        F.lit("message").alias("source"),
    )
    merged = doc_rows.unionByName(msg_rows).groupBy("gecko_id", "last_updated").agg(
        F.max_by(F.struct("_v", "source"), "_rank").alias("_w")
    )
    return merged.select(
        "gecko_id",
        "last_updated",
        *[F.col(f"_w._v.{c}").alias(c) for c in rest],
        F.col("_w.source").alias("source"),
    ).select(*MARKET_DOCUMENT_FIELDS, "source")


def upsert_quarantine(documents: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Candidates that cannot be merged because a key part is NULL."""
    bad = F.col("gecko_id").isNull() | F.col("last_updated").isNull()
    docs = documents.where(bad).select(*MARKET_DOCUMENT_FIELDS, F.lit("document").alias("source"))
    msgs = decoded_messages.where(bad).select(*MARKET_DOCUMENT_FIELDS, F.lit("message").alias("source"))
    return docs.unionByName(msgs)


def repaired_documents(documents: DataFrame) -> DataFrame:
    """The collection with the true all-time low in `atl`, where it can be recovered.

    atl = price / (1 + atl_change_percentage / 100); NULL when an input is
    NULL or NaN, the price is not positive or the divisor is not positive.
    Adds `atl_stored`, the value found, and `atl_repaired`, the recovered one.
    """
    price = F.col("current_price")
    pct = F.col("atl_change_percentage")
    divisor = F.lit(1.0) + pct / F.lit(100.0)
    usable = ~F.isnan(price) & ~F.isnan(pct) & (price > 0) & (divisor > 0)
    repaired = documents.withColumns({"atl_stored": F.col("atl"), "atl_repaired": F.when(usable, price / divisor)})
    return repaired.withColumn("atl", F.coalesce("atl_repaired", "atl"))


# Timestamp text of a replayed message: ISO UTC with milliseconds and Z.
ISO_UTC_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def republish_documents(documents: DataFrame) -> DataFrame:
    """Each document as a keyless JSON message of its 22 fields.

    NULLs are written out, dates are ISO UTC text, and non-finite numbers are
    bare NaN, Infinity or -Infinity so that the market decoder reads them
    back as numbers.
    """
    value = encode_json_value(
        *MARKET_FIELDS,
        numeric_keys=NUMERIC_MESSAGE_FIELDS,
        options={"timestampFormat": ISO_UTC_MILLIS, "timeZone": "UTC"},
    )
    return documents.select("_id", value.alias("value"))
