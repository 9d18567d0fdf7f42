"""Decoding topic messages into typed market and catalog rows.

Decoding never drops or rejects a message: one message in, one row out. Keys
match case-sensitively, extra keys are ignored, a missing or NULL key gives
NULL, a wrong-typed value nulls only its own field, and a payload that is not
a JSON object gives an all-NULL row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketlane.functions import (
    circulating_movement,
    days_between,
    narrow_float,
    parse_utc_timestamp,
    payload_text,
)
from marketlane.functions.jsontext import VALUES, checked_field, evaluated_once, parse_json
from marketlane.schemas import (
    CATALOG_WIRE_SCHEMA,
    DATE_FIELDS,
    MARKET_FIELDS,
    MARKET_WIRE_SCHEMA,
    NARROWED_FIELDS,
)

MESSAGE_META: tuple[str, ...] = ("partition", "offset", "timestamp")


def type_market_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """From the 22 wire fields to the 25 columns of a market document.

    Dates become UTC timestamps (invalid text gives NULL), volume and supply
    are narrowed to 32-bit floats, and three columns are derived from the
    narrowed values: days since the all-time high and low, and circulating
    movement. Columns in `keep` are carried in front unchanged.
    """
    typed = []
    for name in MARKET_FIELDS:
        c = F.col(name)
        if name in DATE_FIELDS:
            c = parse_utc_timestamp(c)
        elif name in NARROWED_FIELDS:
            c = narrow_float(c)
        typed.append(c.alias(name))
    staged = df.select(*keep, *typed)
    return staged.select(
        *keep,
        *MARKET_FIELDS,
        days_between("last_updated", "ath_date").alias("days_from_ath"),
        days_between("last_updated", "atl_date").alias("days_from_atl"),
        circulating_movement("total_volume", "current_price", "circulating_supply").alias(
            "circulating_movement"
        ),
    )


def _as_sent(record: str, field: StructField) -> F.Column:
    """A field of the parsed message, NULL if it was sent as another kind of value."""
    # Looked up in messages with a value only, so the text is known to be one JSON object.
    kind = F.schema_of_variant(F.from_json(payload_text("value"), VALUES)[field.name])
    return checked_field(F.col(f"{record}.{field.name}"), field.dataType, kind).alias(field.name)


def decode_market_wire(
    messages: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = MARKET_FIELDS
) -> DataFrame:
    """The fields as sent (dates still text, no narrowing), plus `keep`.

    Only the named fields are parsed; a job that reads few should name them.
    """
    schema = StructType([MARKET_WIRE_SCHEMA[name] for name in fields])
    parsed = evaluated_once(parse_json(payload_text("value"), schema)).alias("_m")
    carried = [*keep, "value"] if "value" not in keep else list(keep)
    return messages.select(*carried, parsed).select(*keep, *[_as_sent("_m", field) for field in schema])


def decode_markets(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Market messages to 25-column market documents, one row per message."""
    return type_market_fields(decode_market_wire(messages, keep), keep)


def decoded_market_messages(messages: DataFrame) -> DataFrame:
    """Decoded market rows that keep their message's partition, offset and timestamp."""
    return decode_markets(messages, MESSAGE_META)


def decode_catalog(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Catalog messages to (gecko_id, symbol, name, platforms), one row per message.

    `platforms` is kept whole: an empty map stays empty, empty-string chains
    and NULL addresses survive, JSON null gives a NULL map and a value that is
    not an object gives NULL.
    """
    parsed = evaluated_once(parse_json(payload_text("value"), CATALOG_WIRE_SCHEMA)).alias("_c")
    carried = [*keep, "value"] if "value" not in keep else list(keep)
    return messages.select(*carried, parsed).select(*keep, *[_as_sent("_c", field) for field in CATALOG_WIRE_SCHEMA])
