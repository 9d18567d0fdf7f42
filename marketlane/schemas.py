"""Fixed schemas of the two feeds and of the loaded market documents.

Schemas are never inferred: the producer fixes field names but not types, so
types are given here and applied on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 fields of a market record, in the order the producer writes them,
# with the type each takes on the wire (dates are ISO text).
MARKET_WIRE_FIELDS: list[tuple[str, T.DataType]] = [
    ("gecko_id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.DoubleType()),
    ("market_cap_rank", T.IntegerType()),
    ("fully_diluted_valuation", T.DoubleType()),
    ("total_volume", T.DoubleType()),
    ("high_24h", T.DoubleType()),
    ("low_24h", T.DoubleType()),
    ("price_change_24h", T.DoubleType()),
    ("price_change_percentage_24h", T.DoubleType()),
    ("circulating_supply", T.DoubleType()),
    ("total_supply", T.DoubleType()),
    ("max_supply", T.DoubleType()),
    ("ath", T.DoubleType()),
    ("ath_change_percentage", T.DoubleType()),
    ("ath_date", T.StringType()),
    ("atl", T.DoubleType()),
    ("atl_change_percentage", T.DoubleType()),
    ("atl_date", T.StringType()),
    ("last_updated", T.StringType()),
]

MARKET_FIELDS: list[str] = [name for name, _ in MARKET_WIRE_FIELDS]

# Fields that take only JSON numbers.
NUMERIC_MESSAGE_FIELDS: list[str] = [name for name, t in MARKET_WIRE_FIELDS if isinstance(t, T.DoubleType)]

MARKET_WIRE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MARKET_WIRE_FIELDS])

# Fields stored as timestamps and fields narrowed to 32-bit floats on load.
DATE_FIELDS: list[str] = ["ath_date", "atl_date", "last_updated"]
NARROWED_FIELDS: list[str] = ["total_volume", "circulating_supply"]

# Columns a market load adds to the 22 fields.
DERIVED_FIELDS: list[str] = ["days_from_ath", "days_from_atl", "circulating_movement"]

# The 25 columns of a loaded market document, in order.
MARKET_DOCUMENT_FIELDS: list[str] = MARKET_FIELDS + DERIVED_FIELDS

# The API names the coin `id`; records and messages call it `gecko_id`.
API_ID_KEY = "id"

# Element schema of a /coins/markets response: the 22 fields with `id` in
# place of `gecko_id`, extra keys ignored.
MARKET_ELEMENT_SCHEMA = T.StructType(
    [T.StructField(API_ID_KEY if n == "gecko_id" else n, t, True) for n, t in MARKET_WIRE_FIELDS]
)

PLATFORMS_TYPE = T.MapType(T.StringType(), T.StringType(), True)

CATALOG_FIELDS: list[str] = ["gecko_id", "symbol", "name", "platforms"]

CATALOG_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("gecko_id", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("platforms", PLATFORMS_TYPE, True),
    ]
)

# Keys a /coins/list element must hold to be accepted, sorted ascending.
CATALOG_ELEMENT_KEYS: list[str] = ["id", "name", "platforms", "symbol"]

CATALOG_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField(API_ID_KEY, T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("platforms", PLATFORMS_TYPE, True),
    ]
)

# Columns of a message as the topic source delivers it.
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
