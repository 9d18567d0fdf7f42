"""Column expressions: decoding, time, measures, encoding and URLs.

Every function here builds a `Column` from built-in Spark expressions, so it
stays inside whole-stage code generation and runs on the executors.
"""

from marketlane.functions.encode import encode_json_value
from marketlane.functions.jsontext import is_json_array, is_json_object, payload_text
from marketlane.functions.measures import (
    circulating_movement,
    days_between,
    is_valid_price,
    narrow_float,
    null_if_zero,
)
from marketlane.functions.timeparse import parse_utc_timestamp, utc_date, utc_day_number

__all__ = [
    "circulating_movement",
    "days_between",
    "encode_json_value",
    "is_json_array",
    "is_json_object",
    "is_valid_price",
    "narrow_float",
    "null_if_zero",
    "parse_utc_timestamp",
    "payload_text",
    "utc_date",
    "utc_day_number",
]
