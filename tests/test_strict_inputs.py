"""Payloads, bodies and topics at the edge of what the jobs accept. All made up for the tests."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlane.functions import parse_utc_timestamp
from marketlane.operators import quality
from marketlane.operators.decode import decode_catalog, decode_markets
from marketlane.plans import loads, markets, models
from marketlane.schemas import MARKET_FIELDS, TOPIC_MESSAGE_SCHEMA
from marketlane.streaming import loads as streams


def topic(spark, values):
    start = dt.datetime(2026, 5, 1)
    rows = [(None, v.encode(), "markets", 0, i, start + dt.timedelta(hours=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)


def snapshot(coin, hour, **fields):
    at = dt.datetime(2026, 5, 1) + dt.timedelta(hours=hour)
    known = {"gecko_id": coin, "symbol": coin[:3], "name": coin, "current_price": 2.0 + hour % 5, "market_cap": 100.0}
    known |= {"total_volume": 50.0 + hour, "circulating_supply": 10.0, "last_updated": at.isoformat() + "Z"}
    return json.dumps({name: None for name in MARKET_FIELDS} | known | fields)


@pytest.fixture
def landed(spark):
    """Write a markets topic as a folder of several part files."""

    def write(values, files=3):
        folder = tempfile.mkdtemp(prefix="landed-")
        topic(spark, values).repartition(files).write.parquet(os.path.join(folder, "market_messages.parquet"))
        return folder

    return write


# An object followed or broken by something else, or no object at all.
NOT_ONE_OBJECT = [
    '{"gecko_id":"a"} junk', '{"gecko_id":"a"}{"gecko_id":"b"}', "{'gecko_id':'a'}", '{"gecko_id":"a"},{}', "[]", "", "null", "7",
    '{"gecko_id":"a"}}', '{"gecko_id":"a"}} junk', '{"gecko_id":"a"},"x":1', '7,"v":{"gecko_id":"a"}', '{"gecko_id":"a"}]',
    '{"gecko_id":"a"},{"_end_of_text":"1"}]', '{"gecko_id":"a"}],[{}', '{"gecko_id":"a"', '{"gecko_id":"a"},', '"{}"',
]


def test_only_one_json_object_decodes(spark):
    messages = topic(spark, [*NOT_ONE_OBJECT, ' {"gecko_id":"a","_end_of_text":"x"}\n']).coalesce(1)
    for decode in (decode_markets, decode_catalog):
        *broken, whole = decode(messages, keep=["offset"]).orderBy("offset").collect()
        assert [r["offset"] for r in broken if any(v is not None for v in r[1:])] == []
        assert whole["gecko_id"] == "a"
    reasons = {r["offset"]: r["reasons"] for r in quality.market_validate(messages).collect()}
    assert [reasons.pop(i) for i in range(len(NOT_ONE_OBJECT))] == [["bad_json"]] * len(NOT_ONE_OBJECT)
    assert [r != ["bad_json"] for r in reasons.values()] == [True]


def test_values_of_another_kind_null_their_field_only(spark):
    payload = '{"gecko_id":["a"],"symbol":{"s":1},"name":"[n]","current_price":NaN,"ath":"NaN","atl":"Infinity","low_24h":{"current_price":"NaN"},"high_24h":3}'
    row = decode_markets(topic(spark, [payload])).first()
    assert (row["gecko_id"], row["symbol"], row["name"]) == (None, None, "[n]")
    assert math.isnan(row["current_price"])
    assert (row["ath"], row["atl"], row["low_24h"], row["high_24h"]) == (None, None, None, 3.0)


def test_short_iso_times(spark):
    texts = ["2024-01-02T03:04Z", "2024-01-02T03:04:05+02", "2024-01-02T03:04", "2024-01-02T03:04+02:00", "2024-01-02T03", "2024-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_utc_timestamp("t")).alias("m"))
    hour = 3_600_000_000
    base = 1704164640_000_000  # 2024-01-02T03:04Z
    assert [r["m"] for r in df.collect()] == [base, base + 5_000_000 - 2 * hour, base, base - 2 * hour, None, None]


def landed_responses(spark, path, bodies):
    url = f"https://api.example.org{path}"
    rows = [(i, url, 200, b.encode(), None, dt.datetime(2026, 5, 1)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, url string, status int, body binary, error string, fetched_at timestamp")


def test_streams_read_topics_of_many_files(spark, landed):
    folder = landed([snapshot(coin, hour) for hour in range(30) for coin in ("one", "two")])
    key = ["gecko_id", "last_updated"]
    expected = sorted(map(tuple, markets.market_etl(spark, folder).select(*key).collect()))
    assert sorted(map(tuple, streams.market_stream_load(spark, folder).select(*key).collect())) == expected
    assert streams.market_stream_dedupe(spark, folder).count() == 60
    latest = {r["gecko_id"]: r["current_price"] for r in streams.coin_latest_stream(spark, folder).collect()}
    assert latest == {"one": 6.0, "two": 6.0}


TOPICS = {
    "empty": [],
    "clean": [snapshot("one", h) for h in range(4)],
    "infinite volume": [snapshot(c, 24 * d, total_volume=1e39 if d == 3 else 5.0) for c in ("one", "two") for d in range(9)],
}


@pytest.mark.parametrize("values", TOPICS.values(), ids=TOPICS)
def test_jobs_on_unusual_topics(spark, landed, values):
    folder = landed(values, files=1)
    assert loads.market_validate(spark, folder).count() <= len(values)
    assert loads.market_incremental_load(spark, folder).count() == len(values)
    assert loads.market_history_export(spark, folder).count() == len(values)
    if values:
        coins = len({json.loads(v)["gecko_id"] for v in values})
        forecast = models.price_forecast(spark, folder).collect()
        assert len(forecast) == coins and all(math.isfinite(r["forecast_close"]) for r in forecast)
        assert models.coin_clusters(spark, folder).count() == coins
