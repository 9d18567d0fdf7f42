"""Edge cases of decoding, dates, measures, batching and responses on small
rows built here. All coin names, ids and prices below are made up for the tests."""

import json
import math
from datetime import datetime, timezone

import pytest

from helpers import rows
from marketlane.functions import circulating_movement, days_between, narrow_float, parse_utc_timestamp
from marketlane.operators.decode import decode_catalog, decode_markets
from marketlane.schemas import MARKET_DOCUMENT_FIELDS


def messages(spark, texts):
    data = [(None if t is None else t.encode("utf-8"), 0, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "value binary, partition int, offset bigint")


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_undecodable_payloads_give_all_null_rows(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ['{"gecko_id": "x", "symbol": ', "upstream timeout", "", None, "null", "{}", "[]", '[{"gecko_id": "a"}]']
        out = rows(decode_markets(messages(spark, texts), keep=["offset"]))
        assert len(out) == len(texts)
        for r in out:
            assert all(r[c] is None for c in MARKET_DOCUMENT_FIELDS), r
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_field_typing_rules(spark):
    texts = [
        json.dumps({"gecko_id": "coin-a", "current_price": 3, "market_cap_rank": 7, "symbol": "AbC "}),
        '{"gecko_id": "coin-b", "current_price": "1.5", "market_cap": 10.0}',
        '{"gecko_id": "coin-c", "market_cap_rank": 2.0, "market_cap": 5}',
        '{"gecko_id": "coin-d", "market_cap_rank": 3000000000, "high_24h": NaN}',
        '{"gecko_id": "coin-e", "Current_Price": 9, "extra": [1, 2], "symbol": 7}',
        '{"gecko_id": "coin-f", "current_price": "NaN", "high_24h": "Infinity", "low_24h": -Infinity}',
    ]
    out = {r["gecko_id"]: r for r in rows(decode_markets(messages(spark, texts)))}
    assert out["coin-a"]["current_price"] == 3.0 and out["coin-a"]["market_cap_rank"] == 7
    assert out["coin-a"]["symbol"] == "AbC "
    assert out["coin-b"]["current_price"] is None and out["coin-b"]["market_cap"] == 10.0
    assert out["coin-c"]["market_cap_rank"] is None and out["coin-c"]["market_cap"] == 5.0
    assert out["coin-d"]["market_cap_rank"] is None and math.isnan(out["coin-d"]["high_24h"])
    assert out["coin-e"]["current_price"] is None and out["coin-e"]["symbol"] == "7"
    # Quoted non-finite strings are not numbers; bare ones are.
    assert out["coin-f"]["current_price"] is None and out["coin-f"]["high_24h"] is None
    assert out["coin-f"]["low_24h"] == float("-inf")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_dates_are_session_zone_independent(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        cases = [
            ("2021-11-10T14:24:11.849Z", utc(2021, 11, 10, 14, 24, 11, 849000)),
            ("2024-01-01T01:00:00+02:00", utc(2023, 12, 31, 23, 0, 0)),
            ("2024-01-01", utc(2024, 1, 1)),
            ("2024-01-01T10:00:00", utc(2024, 1, 1, 10)),
            ("2024-02-30T00:00:00Z", None),
            ("junk", None),
            ("n/a", None),
            ("", None),
        ]
        df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
        got = [r["ts"] for r in rows(df.select(parse_utc_timestamp("t").alias("ts")))]
        assert got == [e for _, e in cases]

        pair = spark.createDataFrame([("2024-01-02T00:00:01Z", "2024-01-01T23:59:59Z")], "a string, b string")
        a, b = parse_utc_timestamp("a"), parse_utc_timestamp("b")
        r = pair.select(days_between(a, b).alias("fwd"), days_between(b, a).alias("back")).first()
        assert (r.fwd, r.back) == (1, -1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_circulating_movement_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cases = [
            (50.0, 1000.0, 400.0, 5.0),
            (-50.0, 1000.0, 400.0, -5.0),
            (50.0, 0.0, 400.0, 0.0),
            (0.0, 1000.0, 400.0, None),
            (None, 1000.0, 400.0, None),
            (50.0, 1000.0, 0.0, None),
            (50.0, 1000.0, None, None),
            (50.0, None, 400.0, None),
            (1.0, 16777217.0, 100.0, 16777216.0),
            (42000.5, 25000000001.0, 19600001.0, 3.036892841654703),
            (1.0, 5.0, 1e39, 0.0),
        ]
        df = spark.createDataFrame(cases, "p double, v double, s double, expected double")
        out = df.select(
            circulating_movement(narrow_float("v"), "p", narrow_float("s")).alias("m"), "expected"
        ).collect()
        for r, case in zip(out, cases):
            if case[3] is None:
                assert r.m is None, case
            else:
                assert math.isclose(r.m, case[3], rel_tol=1e-12), (case, r.m)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_catalog_platform_maps_are_kept_whole(spark):
    texts = [
        '{"gecko_id": "coin-a", "platforms": {}}',
        '{"gecko_id": "coin-b", "platforms": {"": "", "chain-e": null}}',
        '{"gecko_id": "coin-c", "platforms": null}',
        '{"gecko_id": "coin-d", "platforms": ["not", "a", "map"]}',
        '{"gecko_id": "coin-e", "symbol": " Padded ", "platforms": {"chain-a": "0xAb"}}',
    ]
    out = {r["gecko_id"]: r for r in rows(decode_catalog(messages(spark, texts)))}
    assert out["coin-a"]["platforms"] == {}
    assert out["coin-b"]["platforms"] == {"": "", "chain-e": None}
    assert out["coin-c"]["platforms"] is None
    assert out["coin-d"]["platforms"] is None
    assert out["coin-e"]["symbol"] == " Padded "


def catalog_response(spark, n, base="https://api.example.test/api/v3"):
    body = json.dumps([{"id": f"coin-{i:04d}", "symbol": "s", "name": "n", "platforms": {}} for i in range(n)])
    return spark.createDataFrame(
        [(1, f"{base}/coins/list?include_platform=true", 200, body.encode(), None, utc(2026, 3, 1))],
        "request_id bigint, url string, status int, body binary, error string, fetched_at timestamp",
    )


def test_decoding_keeps_row_count_and_order_free_results(spark):
    texts = [json.dumps({"gecko_id": f"coin-{i}", "current_price": i}) for i in range(50)] + ["junk"] * 5
    df = messages(spark, texts)
    a = decode_markets(df.repartition(7), keep=["offset"])
    b = decode_markets(df.coalesce(1), keep=["offset"])
    assert a.count() == len(texts)
    assert a.exceptAll(b).count() == 0
