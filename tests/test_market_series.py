"""Hourly prices, the market index and as-of catalog entries against plain Python."""

import math
import os
from datetime import datetime, timedelta, timezone

import pytest

import brute
from helpers import rows
from marketlane.operators import series
from marketlane.plans import catalog, markets
from test_market_queries import check, keyed

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, brute.snapshots(brute.decoded_messages(os.path.join(folder, "market_messages.parquet")))


def test_hourly_prices(spark, case):
    folder, snaps = case
    coins: dict = {}
    for (coin, at), r in snaps.items():
        if brute.valid_price(r["current_price"]):
            coins.setdefault(coin, []).append((at, r["current_price"]))
    expected = {}
    for coin, quotes in coins.items():
        quotes.sort()
        hour = quotes[0][0].replace(minute=0, second=0, microsecond=0)
        i = 0
        while hour <= quotes[-1][0]:
            while i + 1 < len(quotes) and quotes[i + 1][0] < hour + HOUR:
                i += 1
            at, price = quotes[i]
            if hour + HOUR - at <= 24 * HOUR:
                expected[coin, hour] = dict(price=price, quoted_at=at, carried=at < hour)
            hour += HOUR
    check(expected, keyed(markets.hourly_prices(spark, folder), ["gecko_id", "hour"]), ["price", "quoted_at", "carried"])


def test_market_index_daily(spark, case):
    folder, snaps = case
    closes = {k: r["close"] for k, r in brute.daily_ohlc(snaps).items() if not math.isinf(r["close"])}
    caps = {k: v for k, v in brute.day_latest(snaps, "market_cap", brute.positive).items() if not math.isinf(v)}
    days = sorted({d for _, d in closes})
    expected, level = {}, 1000.0
    for i, day in enumerate(days):
        moves = []
        for coin in {c for c, d in closes if d == day} if i else ():
            before = days[i - 1]
            if (coin, before) in closes and (before, coin) in caps:
                moves.append((caps[before, coin], closes[coin, day] / closes[coin, before]))
        ret = sum(w * m for w, m in moves) / sum(w for w, _ in moves) - 1 if moves else 0.0
        level *= 1 + ret
        expected[(day,)] = dict(n_coins=len(moves), growth=1 + ret if i else None, level=level)
    actual = keyed(markets.market_index_daily(spark, folder), ["day"])
    for r in actual.values():
        r["growth"] = None if r["ret"] is None else 1 + r["ret"]
    check(expected, actual, ["n_coins", "growth", "level"], rel=1e-9)


def test_market_catalog_asof(spark, case):
    folder, snaps = case
    versions: dict = {}
    for v in rows(catalog.catalog_history(spark, folder)):
        versions.setdefault(v["gecko_id"], []).append(v)
    expected = {}
    for (coin, at), r in snaps.items():
        day = brute.utc_day(at)
        found = [
            v for v in versions.get(coin, ()) if v["valid_from"] <= day and (v["valid_to"] is None or day < v["valid_to"])
        ]
        v = found[0] if found else dict(valid_from=None, symbol=None, name=None, platforms=None)
        expected[coin, at] = dict(
            current_price=r["current_price"], market_cap=r["market_cap"], valid_from=v["valid_from"],
            catalog_symbol=v["symbol"], catalog_name=v["name"], platforms=v["platforms"])
    actual = keyed(catalog.market_catalog_asof(spark, folder), ["gecko_id", "last_updated"])
    check(expected, actual, list(next(iter(expected.values()))))


def test_series_of_no_snapshots_are_empty(spark):
    none = spark.createDataFrame([], "gecko_id string, last_updated timestamp, current_price double, market_cap double")
    assert series.hourly_prices(none).count() == 0
    assert series.market_index_daily(none).count() == 0


def test_a_long_gap_interrupts_the_series(spark):
    start = datetime(2026, 3, 1, 10, 30, tzinfo=timezone.utc)
    made = [("a", start, 1.0, 5.0), ("a", start + 40 * HOUR, 2.0, None)]
    df = spark.createDataFrame(made, "gecko_id string, last_updated timestamp, current_price double, market_cap double")
    hours = sorted((r["hour"], r["carried"]) for r in rows(series.hourly_prices(df)))
    first = start.replace(minute=0)
    assert hours == [(first, False), *((first + i * HOUR, True) for i in range(1, 24)), (first + 40 * HOUR, False)]
