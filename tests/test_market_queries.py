"""Market jobs against plain-Python computations over the same tables."""

import math
import os
from datetime import timedelta

import pytest

import brute
from helpers import rows, same
from marketlane.plans import markets

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    decoded = brute.decoded_messages(os.path.join(folder, "market_messages.parquet"))
    snaps = brute.snapshots(decoded)
    return folder, decoded, snaps


def keyed(df, key):
    out = {}
    for r in rows(df):
        k = tuple(r[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = r
    return out


def check(expected: dict, actual: dict, columns, rel=1e-12):
    assert set(actual) == set(expected), (
        sorted(set(expected) - set(actual))[:5],
        sorted(set(actual) - set(expected))[:5],
    )
    bad = []
    for k, e in expected.items():
        for c in columns:
            if not same(e[c], actual[k][c], rel):
                bad.append((k, c, e[c], actual[k][c]))
    assert not bad, bad[:5]


def test_market_snapshots(spark, case):
    folder, _, snaps = case
    actual = keyed(markets.market_snapshots(spark, folder), ["gecko_id", "last_updated"])
    cols = ["current_price", "market_cap", "total_volume", "circulating_supply", "circulating_movement",
            "n_messages", "first_seen", "last_seen"]
    check(snaps, actual, cols)


def test_latest_market_per_coin(spark, case):
    folder, decoded, _ = case
    expected = {(k,): v for k, v in brute.latest_rows(decoded).items()}
    actual = keyed(markets.latest_market_per_coin(spark, folder), ["gecko_id"])
    check(expected, actual, ["last_updated", "current_price", "market_cap", "market_cap_rank", "total_volume",
                             "circulating_movement", "days_from_ath"])


def test_daily_ohlc_returns_and_volatility(spark, case):
    folder, _, snaps = case
    ohlc = brute.daily_ohlc(snaps)
    actual = keyed(markets.daily_ohlc(spark, folder), ["gecko_id", "day"])
    check(ohlc, actual, ["open", "high", "low", "close", "n_snapshots"])

    rets = brute.daily_returns(ohlc)
    check(rets, keyed(markets.daily_returns(spark, folder), ["gecko_id", "day"]), ["prev_day", "ret"])

    per_coin = {}
    for (coin, _), r in rets.items():
        per_coin.setdefault(coin, []).append(r["ret"])
    expected = {}
    for coin, xs in per_coin.items():
        if len(xs) < 2:
            continue
        mean = sum(xs) / len(xs)
        var = sum((x - mean) ** 2 for x in xs) / (len(xs) - 1)
        expected[(coin,)] = dict(n_returns=len(xs), mean_ret=mean, std_ret=math.sqrt(var))
    check(expected, keyed(markets.coin_volatility(spark, folder), ["gecko_id"]),
          ["n_returns", "mean_ret", "std_ret"], rel=1e-9)

    rolling = {}
    for (coin, day), r in ohlc.items():
        window = [o["close"] for (c, d), o in ohlc.items() if c == coin and day - timedelta(days=6) <= d <= day]
        rolling[(coin, day)] = dict(close=r["close"], avg_close_7d=sum(window) / len(window), n_days=len(window))
    check(rolling, keyed(markets.rolling_price_7d(spark, folder), ["gecko_id", "day"]),
          ["close", "avg_close_7d", "n_days"], rel=1e-9)


def test_daily_top_market_cap_and_dominance(spark, case):
    folder, _, snaps = case
    caps = brute.day_latest(snaps, "market_cap", brute.positive)
    per_day = {}
    for (day, coin), cap in caps.items():
        per_day.setdefault(day, []).append((-cap, coin))
    top, share = {}, {}
    for day, items in per_day.items():
        items.sort()
        for rank, (neg, coin) in enumerate(items[:10], 1):
            top[(day, rank)] = dict(gecko_id=coin, market_cap=-neg)
        total = sum(-n for n, _ in items)
        for neg, coin in items:
            share[(day, coin)] = dict(market_cap=-neg, share=-neg / total)
    check(top, keyed(markets.daily_top_market_cap(spark, folder), ["day", "rank"]), ["gecko_id", "market_cap"])
    check(share, keyed(markets.market_dominance(spark, folder), ["day", "gecko_id"]), ["market_cap", "share"],
          rel=1e-9)


def test_top_movers_daily(spark, case):
    folder, _, snaps = case
    changes = brute.day_latest(snaps, "price_change_percentage_24h", brute.not_nan)
    per_day = {}
    for (day, coin), chg in changes.items():
        per_day.setdefault(day, []).append((chg, coin))
    expected = {}
    for day, items in per_day.items():
        gain = sorted(items, key=lambda x: (-x[0], x[1]))[:5]
        lose = sorted(items, key=lambda x: (x[0], x[1]))[:5]
        for rank, (chg, coin) in enumerate(gain, 1):
            expected[(day, "gainer", rank)] = dict(gecko_id=coin, change_pct=chg)
        for rank, (chg, coin) in enumerate(lose, 1):
            expected[(day, "loser", rank)] = dict(gecko_id=coin, change_pct=chg)
    check(expected, keyed(markets.top_movers_daily(spark, folder), ["day", "direction", "rank"]),
          ["gecko_id", "change_pct"])


def test_observed_extremes_buckets_and_turnover(spark, case):
    folder, decoded, snaps = case
    per_coin = {}
    for (coin, lu), r in snaps.items():
        per_coin.setdefault(coin, []).append((lu, r))
    expected, turnover = {}, {}
    for coin, items in per_coin.items():
        valid = [(r["current_price"], lu) for lu, r in items if brute.valid_price(r["current_price"])]
        aths = [r["ath"] for _, r in items if brute.not_nan(r["ath"])]
        if valid:
            hi = max(p for p, _ in valid)
            lo = min(p for p, _ in valid)
            rep = max(aths) if aths else None
            expected[(coin,)] = dict(
                max_price=hi, max_at=min(t for p, t in valid if p == hi), min_price=lo,
                min_at=min(t for p, t in valid if p == lo), reported_ath=rep,
                ath_exceeded=None if rep is None else hi > rep)
        moves = [r["circulating_movement"] for _, r in items
                 if r["circulating_movement"] is not None and math.isfinite(r["circulating_movement"])]
        if moves:
            turnover[(coin,)] = dict(n_snapshots=len(moves), mean_movement=sum(moves) / len(moves),
                                     max_movement=max(moves))
    check(expected, keyed(markets.observed_extremes(spark, folder), ["gecko_id"]),
          ["max_price", "max_at", "min_price", "min_at", "reported_ath", "ath_exceeded"])
    check(turnover, keyed(markets.coin_turnover(spark, folder), ["gecko_id"]),
          ["n_snapshots", "mean_movement", "max_movement"], rel=1e-9)

    buckets = {}
    for r in brute.latest_rows(decoded).values():
        d = r["days_from_ath"]
        b = ("unknown" if d is None else "negative" if d < 0 else "0-30" if d <= 30 else "31-365" if d <= 365
             else "366-1095" if d <= 1095 else ">1095")
        buckets.setdefault((b,), dict(n_coins=0))[("n_coins")] += 1
    check(buckets, keyed(markets.ath_recency_buckets(spark, folder), ["bucket"]), ["n_coins"])


def test_sketches_within_their_bounds(spark, case):
    folder, decoded, snaps = case
    per_day = {}
    for r in decoded:
        if r["gecko_id"] is not None:
            per_day.setdefault(brute.utc_day(r["timestamp"]), set()).add(r["gecko_id"])
    days = {brute.utc_day(r["timestamp"]) for r in decoded}
    approx = keyed(markets.approx_distinct_coins_daily(spark, folder), ["day"])
    assert set(approx) == {(d,) for d in days}
    for (d,), r in approx.items():
        exact = len(per_day.get(d, ()))
        assert abs(r["approx_coins"] - exact) <= 0.05 * exact

    prices = {}
    for (coin, _), r in snaps.items():
        if brute.valid_price(r["current_price"]):
            prices.setdefault(coin, []).append(r["current_price"])
    quant = keyed(markets.approx_price_quantiles(spark, folder), ["gecko_id"])
    assert set(quant) == {(c,) for c in prices}
    for (coin,), r in quant.items():
        xs = sorted(prices[coin])
        n = len(xs)
        assert r["n_snapshots"] == n
        for q, col in [(0.5, "p50_price"), (0.95, "p95_price")]:
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and any(abs(k - target) <= slack for k in ranks), (coin, col)

    counts, totals = {}, {}
    for r in decoded:
        if r["gecko_id"] is None:
            continue
        d = brute.utc_day(r["timestamp"])
        totals[d] = totals.get(d, 0) + 1
        counts[(d, r["gecko_id"])] = counts.get((d, r["gecko_id"]), 0) + 1
    hitters = keyed(markets.heavy_hitter_coins(spark, folder), ["day", "gecko_id"])
    for (d, coin), n in counts.items():
        share = n / totals[d]
        if share >= 0.01:
            assert (d, coin) in hitters
        if (d, coin) in hitters:
            assert share >= 0.009
            assert abs(hitters[(d, coin)]["approx_count"] - n) <= 0.001 * totals[d]


def test_message_checks(spark, case):
    folder, decoded, snaps = case
    msgs = brute.distinct_by_id(decoded)

    late = {}
    for k, r in msgs.items():
        lu = r["last_updated"]
        if lu is not None and r["timestamp"] - lu > timedelta(hours=1):
            late[k] = dict(gecko_id=r["gecko_id"], last_updated=lu, timestamp=r["timestamp"],
                           lag_seconds=brute.floor_seconds(r["timestamp"], lu))
    check(late, keyed(markets.late_arrivals(spark, folder), ["partition", "offset"]),
          ["gecko_id", "last_updated", "timestamp", "lag_seconds"])

    gaps = {}
    for (p, o) in msgs:
        g = gaps.setdefault((p,), dict(min_offset=o, max_offset=o, offsets=set()))
        g["min_offset"], g["max_offset"] = min(g["min_offset"], o), max(g["max_offset"], o)
        g["offsets"].add(o)
    for g in gaps.values():
        g["n_offsets"] = len(g["offsets"])
        g["missing"] = g["max_offset"] - g["min_offset"] + 1 - g["n_offsets"]
    check(gaps, keyed(markets.offset_gaps(spark, folder), ["partition"]),
          ["min_offset", "max_offset", "n_offsets", "missing"])

    band, supply = {}, {}
    for (p, o), r in msgs.items():
        price, hi, lo = r["current_price"], r["high_24h"], r["low_24h"]
        if all(brute.not_nan(x) for x in (price, hi, lo)):
            for rule, bad in [("high_below_low", hi < lo), ("above_high", price > hi), ("below_low", price < lo)]:
                if bad:
                    band[(p, o, rule)] = dict(gecko_id=r["gecko_id"], current_price=price)
        c, t, m = r["circulating_supply"], r["total_supply"], r["max_supply"]
        rules = [
            ("circ_over_total", c is not None and t is not None and math.isfinite(c) and math.isfinite(t) and c > t),
            ("total_over_max", brute.not_nan(t) and brute.not_nan(m) and t > m),
            ("circ_infinite", c is not None and math.isinf(c)),
        ]
        for rule, bad in rules:
            if bad:
                supply[(p, o, rule)] = dict(gecko_id=r["gecko_id"], circulating_supply=c)
    check(band, keyed(markets.price_band_violations(spark, folder), ["partition", "offset", "rule"]),
          ["gecko_id", "current_price"])
    check(supply, keyed(markets.supply_anomalies(spark, folder), ["partition", "offset", "rule"]),
          ["gecko_id", "circulating_supply"])


def test_snapshot_checks(spark, case):
    folder, decoded, snaps = case
    mismatch = {}
    for (coin, lu), r in snaps.items():
        mc, s = r["market_cap"], r["circulating_supply"]
        if brute.valid_price(r["current_price"]) and brute.positive(mc) and s is not None and math.isfinite(s) \
                and s > 0:
            implied = r["current_price"] * s
            rel = abs(mc - implied) / mc
            if rel > 0.05:
                mismatch[(coin, lu)] = dict(market_cap=mc, implied_cap=implied, rel_diff=rel)
    check(mismatch, keyed(markets.market_cap_mismatch(spark, folder), ["gecko_id", "last_updated"]),
          ["market_cap", "implied_cap", "rel_diff"], rel=1e-9)

    per_coin = {}
    for (coin, lu), r in snaps.items():
        per_coin.setdefault(coin, []).append((lu, r))
    audit = {}
    for coin, items in per_coin.items():
        items.sort(key=lambda x: x[0])
        for lu, r in items:
            if not brute.valid_price(r["current_price"]) or r["price_change_24h"] is None:
                continue
            before = [(t, b) for t, b in items if t <= lu - timedelta(hours=24)]
            if not before:
                continue
            t, b = before[-1]
            if t < lu - timedelta(hours=25) or not brute.valid_price(b["current_price"]):
                continue
            computed = r["current_price"] - b["current_price"]
            audit[(coin, lu)] = dict(base_updated=t, reported=r["price_change_24h"], computed=computed,
                                     abs_diff=abs(r["price_change_24h"] - computed))
    check(audit, keyed(markets.price_change_audit(spark, folder), ["gecko_id", "last_updated"]),
          ["base_updated", "reported", "computed", "abs_diff"], rel=1e-9)

    stale, gaps = {}, {}
    carriers = {}
    for (p, o), r in brute.distinct_by_id(decoded).items():
        if r["gecko_id"] is not None and r["last_updated"] is not None:
            carriers.setdefault((r["gecko_id"], r["last_updated"]), []).append(r["timestamp"])
    for key, ts in carriers.items():
        if len(ts) >= 3:
            stale[key] = dict(n_messages=len(ts), span_seconds=brute.floor_seconds(max(ts), min(ts)))
    check(stale, keyed(markets.stale_snapshots(spark, folder), ["gecko_id", "last_updated"]),
          ["n_messages", "span_seconds"])
    times = {}
    for coin, lu in snaps:
        times.setdefault(coin, set()).add(lu)
    for coin, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if b - a > timedelta(hours=6):
                gaps[(coin, a)] = dict(gap_end=b, gap_seconds=brute.floor_seconds(b, a))
    check(gaps, keyed(markets.snapshot_gaps(spark, folder), ["gecko_id", "gap_start"]), ["gap_end", "gap_seconds"])


def test_ingest_lag_and_decode_failures(spark, case, data_dir):
    folder, decoded, _ = case
    msgs = brute.distinct_by_id(decoded)
    lags = {}
    for r in msgs.values():
        if r["last_updated"] is not None:
            lags.setdefault(brute.utc_day(r["timestamp"]), []).append(
                brute.floor_seconds(r["timestamp"], r["last_updated"]))
    expected = {
        (d,): dict(n_messages=len(xs), n_late=sum(x > 3600 for x in xs), max_lag=max(xs),
                   p50_lag=brute.nearest_rank(xs, 0.5), p95_lag=brute.nearest_rank(xs, 0.95))
        for d, xs in lags.items()
    }
    check(expected, keyed(markets.ingest_lag_daily(spark, folder), ["day"]),
          ["n_messages", "n_late", "max_lag", "p50_lag", "p95_lag"])

    raw = {}
    for m in brute.read_rows(os.path.join(folder, "market_messages.parquet")):
        raw.setdefault((m["partition"], m["offset"]), m)
    fail = {}
    for (p, o), m in raw.items():
        g = fail.setdefault((p, brute.utc_day(m["timestamp"])), dict(n_messages=0, n_bad=0))
        g["n_messages"] += 1
        g["n_bad"] += brute.parse_object(m["value"]) is None
    for g in fail.values():
        g["bad_share"] = g["n_bad"] / g["n_messages"]
    check(fail, keyed(markets.decode_failure_rate(spark, folder), ["partition", "day"]),
          ["n_messages", "n_bad", "bad_share"])


def test_market_preview_takes_first_distinct_messages(spark, case):
    folder, decoded, _ = case
    msgs = brute.distinct_by_id(decoded)
    first = sorted(msgs)[:5]
    expected = {k: msgs[k] for k in first}
    check(expected, keyed(markets.market_preview(spark, folder), ["partition", "offset"]),
          ["gecko_id", "current_price", "last_updated", "circulating_movement"])


def test_market_validate(spark, case):
    folder, _, _ = case
    names = [n for n, _ in brute.MARKET_TYPES]
    expected = {}
    for m in brute.read_rows(os.path.join(folder, "market_messages.parquet")):
        key = (m["partition"], m["offset"])
        obj = brute.parse_object(m["value"])
        if obj is None:
            reasons = ["bad_json"]
        else:
            row = brute.decode_market(m["value"])
            price, supply = row["current_price"], row["circulating_supply"]
            checks = {
                "unknown_key": any(k not in names for k in obj),
                "type_mismatch": any(obj.get(n) is not None and row[n] is None for n in names),
                "no_id": row["gecko_id"] is None,
                "bad_last_updated": row["last_updated"] is None,
                "bad_price": not brute.valid_price(price),
                "bad_supply": supply is None or supply <= 0 or math.isinf(supply),
            }
            reasons = sorted(k for k, v in checks.items() if v)
        if reasons:
            expected[key] = dict(gecko_id=None if obj is None else brute.typed(obj.get("gecko_id"), "string"),
                                 reasons=reasons)
    check(expected, keyed(markets.market_validate(spark, folder), ["partition", "offset"]), ["gecko_id", "reasons"])


@pytest.mark.parametrize("block_size", [4, 256])
def test_return_correlation_matches_pairwise_pearson(spark, case, block_size):
    from marketlane.operators import correlation, daily

    folder, _, snaps = case
    rets = brute.daily_returns(brute.daily_ohlc(snaps))
    series = {}
    for (coin, day), r in rets.items():
        series.setdefault(coin, {})[day] = r["ret"]
    expected = {}
    coins = sorted(series)
    for i, a in enumerate(coins):
        for b in coins[i + 1:]:
            days = sorted(set(series[a]) & set(series[b]))
            if len(days) < 20:
                continue
            xs = [series[a][d] for d in days]
            ys = [series[b][d] for d in days]
            if max(xs) == min(xs) or max(ys) == min(ys):
                c = None
            else:
                mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
                cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
                c = cov / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
            expected[(a, b)] = dict(n_days=len(days), corr=c)
    job = correlation.return_correlation(
        daily.daily_returns(daily.daily_ohlc(markets.snapshot_rows(spark, folder))), block_size=block_size
    )
    check(expected, keyed(job, ["gecko_id_a", "gecko_id_b"]), ["n_days", "corr"], rel=1e-9)
