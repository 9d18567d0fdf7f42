"""Plain-Python statements of what the jobs compute, row by row.

They read the same Parquet tables with pyarrow and follow the documented
rules one message at a time, with no Spark involved, so the Spark jobs can be
checked against an independent implementation.
"""

from __future__ import annotations

import json
import math
import re
import struct
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

MARKET_TYPES = [
    ("gecko_id", "string"),
    ("symbol", "string"),
    ("name", "string"),
    ("current_price", "double"),
    ("market_cap", "double"),
    ("market_cap_rank", "int"),
    ("fully_diluted_valuation", "double"),
    ("total_volume", "double"),
    ("high_24h", "double"),
    ("low_24h", "double"),
    ("price_change_24h", "double"),
    ("price_change_percentage_24h", "double"),
    ("circulating_supply", "double"),
    ("total_supply", "double"),
    ("max_supply", "double"),
    ("ath", "double"),
    ("ath_change_percentage", "double"),
    ("ath_date", "string"),
    ("atl", "double"),
    ("atl_change_percentage", "double"),
    ("atl_date", "string"),
    ("last_updated", "string"),
]

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_object(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def typed(value, kind: str):
    if value is None:
        return None
    if kind == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if kind == "int":
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        return value if -(2**31) <= value < 2**31 else None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return None


_ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:?\d{2})?)?$"
)


def parse_iso(text):
    """ISO text to an aware UTC datetime (microseconds), or None."""
    if not isinstance(text, str):
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    if zone is not None and hh is None:
        return None
    try:
        micros = int((frac or "0").ljust(6, "0")[:6])
        dt = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micros, tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        offset = timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
        dt = dt - sign * offset
    return dt


def narrow(x):
    if x is None:
        return None
    if math.isnan(x) or math.isinf(x):
        return x
    try:
        return struct.unpack("f", struct.pack("f", x))[0]
    except OverflowError:
        return math.inf if x > 0 else -math.inf


def day_number(dt: datetime) -> int:
    return (dt - EPOCH) // timedelta(days=1)


def decode_market(value: bytes | None) -> dict:
    obj = parse_object(value) or {}
    row = {name: typed(obj.get(name), kind) for name, kind in MARKET_TYPES}
    for name in ("ath_date", "atl_date", "last_updated"):
        row[name] = parse_iso(row[name])
    row["total_volume"] = narrow(row["total_volume"])
    row["circulating_supply"] = narrow(row["circulating_supply"])
    lu = row["last_updated"]
    row["days_from_ath"] = None if lu is None or row["ath_date"] is None else day_number(lu) - day_number(row["ath_date"])
    row["days_from_atl"] = None if lu is None or row["atl_date"] is None else day_number(lu) - day_number(row["atl_date"])
    v, p, s = row["total_volume"], row["current_price"], row["circulating_supply"]
    if v is None or p is None or s is None or p == 0 or s == 0:
        row["circulating_movement"] = None
    else:
        row["circulating_movement"] = ((v / p) / s) * 100
    return row


def decoded_messages(path: str) -> list[dict]:
    out = []
    for msg in read_rows(path):
        row = decode_market(msg["value"])
        row.update(partition=msg["partition"], offset=msg["offset"], timestamp=msg["timestamp"])
        out.append(row)
    return out


def snapshots(decoded: list[dict]) -> dict:
    """(gecko_id, last_updated) -> chosen row plus n_messages, first/last seen."""
    out: dict = {}
    for r in decoded:
        if r["gecko_id"] is None or r["last_updated"] is None:
            continue
        key = (r["gecko_id"], r["last_updated"])
        order = (r["timestamp"], r["partition"], r["offset"])
        cur = out.get(key)
        if cur is None:
            out[key] = dict(r, _order=order, n_messages=1, first_seen=r["timestamp"], last_seen=r["timestamp"])
            continue
        cur["n_messages"] += 1
        cur["first_seen"] = min(cur["first_seen"], r["timestamp"])
        cur["last_seen"] = max(cur["last_seen"], r["timestamp"])
        if order < cur["_order"]:
            keep = {k: cur[k] for k in ("n_messages", "first_seen", "last_seen")}
            out[key] = dict(r, _order=order, **keep)
    return out


def valid_price(p) -> bool:
    return p is not None and not math.isnan(p) and p > 0


def daily_ohlc(snaps: dict) -> dict:
    days: dict = {}
    for (coin, lu), r in snaps.items():
        p = r["current_price"]
        if not valid_price(p):
            continue
        key = (coin, lu.date())
        days.setdefault(key, []).append((lu, p))
    out = {}
    for key, pts in days.items():
        pts.sort()
        prices = [p for _, p in pts]
        out[key] = dict(open=pts[0][1], high=max(prices), low=min(prices), close=pts[-1][1], n_snapshots=len(pts))
    return out


def as_date(d) -> date:
    return d if isinstance(d, date) and not isinstance(d, datetime) else d.date()


def utc_day(ts: datetime) -> date:
    return ts.astimezone(timezone.utc).date()


def distinct_by_id(decoded: list[dict]) -> dict:
    out = {}
    for r in decoded:
        out.setdefault((r["partition"], r["offset"]), r)
    return out


def floor_seconds(later: datetime, earlier: datetime) -> int:
    micros = (later - earlier) // timedelta(microseconds=1)
    return micros // 1_000_000


def nearest_rank(values: list, q: float):
    values = sorted(values)
    k = math.ceil(q * len(values))
    return values[max(k, 1) - 1]


def latest_rows(decoded: list[dict]) -> dict:
    out: dict = {}
    for r in decoded:
        if r["gecko_id"] is None or r["last_updated"] is None:
            continue
        order = (r["last_updated"], r["timestamp"], r["partition"], r["offset"])
        cur = out.get(r["gecko_id"])
        if cur is None or order > cur[0]:
            out[r["gecko_id"]] = (order, r)
    return {k: v[1] for k, v in out.items()}


def day_latest(snaps: dict, column: str, ok) -> dict:
    """(day, coin) -> column of the coin's latest snapshot that day where ok(value)."""
    best: dict = {}
    for (coin, lu), r in snaps.items():
        v = r[column]
        if not ok(v):
            continue
        key = (utc_day(lu), coin)
        if key not in best or lu > best[key][0]:
            best[key] = (lu, v)
    return {k: v[1] for k, v in best.items()}


def positive(v) -> bool:
    return v is not None and not math.isnan(v) and v > 0


def not_nan(v) -> bool:
    return v is not None and not math.isnan(v)


def daily_returns(ohlc: dict) -> dict:
    per_coin: dict = {}
    for (coin, day), r in ohlc.items():
        per_coin.setdefault(coin, []).append((day, r["close"]))
    out = {}
    for coin, pts in per_coin.items():
        pts.sort()
        for (d0, c0), (d1, c1) in zip(pts, pts[1:]):
            out[(coin, d1)] = dict(prev_day=d0, ret=c1 / c0 - 1)
    return out


def catalog_decode(value: bytes | None) -> dict:
    obj = parse_object(value) or {}
    row = {k: typed(obj.get(k), "string") for k in ("gecko_id", "symbol", "name")}
    p = obj.get("platforms")
    if isinstance(p, dict):
        row["platforms"] = {k: typed(v, "string") if not isinstance(v, (dict, list)) else json.dumps(v) for k, v in p.items()}
    else:
        row["platforms"] = None
    return row


def catalog_entries(path: str):
    """(coin, crawl_day) -> entry, and the sorted crawl days."""
    msgs = read_rows(path)
    days = sorted({utc_day(m["timestamp"]) for m in msgs})
    best: dict = {}
    for m in msgs:
        row = catalog_decode(m["value"])
        if row["gecko_id"] is None:
            continue
        key = (row["gecko_id"], utc_day(m["timestamp"]))
        order = (m["timestamp"], m["offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return {k: v[1] for k, v in best.items()}, days


def catalog_latest(path: str) -> dict:
    entries, days = catalog_entries(path)
    out: dict = {}
    for (coin, day), row in entries.items():
        cur = out.setdefault(coin, dict(first_seen=day, last_seen=day, row=row))
        cur["first_seen"] = min(cur["first_seen"], day)
        if day >= cur["last_seen"]:
            cur["last_seen"], cur["row"] = day, row
    result = {}
    for coin, v in out.items():
        result[coin] = dict(v["row"], first_seen=v["first_seen"], last_seen=v["last_seen"], listed=v["last_seen"] == days[-1])
    return result
