"""Catalog jobs against plain-Python computations over the same tables."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

import brute
from marketlane.plans import catalog
from marketlane.schemas import TOPIC_MESSAGE_SCHEMA
from test_market_queries import check, keyed

SCALES = ["sf0.01", "odd", "sf0.1"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    path = os.path.join(folder, "catalog_messages.parquet")
    return folder, path


def sig(row):
    p = row["platforms"]
    return (row["symbol"], row["name"], None if p is None else json.dumps(sorted(p.items(), key=lambda x: (x[0], x[1] is None, x[1]))))


def test_catalog_latest_and_platforms(spark, case):
    folder, path = case
    latest = brute.catalog_latest(path)
    expected = {(k,): v for k, v in latest.items()}
    actual = keyed(catalog.catalog_latest(spark, folder), ["gecko_id"])
    check(expected, actual, ["symbol", "name", "platforms", "first_seen", "last_seen", "listed"])

    plats = {}
    for coin, r in latest.items():
        for chain, addr in (r["platforms"] or {}).items():
            plats[(coin, chain)] = dict(address=addr)
    check(plats, keyed(catalog.catalog_platforms(spark, folder), ["gecko_id", "chain"]), ["address"])

    chains, groups = {}, {}
    for (coin, chain), r in plats.items():
        addr = r["address"]
        if chain == "" or addr is None or addr == "":
            continue
        chains.setdefault(chain, set()).add(coin)
        norm = addr.lower() if addr[:2] in ("0x", "0X") else addr
        groups.setdefault((chain, norm), set()).add(coin)
    check({(c,): dict(n_coins=len(s)) for c, s in chains.items()},
          keyed(catalog.chain_coin_counts(spark, folder), ["chain"]), ["n_coins"])
    shared = {k: dict(n_coins=len(s), gecko_ids=sorted(s)) for k, s in groups.items() if len(s) >= 2}
    check(shared, keyed(catalog.shared_contract_addresses(spark, folder), ["chain", "address"]),
          ["n_coins", "gecko_ids"])

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        for m in members:
            parent.setdefault(m, m)
        ms = sorted(members)
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in comps.values():
        root = min(nodes)
        for n in nodes:
            expected[(n,)] = dict(component=root, component_size=len(nodes))
    check(expected, keyed(catalog.contract_address_components(spark, folder), ["gecko_id"]),
          ["component", "component_size"])

    symbols = {}
    for coin, r in latest.items():
        if r["symbol"] is not None:
            symbols.setdefault(r["symbol"].strip().lower(), set()).add(coin)
    collisions = {(s,): dict(n_coins=len(c), gecko_ids=sorted(c)) for s, c in symbols.items() if len(c) >= 2}
    check(collisions, keyed(catalog.symbol_collisions(spark, folder), ["symbol_norm"]), ["n_coins", "gecko_ids"])


def test_catalog_history_and_changes(spark, case):
    folder, path = case
    entries, days = brute.catalog_entries(path)
    index = {d: i for i, d in enumerate(days)}
    coins = {c for c, _ in entries}
    history, changes = {}, {}
    for coin in coins:
        run_start, run_sig = None, None
        for i, d in enumerate(days):
            e = entries.get((coin, d))
            s = sig(e) if e else None
            if run_start is not None and (e is None or s != run_sig):
                history[(coin, run_start)]["valid_to"] = d
                run_start = None
            if e is not None and run_start is None:
                run_start, run_sig = d, s
                history[(coin, d)] = dict(valid_to=None, symbol=e["symbol"], name=e["name"], platforms=e["platforms"])
            if i == 0:
                continue
            prev = entries.get((coin, days[i - 1]))
            if e and not prev:
                changes[(d, coin, "added")] = dict(old_value=None, new_value=None)
            if prev and not e:
                changes[(d, coin, "removed")] = dict(old_value=None, new_value=None)
            if e and prev:
                for field in ("symbol", "name"):
                    if e[field] != prev[field]:
                        changes[(d, coin, field)] = dict(old_value=prev[field], new_value=e[field])
                if sig(e)[2] != sig(prev)[2]:
                    changes[(d, coin, "platforms")] = dict(old_value=None, new_value=None)
    assert index
    check(history, keyed(catalog.catalog_history(spark, folder), ["gecko_id", "valid_from"]),
          ["valid_to", "symbol", "name", "platforms"])
    check(changes, keyed(catalog.catalog_changes(spark, folder), ["crawl_day", "gecko_id", "change"]),
          ["old_value", "new_value"])


def test_catalog_against_markets(spark, case):
    folder, path = case
    if folder.endswith("sf0.1"):
        pytest.skip("market side covered at smaller scales")
    decoded = brute.decoded_messages(os.path.join(folder, "market_messages.parquet"))
    latest_cat = brute.catalog_latest(path)
    latest_mkt = brute.latest_rows(decoded)
    enrich, mismatch = {}, {}
    for coin, m in latest_mkt.items():
        c = latest_cat.get(coin)
        p = c["platforms"] if c else None
        enrich[(coin,)] = dict(
            last_updated=m["last_updated"], current_price=m["current_price"], market_cap=m["market_cap"],
            in_catalog=c is not None, catalog_symbol=c and c["symbol"], catalog_name=c and c["name"],
            n_platforms=None if p is None else len(p), chains=None if p is None else sorted(k for k in p if k != ""))
        if c:
            if m["symbol"] is not None and c["symbol"] is not None and \
                    m["symbol"].strip().lower() != c["symbol"].strip().lower():
                mismatch[(coin, "symbol")] = dict(market_value=m["symbol"], catalog_value=c["symbol"])
            if m["name"] is not None and c["name"] is not None and m["name"].strip() != c["name"].strip():
                mismatch[(coin, "name")] = dict(market_value=m["name"], catalog_value=c["name"])
    check(enrich, keyed(catalog.catalog_market_enrich(spark, folder), ["gecko_id"]),
          ["last_updated", "current_price", "market_cap", "in_catalog", "catalog_symbol", "catalog_name",
           "n_platforms", "chains"])
    check(mismatch, keyed(catalog.catalog_market_mismatch(spark, folder), ["gecko_id", "field"]),
          ["market_value", "catalog_value"])

    ids = {brute.catalog_decode(m["value"])["gecko_id"] for m in brute.read_rows(path)} - {None}
    listed = sorted((r["partition"], r["offset"]) for r in decoded if r["gecko_id"] in ids)
    got = sorted((r.partition, r.offset) for r in catalog.market_lookup_listed(spark, folder).collect())
    assert got == listed
    missing = {}
    for r in decoded:
        if r["gecko_id"] is None or r["gecko_id"] in ids:
            continue
        g = missing.setdefault((r["gecko_id"],), dict(n_messages=0, first_seen=r["timestamp"], last_seen=r["timestamp"]))
        g["n_messages"] += 1
        g["first_seen"] = min(g["first_seen"], r["timestamp"])
        g["last_seen"] = max(g["last_seen"], r["timestamp"])
    check(missing, keyed(catalog.markets_without_catalog(spark, folder), ["gecko_id"]),
          ["n_messages", "first_seen", "last_seen"])


@pytest.mark.parametrize("whole_topic", [True, False])
def test_history_merged_at_any_hour_equals_one_merge(spark, case, scratch_dir, whole_topic):
    folder, _ = case
    messages = catalog.catalog_messages(spark, folder)
    table = os.path.join(scratch_dir, f"history-{uuid.uuid4().hex}")
    # Cuts between days, and within days at moments that split a day's messages.
    moments = [r[0] for r in messages.select(F.unix_micros("timestamp")).distinct().orderBy(F.unix_micros("timestamp")).collect()]
    cuts = [0, *(moments[len(moments) * i // 5 + i % 2] for i in range(1, 5)), moments[-1] + 1]
    for since, until in zip(cuts, cuts[1:]):
        arrived = F.unix_micros("timestamp") < until
        catalog.merge_history(spark, messages.where(arrived if whole_topic else arrived & (F.unix_micros("timestamp") >= since)), table)
    columns = ["valid_to", "symbol", "name", "platforms"]
    key = ["gecko_id", "valid_from"]
    check(keyed(catalog.catalog_history(spark, folder), key), keyed(catalog.read_history(spark, table), key), columns)


def test_a_later_message_of_the_day_revises_its_entry(spark, scratch_dir):
    """Made-up entries: one coin renamed in the afternoon of a day merged at noon."""
    table = os.path.join(scratch_dir, f"history-{uuid.uuid4().hex}")
    entries = [(1, 9, "Old"), (1, 15, "New"), (2, 9, "New")]
    rows = [
        (None, json.dumps({"gecko_id": "coin", "symbol": "c", "name": name, "platforms": {}}).encode(), "lists", 0, i,
         dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc), 0)
        for i, (day, hour, name) in enumerate(entries)
    ]
    for row in rows:
        catalog.merge_history(spark, spark.createDataFrame([row], TOPIC_MESSAGE_SCHEMA), table)
    assert [(str(r["valid_from"]), r["valid_to"], r["name"]) for r in catalog.read_history(spark, table).collect()] == [("2026-05-01", None, "New")]
