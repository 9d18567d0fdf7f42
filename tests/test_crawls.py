"""The market crawl, its repeat plan and lookalike coins against plain Python."""

import io
import json
import os
import re

import pytest

import brute
from helpers import rows
from marketlane.operators.lookalikes import lookalike_coins
from marketlane.plans import catalog
from test_market_queries import check, keyed

FIELDS = ["symbol", "name", "current_price", "market_cap", "total_volume", "atl", "last_updated"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def apart(a: str, b: str) -> int | None:
    """0 if equal, 1 if one edit apart, else None."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return 1 if a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :] else None


def lookalikes(coins: dict) -> dict:
    norm = {c: n.lower().replace(" ", "") for c, n in coins.items() if n is not None}
    ids = sorted((c for c in norm if len(norm[c]) >= 5), key=str.encode)
    return {
        (a, b): dict(name_a=coins[a], name_b=coins[b], distance=d)
        for i, a in enumerate(ids)
        for b in ids[i + 1 :]
        if (d := apart(norm[a], norm[b])) is not None
    }


def test_lookalike_coins(spark, folder):
    latest = brute.catalog_latest(os.path.join(folder, "catalog_messages.parquet"))
    expected = lookalikes({c: r["name"] for c, r in latest.items()})
    actual = keyed(catalog.lookalike_coins(spark, folder), ["gecko_id_a", "gecko_id_b"])
    check(expected, actual, ["name_a", "name_b", "distance"])


def test_lookalike_names_that_nearly_match(spark):
    names = ["Ombrel", "ombrel", "Om brel", "Ombre", "Ombrels", "Xmbrel", "Obmrel", "Omébrel", "Ombrél", "mbrel",
             "aaaaa", "aaaaaa", "aaaaaaa", "Ombr", "", None, "日本コイン", "日本コイソ"]
    coins = {f"c{i:02}": n for i, n in enumerate(names)}
    df = spark.createDataFrame(list(coins.items()), "gecko_id string, name string")
    check(lookalikes(coins), keyed(lookalike_coins(df), ["gecko_id_a", "gecko_id_b"]), ["name_a", "name_b", "distance"])


def test_chain_market_totals(spark, folder):
    caps = {r["gecko_id"]: r for r in rows(catalog.catalog_market_enrich(spark, folder))}
    chains: dict = {}
    for p in rows(catalog.catalog_platforms(spark, folder)):
        if p["chain"] and p["address"]:
            chains.setdefault(p["chain"], []).append((caps.get(p["gecko_id"]) or {}).get("market_cap"))
    expected = {}
    for chain, found in chains.items():
        good = [c for c in found if c is not None and 0 < c < float("inf")]
        expected[(chain,)] = dict(n_coins=len(found), n_quoted=len(good), market_cap=sum(good) if good else None)
    actual = keyed(catalog.chain_market_totals(spark, folder), ["chain"])
    check(expected, actual, ["n_coins", "n_quoted", "market_cap"], rel=1e-9)
