"""Spark jobs against their DuckDB statements over the same tables."""

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pytest

from helpers import rows
from marketlane.plans import catalog, files, loads, markets
from marketlane.plans import catalog_sql, files_sql, markets_sql
from marketlane.streaming import loads as streams

TABLES = ["market_messages", "catalog_messages", "market_documents", "download_manifest", "archive_files"]

CASES = {
    "market_etl": (markets.market_etl, markets_sql.MARKET_ETL_SQL),
    "market_snapshots": (markets.market_snapshots, markets_sql.MARKET_SNAPSHOTS_SQL),
    "latest_market_per_coin": (markets.latest_market_per_coin, markets_sql.LATEST_MARKET_PER_COIN_SQL),
    "daily_ohlc": (markets.daily_ohlc, markets_sql.DAILY_OHLC_SQL),
    "daily_returns": (markets.daily_returns, markets_sql.DAILY_RETURNS_SQL),
    "coin_volatility": (markets.coin_volatility, markets_sql.COIN_VOLATILITY_SQL),
    "rolling_price_7d": (markets.rolling_price_7d, markets_sql.ROLLING_PRICE_7D_SQL),
    "daily_top_market_cap": (markets.daily_top_market_cap, markets_sql.DAILY_TOP_MARKET_CAP_SQL),
    "market_dominance": (markets.market_dominance, markets_sql.MARKET_DOMINANCE_SQL),
    "top_movers_daily": (markets.top_movers_daily, markets_sql.TOP_MOVERS_DAILY_SQL),
    "observed_extremes": (markets.observed_extremes, markets_sql.OBSERVED_EXTREMES_SQL),
    "ath_recency_buckets": (markets.ath_recency_buckets, markets_sql.ATH_RECENCY_BUCKETS_SQL),
    "coin_turnover": (markets.coin_turnover, markets_sql.COIN_TURNOVER_SQL),
    "late_arrivals": (markets.late_arrivals, markets_sql.LATE_ARRIVALS_SQL),
    "offset_gaps": (markets.offset_gaps, markets_sql.OFFSET_GAPS_SQL),
    "supply_anomalies": (markets.supply_anomalies, markets_sql.SUPPLY_ANOMALIES_SQL),
    "price_band_violations": (markets.price_band_violations, markets_sql.PRICE_BAND_VIOLATIONS_SQL),
    "market_cap_mismatch": (markets.market_cap_mismatch, markets_sql.MARKET_CAP_MISMATCH_SQL),
    "ingest_lag_daily": (markets.ingest_lag_daily, markets_sql.INGEST_LAG_DAILY_SQL),
    "decode_failure_rate": (markets.decode_failure_rate, markets_sql.DECODE_FAILURE_RATE_SQL),
    "stale_snapshots": (markets.stale_snapshots, markets_sql.STALE_SNAPSHOTS_SQL),
    "snapshot_gaps": (markets.snapshot_gaps, markets_sql.SNAPSHOT_GAPS_SQL),
    "market_preview": (markets.market_preview, markets_sql.MARKET_PREVIEW_SQL),
    "market_lookup_listed": (catalog.market_lookup_listed, markets_sql.MARKET_LOOKUP_LISTED_SQL),
    "markets_without_catalog": (catalog.markets_without_catalog, markets_sql.MARKETS_WITHOUT_CATALOG_SQL),
    "market_validate": (loads.market_validate, markets_sql.MARKET_VALIDATE_SQL),
    "heavy_hitter_coins": (markets.heavy_hitter_coins, markets_sql.HEAVY_HITTER_COINS_SQL),
    "market_incremental_load": (loads.market_incremental_load, markets_sql.DISTINCT_MESSAGE_DOCUMENTS_SQL),
    "market_stream_dedupe": (streams.market_stream_dedupe, markets_sql.DISTINCT_MESSAGE_DOCUMENTS_SQL),
    "market_stream_load": (streams.market_stream_load, markets_sql.MARKET_ETL_SQL),
    "coin_latest_stream": (streams.coin_latest_stream, markets_sql.LATEST_MARKET_PER_COIN_SQL),
    "market_history_export": (loads.market_history_export, markets_sql.MARKET_HISTORY_EXPORT_SQL),
    "price_change_audit": (markets.price_change_audit, markets_sql.PRICE_CHANGE_AUDIT_SQL),
    "market_upsert_documents": (loads.market_upsert_documents, markets_sql.MARKET_UPSERT_DOCUMENTS_SQL),
    "catalog_platforms": (catalog.catalog_platforms, catalog_sql.CATALOG_PLATFORMS_SQL),
    "catalog_latest": (catalog.catalog_latest, catalog_sql.CATALOG_LATEST_SQL),
    "catalog_etl": (loads.catalog_etl, catalog_sql.CATALOG_ETL_SQL),
    "catalog_history": (catalog.catalog_history, catalog_sql.CATALOG_HISTORY_SQL),
    "catalog_changes": (catalog.catalog_changes, catalog_sql.CATALOG_CHANGES_SQL),
    "chain_coin_counts": (catalog.chain_coin_counts, catalog_sql.CHAIN_COIN_COUNTS_SQL),
    "shared_contract_addresses": (catalog.shared_contract_addresses, catalog_sql.SHARED_CONTRACT_ADDRESSES_SQL),
    "symbol_collisions": (catalog.symbol_collisions, catalog_sql.SYMBOL_COLLISIONS_SQL),
    "download_plan": (files.download_plan, files_sql.DOWNLOAD_PLAN_SQL),
    "manifest_conflicts": (files.manifest_conflicts, files_sql.MANIFEST_CONFLICTS_SQL),
    "atl_repair": (loads.atl_repair, files_sql.ATL_REPAIR_SQL),
    "market_documents_compact": (loads.market_documents_compact, files_sql.MARKET_DOCUMENTS_COMPACT_SQL),
}

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", (v - EPOCH).total_seconds() * 1_000_000 // 1)
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.items())))
    return v


def coarse(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        return ("f", float(f"{v[1]:.6g}"))
    if isinstance(v, tuple):
        return tuple(coarse(x) for x in v)
    return v


def canon(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=lambda r: repr(coarse(r)))


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "f" and b[:1] == ("f",):
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


# Add sf0.1 through ORACLE_SCALES for a longer run at the larger scale.
SCALES = os.environ.get("ORACLE_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="module", params=SCALES)
def views(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, views, name):
    folder, con = views
    job, sql = CASES[name]
    df = job(spark, folder)
    expected = con.sql(sql)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in df.columns]
    got = [tuple(r[c] for c in df.columns) for r in rows(df)]
    want = expected.fetchall()
    assert len(got) == len(want)
    a, b = canon(got), canon(want)
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    assert not bad, bad[:3]
