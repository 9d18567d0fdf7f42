"""Shapes of the physical plans that matter at scale."""

import os

import pytest

from marketlane.operators import snapshots
from marketlane.operators.decode import decode_catalog, decode_markets, decoded_market_messages
from marketlane.plans import markets
from marketlane.sources.tables import read_table


# A whole record is parsed; the kinds of its values are looked up only where one looks odd.
RECORD_PARSE = "from_json(ArrayType(StructType("


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_loads_are_narrow_and_parse_once(spark, folder):
    market = decode_markets(read_table(spark, folder, "market_messages"))
    catalog = decode_catalog(read_table(spark, folder, "catalog_messages"))
    for df in (market, catalog):
        text = plan(df)
        assert "Exchange" not in text
        # One parse for each message; a second one only where a value looks odd.
        assert text.count(RECORD_PARSE) == 1
        assert "Python" not in text and "ArrowEval" not in text


def test_every_market_query_parses_each_message_once(spark, folder):
    for job in (markets.market_snapshots, markets.latest_market_per_coin, markets.daily_ohlc,
                markets.price_change_audit, markets.supply_anomalies, markets.market_cap_mismatch,
                markets.market_validate):
        text = plan(job(spark, folder))
        scans = text.count("FileScan parquet") + text.count("Scan parquet")
        assert text.count(RECORD_PARSE) <= scans, job.__name__


def test_unread_fields_are_pruned_from_scan_and_parse(spark, folder):
    text = plan(markets.approx_distinct_coins_daily(spark, folder))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in text
    assert "StructField(symbol" not in text


def test_per_key_choices_combine_map_side(spark, folder):
    decoded = decoded_market_messages(read_table(spark, folder, "market_messages"))
    for df in (snapshots.latest_market_per_coin(decoded), snapshots.market_snapshots(decoded)):
        text = plan(df)
        assert "partial_" in text
        assert "Window" not in text


def test_filters_reach_the_scan(spark, folder):
    from pyspark.sql import functions as F

    df = markets.market_messages(spark, folder).where(F.col("partition") == 1).select("offset")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(partition), EqualTo(partition,1)]" in text
