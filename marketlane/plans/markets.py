"""Jobs over the markets topic as landed in a folder of tables.

Every job takes the Spark session and the folder holding the landed tables
(`market_messages`, `catalog_messages`, ...) and returns a lazy DataFrame over
the whole table; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import daily, quality, series, sketches, snapshots
from marketlane.operators.decode import decode_catalog, decode_market_wire, decode_markets, decoded_market_messages
from marketlane.sources.tables import read_table
from marketlane.storage import shared_root, stored

MARKET_MESSAGES = "market_messages"
CATALOG_MESSAGES = "catalog_messages"


def market_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed markets topic."""
    return read_table(spark, tables_dir, MARKET_MESSAGES)


def decoded_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded market rows with their message's partition, offset and timestamp."""
    return decoded_market_messages(market_messages(spark, tables_dir))


def message_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin id and arrival time of every message; no other field is parsed."""
    return decode_market_wire(market_messages(spark, tables_dir), keep=["timestamp"], fields=["gecko_id"])


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.snapshot_rows(decoded_markets(spark, tables_dir))


def market_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole markets topic as 25-column market documents, one per message."""
    return decode_markets(market_messages(spark, tables_dir))


def catalog_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole lists topic as (gecko_id, symbol, name, platforms) documents."""
    return decode_catalog(read_table(spark, tables_dir, CATALOG_MESSAGES))


def market_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.market_snapshots(decoded_markets(spark, tables_dir))


def latest_market_per_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.latest_market_per_coin(decoded_markets(spark, tables_dir))


def market_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return snapshots.market_preview(market_messages(spark, tables_dir), decoded_market_messages, n)


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_ohlc(snapshot_rows(spark, tables_dir))


def daily_top_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_top_market_cap(snapshot_rows(spark, tables_dir))


def market_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.market_dominance(snapshot_rows(spark, tables_dir))


def rolling_price_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.rolling_price_7d(daily_ohlc(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_returns(daily_ohlc(spark, tables_dir))


def coin_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.coin_volatility(daily_returns(spark, tables_dir))


def hourly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hourly_prices(snapshot_rows(spark, tables_dir))


def market_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_root(spark)
    return series.market_index_daily(snapshot_rows(spark, tables_dir))


def observed_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.observed_extremes(snapshot_rows(spark, tables_dir))


def ath_recency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.ath_recency_buckets(latest_market_per_coin(spark, tables_dir))


def coin_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.coin_turnover(snapshot_rows(spark, tables_dir))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.top_movers_daily(snapshot_rows(spark, tables_dir))


def approx_distinct_coins_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_coins_daily(message_coins(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(snapshot_rows(spark, tables_dir))


def heavy_hitter_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_coins(message_coins(spark, tables_dir))


def market_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.market_validate(market_messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(decoded_markets(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.offset_gaps(market_messages(spark, tables_dir))


def supply_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.supply_anomalies(decoded_markets(spark, tables_dir))


def price_band_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_band_violations(decoded_markets(spark, tables_dir))


def market_cap_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.market_cap_mismatch(snapshot_rows(spark, tables_dir))


def price_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["gecko_id", "last_updated", "current_price", "price_change_24h"]
    return quality.price_change_audit(stored(snapshot_rows(spark, tables_dir).select(columns), "price-changes"))


def ingest_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ingest_lag_daily(decoded_markets(spark, tables_dir))


def decode_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.decode_failure_rate(market_messages(spark, tables_dir))


def stale_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_snapshots(decoded_markets(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.snapshot_gaps(decoded_markets(spark, tables_dir))
