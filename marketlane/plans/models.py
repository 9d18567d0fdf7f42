"""Model jobs over the markets topic: coin clusters, volume anomalies and
next-day price forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import correlation, daily, models, snapshots
from marketlane.plans.markets import decoded_markets, snapshot_rows
from marketlane.storage import shared_root, stored


def coin_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means clusters of coins by volatility, turnover, size and drawdown."""
    shared_root(spark)
    # Read for prices, turnover and the latest state: decode the topic once for all.
    decoded = stored(decoded_markets(spark, tables_dir), "decoded-markets")
    snaps = snapshots.snapshot_rows(decoded)
    volatility = daily.coin_volatility(daily.daily_returns(daily.daily_ohlc(snaps)))
    return models.coin_clusters(models.coin_features(volatility, daily.coin_turnover(snaps), snapshots.latest_rows(decoded)))


def volume_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's volume scored against its coin's usual volume."""
    shared_root(spark)
    return models.volume_anomalies(snapshot_rows(spark, tables_dir))


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day close forecast per coin from daily closes and volumes."""
    shared_root(spark)
    snaps = snapshot_rows(spark, tables_dir)
    return models.price_forecast(daily.daily_ohlc(snaps), models.daily_volume(snaps))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of daily returns for coin pairs with 20+ common days."""
    shared_root(spark)
    snaps = snapshot_rows(spark, tables_dir)
    return correlation.return_correlation(daily.daily_returns(daily.daily_ohlc(snaps)))
