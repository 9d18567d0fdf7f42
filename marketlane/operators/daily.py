"""Daily market analytics over de-duplicated coin snapshots.

A day is the UTC calendar date of `last_updated`. Per-day and per-coin
choices are struct aggregates (partial aggregation before the shuffle);
windows only run over per-coin daily rows, whose count is bounded by the
number of days, never over raw snapshots of a hot coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions import is_valid_price, utc_date


def with_day(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("day", utc_date("last_updated"))


def daily_ohlc(snapshots: DataFrame) -> DataFrame:
    """Open, high, low and close price per coin and day, from valid prices only."""
    valid = with_day(snapshots).where(is_valid_price("current_price"))
    return valid.groupBy("gecko_id", "day").agg(
        F.min_by("current_price", "last_updated").alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", "last_updated").alias("close"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )


def _positive_number(c: str) -> F.Column:
    col = F.col(c)
    return F.coalesce(col.isNotNull() & ~F.isnan(col) & (col > 0), F.lit(False))


def _not_nan(c: str) -> F.Column:
    col = F.col(c)
    return F.coalesce(col.isNotNull() & ~F.isnan(col), F.lit(False))


def day_values(snapshots: DataFrame, column: str, valid: F.Column) -> DataFrame:
    """Per (day, gecko_id): `column` of the coin's latest snapshot that day
    among those where `valid` holds."""
    kept = with_day(snapshots).where(valid)
    return kept.groupBy("day", "gecko_id").agg(F.max_by(column, "last_updated").alias(column))


def day_caps(snapshots: DataFrame) -> DataFrame:
    """Each coin's market cap at its latest snapshot of the day with a positive cap."""
    return day_values(snapshots, "market_cap", _positive_number("market_cap"))


def daily_top_market_cap(snapshots: DataFrame, top: int = 10) -> DataFrame:
    """The `top` largest coins by day cap on each day; ties by gecko_id."""
    caps = day_caps(snapshots)
    w = Window.partitionBy("day").orderBy(F.col("market_cap").desc(), F.col("gecko_id").asc())
    ranked = caps.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("day", "rank", "gecko_id", "market_cap")


def market_dominance(snapshots: DataFrame) -> DataFrame:
    """Each coin's share of the day's total market cap."""
    caps = day_caps(snapshots)
    # One row per coin and day: a day's window holds at most one row per coin.
    total = F.sum("market_cap").over(Window.partitionBy("day"))
    return caps.select("day", "gecko_id", "market_cap", (F.col("market_cap") / total).alias("share"))


def rolling_price_7d(ohlc: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean close over the coin's daily rows in the last `days` calendar days."""
    day_no = F.unix_date("day")
    w = Window.partitionBy("gecko_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return ohlc.select(
        "gecko_id",
        "day",
        "close",
        F.avg("close").over(w).alias("avg_close_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def daily_returns(ohlc: DataFrame) -> DataFrame:
    """Simple return of each daily close over the coin's previous daily close."""
    w = Window.partitionBy("gecko_id").orderBy("day")
    prev = ohlc.select(
        "gecko_id",
        "day",
        "close",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("close").over(w).alias("_prev_close"),
    )
    return prev.where(F.col("prev_day").isNotNull()).select(
        "gecko_id", "day", "prev_day", (F.col("close") / F.col("_prev_close") - 1).alias("ret")
    )


def coin_volatility(returns: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each coin's daily returns (2+ returns)."""
    stats = returns.groupBy("gecko_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("ret").alias("mean_ret"),
        F.stddev_samp("ret").alias("std_ret"),
    )
    return stats.where(F.col("n_returns") >= 2)


def observed_extremes(snapshots: DataFrame) -> DataFrame:
    """Highest and lowest valid price per coin, when each was first reached,
    and whether the high beats the largest all-time high the feed reported."""
    valid = is_valid_price("current_price")
    price = F.when(valid, F.col("current_price"))
    micros = F.unix_micros("last_updated")
    agg = snapshots.groupBy("gecko_id").agg(
        F.max(F.when(valid, F.struct(F.col("current_price").alias("p"), (-micros).alias("t")))).alias("_hi"),
        F.min(F.when(valid, F.struct(F.col("current_price").alias("p"), micros.alias("t")))).alias("_lo"),
        F.max(F.when(_not_nan("ath"), F.col("ath"))).alias("reported_ath"),
        F.count(price).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).select(
        "gecko_id",
        F.col("_hi.p").alias("max_price"),
        F.timestamp_micros(-F.col("_hi.t")).alias("max_at"),
        F.col("_lo.p").alias("min_price"),
        F.timestamp_micros(F.col("_lo.t")).alias("min_at"),
        "reported_ath",
        (F.col("_hi.p") > F.col("reported_ath")).alias("ath_exceeded"),
    )


# Buckets of days since the all-time high: label, lowest and highest day
# (inclusive); NULL days are 'unknown'.
ATH_BUCKETS: list[tuple[str, int | None, int | None]] = [
    ("negative", None, -1),
    ("0-30", 0, 30),
    ("31-365", 31, 365),
    ("366-1095", 366, 1095),
    (">1095", 1096, None),
]


def ath_recency_buckets(latest: DataFrame) -> DataFrame:
    """Coins counted by days since their all-time high, at their latest snapshot."""
    d = F.col("days_from_ath")
    bucket = F.when(d.isNull(), F.lit("unknown"))
    for label, lo, hi in ATH_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d <= hi)
        bucket = bucket.when(cond, F.lit(label))
    return latest.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_coins"))


def coin_turnover(snapshots: DataFrame) -> DataFrame:
    """Count, mean and maximum of finite circulating movement per coin."""
    m = F.col("circulating_movement")
    finite = snapshots.where(m.isNotNull() & ~F.isnan(m) & (F.abs(m) != F.lit(float("inf"))))
    return finite.groupBy("gecko_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.avg(m).alias("mean_movement"),
        F.max(m).alias("max_movement"),
    )


def top_movers_daily(snapshots: DataFrame, top: int = 5) -> DataFrame:
    """Each day's biggest gainers and losers by 24-hour change at the coin's
    latest snapshot of the day with a known change."""
    changes = day_values(snapshots, "price_change_percentage_24h", _not_nan("price_change_percentage_24h"))
    chg = F.col("price_change_percentage_24h")
    gain_w = Window.partitionBy("day").orderBy(chg.desc(), F.col("gecko_id").asc())
    loss_w = Window.partitionBy("day").orderBy(chg.asc(), F.col("gecko_id").asc())
    gainers = changes.select(
        "day", F.lit("gainer").alias("direction"), F.row_number().over(gain_w).alias("rank"), "gecko_id", chg
    )
    losers = changes.select(
        "day", F.lit("loser").alias("direction"), F.row_number().over(loss_w).alias("rank"), "gecko_id", chg
    )
    both = gainers.where(F.col("rank") <= top).unionByName(losers.where(F.col("rank") <= top))
    return both.select("day", "direction", "rank", "gecko_id", chg.alias("change_pct"))
