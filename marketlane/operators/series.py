"""Regular series made from irregular snapshots: hourly prices, a market index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions import is_valid_price
from marketlane.operators.daily import with_day

HOUR_SECONDS = 3600
INFINITY = float("inf")


def hourly_prices(snapshots: DataFrame, carry_hours: int = 24) -> DataFrame:
    """One price per coin and UTC hour, from its first to its last snapshot.

    An hour's quote is the coin's latest snapshot before the hour's end with a
    valid price. It is carried over hours without snapshots until it is more
    than `carry_hours` old at the hour's end; then the series pauses.

    Snapshots are first reduced to the last one of each coin and hour, so the
    window over a coin is bounded by the time span and not by its snapshots.
    """
    hour = F.floor(F.unix_seconds("last_updated") / HOUR_SECONDS)
    quotes = (
        snapshots.where(is_valid_price("current_price"))
        .groupBy("gecko_id", hour.alias("_hour"))
        .agg(F.max("last_updated").alias("quoted_at"), F.max_by("current_price", "last_updated").alias("price"))
    )
    following = F.lead("_hour").over(Window.partitionBy("gecko_id").orderBy("_hour"))
    until = F.when(following.isNull(), F.col("_hour")).otherwise(F.least(following - 1, F.col("_hour") + carry_hours - 1))
    spans = quotes.withColumn("_until", until)
    return spans.withColumn("_at", F.explode(F.sequence("_hour", "_until"))).select(
        "gecko_id",
        F.timestamp_seconds(F.col("_at") * HOUR_SECONDS).alias("hour"),
        "price",
        "quoted_at",
        (F.col("_at") > F.col("_hour")).alias("carried"),
    )


def market_index_daily(snapshots: DataFrame, base: float = 1000.0) -> DataFrame:
    """Daily index of all coins, weighted by market cap, that starts at `base`.

    A day's return is the mean return of the coins that have a close on the
    day and on the market's previous day, each weighted by its market cap on
    that previous day. Coins that enter or leave do not move the level.
    Infinite closes and caps are left out.
    """
    price, cap = F.col("current_price"), F.col("market_cap")
    counted_cap = F.when((cap > 0) & ~F.isnan(cap), F.struct("last_updated", cap.alias("value")))
    counted_price = F.when(is_valid_price("current_price"), F.struct("last_updated", price.alias("value")))
    daily = (
        with_day(snapshots)
        .groupBy("gecko_id", "day")
        .agg(F.max(counted_price)["value"].alias("close"), F.max(counted_cap)["value"].alias("cap"))
        .where(F.col("close") < INFINITY)
        .checkpoint()
    )
    # One row per calendar day: small enough to number in one task and to broadcast.
    days = daily.select("day").distinct().withColumn("_n", F.row_number().over(Window.orderBy("day")))
    coin = Window.partitionBy("gecko_id").orderBy("_n")
    steps = daily.join(F.broadcast(days), "day").select(
        "day",
        "close",
        (F.lag("_n").over(coin) == F.col("_n") - 1).alias("_next"),
        F.lag("close").over(coin).alias("_close"),
        F.lag("cap").over(coin).alias("_weight"),
    )
    member = F.col("_next") & (F.col("_weight") < INFINITY)
    weight = F.when(member, F.col("_weight"))
    moves = steps.groupBy("day").agg(
        F.count(weight).alias("n_coins"),
        (F.sum(weight * (F.col("close") / F.col("_close"))) / F.sum(weight) - 1).alias("_ret"),
    )
    order = Window.orderBy("day")
    first = F.row_number().over(order) == 1
    return moves.select(
        "day",
        "n_coins",
        F.when(~first, F.coalesce("_ret", F.lit(0.0))).alias("ret"),
        (F.product(1 + F.coalesce("_ret", F.lit(0.0))).over(order) * base).alias("level"),
    )
