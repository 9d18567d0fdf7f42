"""Learned views of coin behaviour: clusters, volume anomalies and forecasts.

Features are built with grouped aggregates over snapshots and daily rows;
fitting uses Spark ML estimators, so training data never leaves the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions import utc_date

CLUSTER_FEATURES = ["volatility", "turnover", "size", "drawdown"]


def coin_features(volatility: DataFrame, turnover: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per coin: volatility of daily returns, log turnover, log market
    cap and drawdown from the all-time high at the latest snapshot."""
    size = latest.select(
        "gecko_id",
        F.when(F.col("market_cap") > 0, F.log10("market_cap")).alias("size"),
        F.when(~F.isnan("ath_change_percentage"), F.col("ath_change_percentage")).alias("drawdown"),
    )
    vol = volatility.select("gecko_id", F.col("std_ret").alias("volatility"))
    turn = turnover.select("gecko_id", F.log1p(F.greatest(F.col("mean_movement"), F.lit(0.0))).alias("turnover"))
    return size.join(vol, "gecko_id", "full_outer").join(turn, "gecko_id", "full_outer")


def coin_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of coins over standardised behaviour features.

    Missing features are imputed with the column median before scaling, so
    every coin gets a cluster. There are `k` clusters, or one for each
    different behaviour if there are fewer; coins that are all alike form one.
    """
    filled = [f"_{c}" for c in CLUSTER_FEATURES]
    # One row per coin, fitted by several passes: checkpoint it once to the
    # shared checkpoint folder instead of recomputing it from the topic.
    data = features.select("gecko_id", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES]).checkpoint()
    # A feature that no coin has yet says nothing about any of them.
    known = data.agg(*[F.count(c).alias(c) for c in CLUSTER_FEATURES]).first()
    data = data.na.fill(0.0, subset=[c for c in CLUSTER_FEATURES if not known[c]] or ["gecko_id"])
    kinds = data.select(*CLUSTER_FEATURES).distinct().limit(k).count()
    if kinds < 2:
        return data.select("gecko_id", F.lit(0).alias("cluster"), *CLUSTER_FEATURES)
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=CLUSTER_FEATURES, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(featuresCol="_scaled", predictionCol="cluster", k=kinds, seed=seed),
        ]
    )
    model = pipeline.fit(data)
    scored = model.transform(data)
    return scored.select("gecko_id", F.col("cluster").cast("int").alias("cluster"), *CLUSTER_FEATURES)


def volume_anomalies(snapshots: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Flag snapshots whose trading volume is far from the coin's usual level.

    The model per coin is the median and median absolute deviation of
    log10(volume), both approximate quantiles merged map-side; a snapshot's
    robust z-score is its distance from the median in scaled MADs. The narrow
    rows are checkpointed, since they are read three times.
    """
    vol = F.col("total_volume").cast("double")
    usable = snapshots.where(vol.isNotNull() & ~F.isnan(vol) & (vol > 0) & (vol != F.lit(float("inf"))))
    logged = usable.select("gecko_id", "last_updated", "total_volume", F.log10(vol).alias("_lv")).checkpoint()
    centre = logged.groupBy("gecko_id").agg(
        F.percentile_approx("_lv", 0.5, 10000).alias("_median"), F.count(F.lit(1)).alias("n_snapshots")
    )
    dev = logged.join(centre, "gecko_id").withColumn("_absdev", F.abs(F.col("_lv") - F.col("_median")))
    spread = dev.groupBy("gecko_id").agg(F.percentile_approx("_absdev", 0.5, 10000).alias("_mad"))
    model = centre.join(spread, "gecko_id")
    scored = logged.join(model, "gecko_id")
    scale = F.col("_mad") * F.lit(1.4826)
    z = F.when(scale > 0, (F.col("_lv") - F.col("_median")) / scale)
    return scored.select(
        "gecko_id",
        "last_updated",
        "total_volume",
        F.pow(F.lit(10.0), F.col("_median")).alias("typical_volume"),
        z.alias("robust_z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
        "n_snapshots",
    )


def daily_volume(snapshots: DataFrame) -> DataFrame:
    """Each coin's volume at its last snapshot of each day with a positive volume."""
    vol = F.col("total_volume").cast("double")
    usable = vol.isNotNull() & ~F.isnan(vol) & (vol > 0) & (vol < float("inf"))
    kept = snapshots.where(usable).withColumn("day", utc_date("last_updated"))
    return kept.groupBy("gecko_id", "day").agg(F.max_by(vol, "last_updated").alias("volume"))


def price_forecast(ohlc: DataFrame, volumes: DataFrame) -> DataFrame:
    """Next-day close for each coin from its daily close and volume history.

    A linear model of the next day's log return on the latest log return,
    the log volume change and the close's distance from its 7-day mean is
    fitted across all coins; each coin's forecast applies it to its last day.
    """
    w = Window.partitionBy("gecko_id").orderBy("day")
    day_no = F.unix_date("day")
    w7 = Window.partitionBy("gecko_id").orderBy(day_no).rangeBetween(-6, 0)
    daily = ohlc.join(volumes, ["gecko_id", "day"], "left").select(
        "gecko_id",
        "day",
        "close",
        F.log(F.col("close") / F.lag("close").over(w)).alias("ret"),
        F.log(F.col("volume") / F.lag("volume").over(w)).alias("vol_chg"),
        F.log(F.col("close") / F.avg("close").over(w7)).alias("gap7"),
        F.log(F.lead("close").over(w) / F.col("close")).alias("label"),
        (F.lead("day").over(w) == F.date_add("day", 1)).alias("_next_is_tomorrow"),
        F.lead("day").over(w).isNull().alias("_is_last"),
    )
    feats = ["ret", "vol_chg", "gap7"]
    # One row per coin and day, read by the fit and by the forecast: checkpoint
    # it once rather than recompute it from the topic for each pass.
    clean = daily.na.fill(0.0, subset=feats).checkpoint()
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="skip")
    # One day without any change belongs to every history: it leaves a long one
    # as it is, and gives a market without two days in a row a model as well.
    still = clean.sparkSession.createDataFrame([(0.0, 0.0, 0.0, 0.0)], "ret double, vol_chg double, gap7 double, label double")
    known = clean.where(F.col("label").isNotNull() & F.col("_next_is_tomorrow")).select(*feats, "label")
    train = assembler.transform(known.union(still))
    last = assembler.transform(clean.where(F.col("_is_last")))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(train)
    predicted = model.transform(last)
    return predicted.select(
        "gecko_id",
        F.col("day").alias("last_day"),
        F.date_add("day", 1).alias("forecast_day"),
        F.col("close").alias("last_close"),
        (F.col("close") * F.exp("prediction")).alias("forecast_close"),
    )


__all__ = [
    "coin_clusters",
    "coin_features",
    "daily_volume",
    "price_forecast",
    "volume_anomalies",
]
