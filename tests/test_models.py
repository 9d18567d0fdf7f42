"""Model jobs: the volume model against plain Python, clusters for
determinism and coverage, and forecasts for held-out accuracy."""

import math
import os
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from marketlane.operators import daily, models
from marketlane.plans import markets
from marketlane.plans import models as model_jobs
from test_market_queries import keyed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def lower_median(xs):
    xs = sorted(xs)
    return xs[math.ceil(0.5 * len(xs)) - 1]


def test_volume_model_matches_robust_z_scores(spark, folder):
    snaps = brute.snapshots(brute.decoded_messages(os.path.join(folder, "market_messages.parquet")))
    per_coin = {}
    for (coin, lu), r in snaps.items():
        v = r["total_volume"]
        if v is not None and math.isfinite(v) and v > 0:
            per_coin.setdefault(coin, []).append((lu, math.log10(v)))
    expected = {}
    for coin, pts in per_coin.items():
        med = lower_median([x for _, x in pts])
        mad = lower_median([abs(x - med) for _, x in pts])
        for lu, x in pts:
            z = (x - med) / (mad * 1.4826) if mad > 0 else None
            expected[(coin, lu)] = dict(robust_z=z, is_anomaly=z is not None and abs(z) > 3.5, n_snapshots=len(pts))
    actual = keyed(model_jobs.volume_anomaly_model(spark, folder), ["gecko_id", "last_updated"])
    assert set(actual) == set(expected)
    for k, e in expected.items():
        a = actual[k]
        assert a["n_snapshots"] == e["n_snapshots"]
        if e["robust_z"] is None:
            assert a["robust_z"] is None
        else:
            assert math.isclose(a["robust_z"], e["robust_z"], rel_tol=1e-9, abs_tol=1e-9)
        assert a["is_anomaly"] == e["is_anomaly"]


def test_clusters_cover_every_coin_and_repeat(spark, folder):
    first = {r.gecko_id: r.cluster for r in model_jobs.coin_clusters(spark, folder).collect()}
    second = {r.gecko_id: r.cluster for r in model_jobs.coin_clusters(spark, folder).collect()}
    assert first == second
    coins = {r.gecko_id for r in markets.latest_market_per_coin(spark, folder).select("gecko_id").collect()}
    assert coins <= set(first)
    assert all(0 <= c < 4 for c in first.values())


def test_forecast_beats_a_wild_guess_on_held_out_days(spark, folder):
    snaps = markets.snapshot_rows(spark, folder)
    ohlc = daily.daily_ohlc(snaps)
    last = Window.partitionBy("gecko_id").orderBy(F.col("day").desc())
    ranked = ohlc.withColumn("_r", F.row_number().over(last))
    history = ranked.where(F.col("_r") > 1).drop("_r")
    held = {r.gecko_id: (r.day, r.close) for r in ranked.where(F.col("_r") == 1).collect()}
    forecast = models.price_forecast(history, models.daily_volume(snaps)).collect()
    errors, naive = [], []
    for r in forecast:
        day, actual = held[r.gecko_id]
        if day != r.forecast_day:
            continue
        assert math.isfinite(r.forecast_close) and r.forecast_close > 0
        errors.append(abs(r.forecast_close - actual) / actual)
        naive.append(abs(r.last_close - actual) / actual)
    assert errors
    # Held-out accuracy: no worse than twice the error of repeating the last close.
    assert statistics.median(errors) <= 2 * statistics.median(naive) + 1e-9
