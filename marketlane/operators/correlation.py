"""Pairwise Pearson correlation of daily returns, computed block by block.

Every coin pair is part of the answer, so the work is quadratic in coins by
nature; what must not happen is one task holding a whole day's pairs or a
whole coin's partners. Coins are hashed into blocks; each coin's return
series (one row per coin) is sent to every block pair it belongs to, and one
task per block pair computes its block of correlations with array arithmetic
over the shared days. No pair list is ever materialised or joined.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions this module runs inside tasks travel by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "gecko_id_a string, gecko_id_b string, n_days bigint, corr double"


def _series_matrix(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Coins, all days, a days x coins matrix of returns and its presence mask."""
    days = np.unique(np.concatenate([np.asarray(d) for d in pdf["day_nos"]])) if len(pdf) else np.array([])
    index = {d: i for i, d in enumerate(days)}
    values = np.zeros((len(days), len(pdf)))
    mask = np.zeros((len(days), len(pdf)), dtype=bool)
    for col, (day_nos, rets) in enumerate(zip(pdf["day_nos"], pdf["rets"])):
        rows = [index[d] for d in day_nos]
        values[rows, col] = np.asarray(rets, dtype=float)
        mask[rows, col] = True
    return list(pdf["gecko_id"]), days, values, mask


def _block_pairs(min_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        same_block = pdf["block_i"].iloc[0] == pdf["block_j"].iloc[0]
        if same_block:
            right = left
        # Align both sides on the union of their days.
        both = pd.concat([left, right], ignore_index=True)
        coins, days, values, mask = _series_matrix(both)
        n_left = len(left)
        xl, ml = values[:, :n_left], mask[:, :n_left]
        xr, mr = values[:, n_left:], mask[:, n_left:]
        ids_l, ids_r = coins[:n_left], coins[n_left:]
        out_a, out_b, out_n, out_c = [], [], [], []
        for a in range(n_left):
            common = ml[:, a : a + 1] & mr
            n = common.sum(axis=0)
            keep = n >= min_days
            if same_block:
                keep &= np.array([ids_l[a] < b for b in ids_r])
            if not keep.any():
                continue
            cols = np.nonzero(keep)[0]
            c = common[:, cols]
            x = np.where(c, xl[:, a : a + 1], 0.0)
            y = np.where(c, xr[:, cols], 0.0)
            nn = n[cols].astype(float)
            dx = np.where(c, x - x.sum(axis=0) / nn, 0.0)
            dy = np.where(c, y - y.sum(axis=0) / nn, 0.0)
            cov = (dx * dy).sum(axis=0)
            vx = (dx * dx).sum(axis=0)
            vy = (dy * dy).sum(axis=0)
            # A series is constant over the shared days exactly when its
            # largest and smallest value there agree.
            flat_x = np.where(c, x, -np.inf).max(axis=0) == np.where(c, x, np.inf).min(axis=0)
            flat_y = np.where(c, y, -np.inf).max(axis=0) == np.where(c, y, np.inf).min(axis=0)
            with np.errstate(invalid="ignore", divide="ignore"):
                corr = cov / np.sqrt(vx * vy)
            corr = np.where(flat_x | flat_y, np.nan, np.clip(corr, -1.0, 1.0))
            for k, col in enumerate(cols):
                a_id, b_id = ids_l[a], ids_r[col]
                if a_id > b_id:
                    a_id, b_id = b_id, a_id
                out_a.append(a_id)
                out_b.append(b_id)
                out_n.append(int(n[col]))
                out_c.append(None if np.isnan(corr[k]) else float(corr[k]))
        return pd.DataFrame(
            {
                "gecko_id_a": pd.Series(out_a, dtype=object),
                "gecko_id_b": pd.Series(out_b, dtype=object),
                "n_days": pd.Series(out_n, dtype="int64"),
                "corr": pd.Series(out_c, dtype="float64"),
            }
        )

    return run


def return_correlation(returns: DataFrame, *, min_days: int = 20, block_size: int = 256) -> DataFrame:
    """Pearson correlation of daily returns for every coin pair with at least
    `min_days` common days; NULL when either series is constant on them."""
    series = returns.groupBy("gecko_id").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day_no"), F.col("ret")))).alias("_s")
    )
    series = series.where(F.size("_s") >= min_days).select(
        "gecko_id", F.col("_s.day_no").alias("day_nos"), F.col("_s.ret").alias("rets")
    )
    # Counted for the block layout and then shipped: checkpoint the per-coin
    # series so the topic is decoded once.
    series = series.checkpoint()
    n_coins = series.count()
    n_blocks = max(1, -(-n_coins // block_size))
    block = F.pmod(F.xxhash64("gecko_id"), F.lit(n_blocks)).cast("int")
    with_block = series.withColumn("_b", block)
    # A coin in block b is the left side of pairs (b, j) for j >= b and the
    # right side of pairs (i, b) for i < b.
    left = with_block.select(
        "gecko_id", "day_nos", "rets", F.lit(0).alias("side"), F.col("_b").alias("block_i"),
        F.explode(F.sequence(F.col("_b"), F.lit(n_blocks - 1))).alias("block_j"),
    )
    right = with_block.where(F.col("_b") > 0).select(
        "gecko_id", "day_nos", "rets", F.lit(1).alias("side"),
        F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("block_i"), F.col("_b").alias("block_j"),
    )
    staged = left.unionByName(right)
    return staged.groupBy("block_i", "block_j").applyInPandas(_block_pairs(min_days), OUTPUT_SCHEMA)
