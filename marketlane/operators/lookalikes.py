"""Coins whose names are the same or one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 5


def lookalike_coins(latest: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Pairs of catalog coins whose names differ by at most one character.

    Names compare in lower case without spaces, if at least `min_chars` long.
    Two names at most one insertion, deletion or replacement apart become
    equal once each loses at most one character, so names are joined on the
    hashes of these shortened forms and the distance of the few candidates is
    then verified. Only distinct names take part in that join; coins that
    share a name are attached afterwards.
    """
    coins = (
        latest.select("gecko_id", "name", F.replace(F.lower("name"), F.lit(" "), F.lit("")).alias("norm"))
        .where(F.length("norm") >= min_chars)
        .checkpoint()
    )
    places = F.sequence(F.lit(1), F.length("norm"))
    shortened = F.transform(
        places, lambda i: F.xxhash64(F.concat(F.substring("norm", F.lit(1), i - 1), F.substring("norm", i + 1, F.length("norm"))))
    )
    forms = F.array_distinct(F.concat(F.array(F.xxhash64("norm")), shortened))
    keys = coins.select("norm").distinct().select("norm", F.explode(forms).alias("form"))
    close = (
        keys.withColumnRenamed("norm", "norm_a")
        .join(keys.withColumnRenamed("norm", "norm_b"), "form")
        .where((F.col("norm_a") != F.col("norm_b")) & (F.levenshtein("norm_a", "norm_b", 1) == 1))
        .select("norm_a", "norm_b", F.lit(1).alias("distance"))
        .distinct()
    )
    same = (
        coins.groupBy("norm")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("norm").alias("norm_a"), F.col("norm").alias("norm_b"), F.lit(0).alias("distance"))
    )

    def side(s: str) -> DataFrame:
        return coins.select(*(F.col(c).alias(f"{c}_{s}") for c in coins.columns))

    return (
        close.unionByName(same)
        .join(side("a"), "norm_a")
        .join(side("b"), "norm_b")
        .where(F.col("gecko_id_a") < F.col("gecko_id_b"))
        .select("gecko_id_a", "gecko_id_b", "name_a", "name_b", "distance")
    )
