"""Quality rules whose cutoffs adapt to each language and source.

Only built-in functions: texts are measured in the JVM, and thresholds come
from quantile sketches, so no text or measure is ever gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.tables import stored

SPACE = " \t\n\x0b\f\r"
WINDOW = 5
# Shares that are compared with the usual ones of a document's group, and the
# least spread between quartiles that is taken as normal. Repeated words are
# left to the base rule: below its limit they are as common in good texts.
SHARES = {"symbols": 0.005, "marks": 0.02, "capitals": 0.02, "duplicate_lines": 0.1}


def with_quality(
    docs: DataFrame,
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
    keep_text: bool = True,
    reach: float = 4.0,
    parent_rows: int = 200,
    result: str = "quality",
) -> DataFrame:
    """Add `result`: measures of the whole text, `base_failed` and `kept`.

    A document fails the base rules with fewer than 10 words, or if over 20%
    of its words lie in 5-word windows that the text repeats. Otherwise it is
    kept unless one of its `SHARES` exceeds the upper quartile of its group by
    more than `reach` times the distance between the quartiles.

    A group's thresholds are averaged with those of all groups that agree in
    the columns before the last, which weigh as much as `parent_rows` documents,
    and so on up to the whole table. So a small group leans on its language, and
    its own documents take over as it grows. Nulls in group columns form groups
    of their own. A null text counts as empty. All rows and columns stay,
    whatever their names, but for the text if `keep_text` is false, and a column
    that is already called `result`.
    """
    columns = [c for c in docs.columns if c != result and (keep_text or c != text_column or c in group_columns)]
    # Columns go by number until the end, so that none can clash with a name used here.
    at = {c: f"c{i}" for i, c in enumerate(columns)}
    numbered = docs.select(*(F.col(f"`{c}`").alias(i) for c, i in at.items()), F.col(f"`{text_column}`").alias("text"))
    measured = stored(measure(numbered, "text").select(*at.values(), "quality"), "quality-measures")
    groups = [at[g] for g in group_columns]
    limits = stored(thresholds(measured, groups, reach, parent_rows), "quality-thresholds")
    # The planner knows the size of the stored thresholds: a small table is
    # broadcast, a large one is joined by shuffling, with hot groups split.
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups), F.lit(True))
    usual = reduce(Column.__and__, (F.col(f"quality.{s}_share") <= F.col(f"_limits.{s}") for s in SHARES))
    kept = ~F.col("quality.base_failed") & F.coalesce(usual, F.lit(True))
    joined = measured.join(limits, same, "left")
    return joined.select(*(F.col(i).alias(c) for c, i in at.items()), F.col("quality").withField("kept", kept).alias(result))


def thresholds(measured: DataFrame, group_columns: list[str], reach: float, parent_rows: int) -> DataFrame:
    """Largest usual share of each measure for each group: `_<group column>`..., `_limits`."""
    groups = [f"_{g}" for g in group_columns]
    sketches = stored(
        measured.where(~F.col("quality.base_failed"))
        .groupBy(*(F.col(g).alias(f"_{g}") for g in group_columns))
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(f"quality.{s}_share")).alias(s) for s in SHARES)),
        "quality-sketches",
    )
    chosen, limits = sketches.select(*groups), {}
    for depth in range(len(groups) + 1):
        level, keys = f"level{depth}", groups[:depth]
        merged = sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(s).alias(s) for s in SHARES)
        )
        # Of no rows at all there is one empty sketch.
        fences = F.when(F.col("n") > 0, _upper_fences(reach)).alias(level)
        found = merged.select(*(F.col(k).alias(f"{level}{k}") for k in keys), F.col("n").alias(f"{level}_n"), fences)
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"{level}{k}")) for k in keys), F.lit(True))
        # The table without keys has one row.
        chosen = chosen.join(found if keys else F.broadcast(found), same, "left")
        own, n = {s: F.col(f"{level}.{s}") for s in SHARES}, F.col(f"{level}_n")
        limits = {s: (n * own[s] + parent_rows * limits[s]) / (n + parent_rows) for s in SHARES} if limits else own
    return chosen.select(*groups, F.struct(*(limit.alias(s) for s, limit in limits.items())).alias("_limits"))


def _upper_fences(reach: float) -> Column:
    def fence(share: str, least_spread: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(share, F.lit(q)) for q in (0.25, 0.75))
        return (high + reach * F.greatest(high - low, F.lit(least_spread))).alias(share)

    return F.struct(*(fence(s, spread) for s, spread in SHARES.items()))


def measure(docs: DataFrame, text_column: str) -> DataFrame:
    """Add `quality` with counts, shares and `base_failed`.

    The steps are separate projections, because an array that a lambda reads
    must be computed once per text and not once per element.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    first = docs.withColumns(
        {
            "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
                F.split(trimmed, r"[\x20\x09-\x0D]+")
            ),
            "_lines": lines,
            "_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "_marks": F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")).cast("long"),
            "_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        }
    )
    starts = F.sequence(F.lit(0), F.size("_words") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))
    second = first.withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows))
    third = second.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    repeated = F.filter(
        "_sorted",
        lambda w, i: (w["hash"] == F.get("_sorted", i - 1)["hash"]) | (w["hash"] == F.get("_sorted", i + 1)["hash"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words")
        ),
        lambda seen: seen["words"].cast("long"),
    )
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    counted = third.withColumn(
        "_counts", F.struct(*(c.alias(n) for n, c in counts.items()), F.size("_lines").alias("n_lines"), "_marks", "_capitals")
    )
    n = {name: F.col(f"_counts.{name}") for name in [*counts, "n_lines", "_marks", "_capitals"]}
    shares = {
        "symbols": F.try_divide(n["n_symbols"], n["word_chars"]),
        "marks": F.try_divide(n["_marks"], n["word_chars"]),
        "capitals": F.try_divide(n["_capitals"], n["word_chars"]),
        "duplicate_lines": F.try_divide(n["n_dup_lines"], n["n_lines"]),
        "repeated_words": F.try_divide(n["n_repeat_words"], n["n_words"]),
    }
    failed = (n["n_words"] < 10) | (100 * n["n_repeat_words"] > 20 * n["n_words"])
    return counted.withColumn(
        "quality",
        F.struct(
            *(n[name].alias(name) for name in counts),
            *(share.alias(f"{name}_share") for name, share in shares.items()),
            failed.alias("base_failed"),
        ),
    )
