"""How filters interact: what each one removes, alone and after the others."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.tables import stored

MOST_FILTERS = 5


def audit_filters(
    docs: DataFrame, failures: dict[str, Column], part: Column, labels: dict[str, Column] | None = None
) -> DataFrame:
    """Count survivors of every order in which the filters can be applied.

    `failures` maps each of up to five filter names to a condition that holds
    for documents failing it, and `labels` names conditions whose losses are
    counted apart. A null condition does not hold. A null `part` counts as the
    empty string. Repeated rows count as often as they occur, and a table
    without rows gives none.

    Returns one row per part, order and step: `part`, `filter_order` (the
    names, joined), `step` from 1, and counts within the part: `kept` after
    the step, `removed` by it, `redundant` (failing its filter, but removed
    earlier), `unique_fails` (failing its filter only), `<label>_lost` for each
    label, and `shapley`, what its filter removes summed over all orders.

    A document is one word with a bit for each subset of filters that it
    survives. All counts follow from how often each bit is set, so documents
    are read once and at most 32 numbers a part and label leave a batch.
    """
    labels = labels or {}
    names = list(failures)
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {len(names)}")
    groups = ["all", *labels]
    subsets = 1 << len(names)
    counted = (
        docs.select(
            F.coalesce(part, F.lit("")).alias("part"),
            _flags(failures.values()).alias("failed"),
            _flags(labels.values()).alias("labels"),
        )
        .mapInArrow(_count_survivors(len(names), len(labels)), "part string, survivors array<long>")
        .groupBy("part")
        .agg(*(F.expr(f"sum(survivors[{i}])").alias(f"_{i}") for i in range(len(groups) * subsets)))
    )
    survivors = counted.select(
        "part",
        *(_literal([f"_{g * subsets + s}" for s in range(subsets)]).alias(name) for g, name in enumerate(groups)),
    )
    # Cut here, or each of the many expressions below would repeat the sums.
    return _steps(stored(survivors, "filter-survivors"), names, list(labels))


def _flags(conditions) -> Column:
    """One number with a bit for each condition that holds."""
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0)).cast("int")


def _count_survivors(filters: int, labels: int):
    survived = survival_words(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            which, held = parts.indices.to_numpy(), batch.column(2).to_numpy()
            words = survived[batch.column(1).to_numpy()]
            counts = [
                np.concatenate(
                    [positional_popcount(words[own], 1 << filters)]
                    + [positional_popcount(words[own & (held >> i & 1 == 1)], 1 << filters) for i in range(labels)]
                )
                for own in (which == p for p in range(len(parts.dictionary)))
            ]
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary, pa.array(counts, pa.list_(pa.int64()))], ["part", "survivors"]
            )

    return run


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters, a word whose bit S tells whether subset S removes nothing."""
    subsets = np.arange(1 << filters, dtype=np.uint32)
    survives = (subsets[:, None] & subsets) == 0
    return (survives.astype(np.uint64) << subsets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def positional_popcount(words: np.ndarray, bits: int = 32) -> np.ndarray:
    """How many of the words have each bit set.

    Three words are added bit by bit into a sum and a carry of twice its
    weight, until at most two words of each weight are left to be counted.
    """
    counts, weight = np.zeros(bits, np.int64), 1
    places = np.arange(bits, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> places & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _steps(survivors: DataFrame, names: list[str], labels: list[str]) -> DataFrame:
    """Every order and step of each part, from the survivors of every subset."""
    everything = (1 << len(names)) - 1
    # What a filter removes after each subset of the others, times the number
    # of orders in which exactly that subset comes before it.
    shapley = F.transform(
        _literal([_order_weights(i, len(names)) for i in range(len(names))]),
        lambda weights: F.aggregate(F.zip_with("all", weights, lambda n, w: n * w), F.lit(0).cast("long"), lambda a, b: a + b),
    )
    name = F.lit(names)
    steps = (
        survivors.withColumn("_shapley", shapley)
        .withColumn("_order", F.explode(_literal([list(order) for order in permutations(range(len(names)))])))
        .select("*", F.posexplode("_order").alias("_at", "_filter"))
        .withColumn("_own", F.expr("shiftleft(1, _filter)"))
        .withColumn("_before", F.expr("aggregate(slice(_order, 1, _at), 0, (seen, i) -> seen + shiftleft(1, i))"))
    )
    before, own = F.col("_before"), F.col("_own")

    def lost(group: str) -> Column:
        return F.get(group, before) - F.get(group, before + own)

    failing = F.get("all", F.lit(0)) - F.get("all", own)
    return steps.select(
        "part",
        F.array_join(F.transform("_order", lambda i: F.get(name, i)), "").alias("filter_order"),
        (F.col("_at") + 1).alias("step"),
        F.get("all", before + own).alias("kept"),
        lost("all").alias("removed"),
        (failing - lost("all")).alias("redundant"),
        (F.get("all", F.lit(everything) - own) - F.get("all", F.lit(everything))).alias("unique_fails"),
        *(lost(label).alias(f"{label}_lost") for label in labels),
        F.get("_shapley", F.col("_filter")).alias("shapley"),
    )


def _order_weights(own: int, filters: int) -> list[int]:
    """Weight of every subset's survivors in what one filter removes over all orders."""
    weights = []
    for subset in range(1 << filters):
        before = (subset & ~(1 << own)).bit_count()
        weights.append((-1 if subset >> own & 1 else 1) * factorial(before) * factorial(filters - 1 - before))
    return weights


def _literal(values: list) -> Column:
    """An array of numbers, column names or such arrays, parsed in one go."""
    return F.expr(str(values).replace("[", "array(").replace("]", ")").replace("'", ""))


def with_later_copies(docs: DataFrame, id_column: str, digest_column: str, name: str = "is_copy") -> DataFrame:
    """Add whether a row with a smaller id has the same digest.

    Only digests that several ids share take part in the join, and their
    smallest ids are found before it, so large groups of copies stay cheap.
    Rows without an id come after all others; those that repeat one are no copies of each other.
    """
    groups = docs.groupBy(F.col(digest_column).alias("_digest")).agg(
        F.min(id_column).alias("_first"), F.max(id_column).alias("_last"), F.count_if(F.col(id_column).isNull()).alias("_unnamed")
    )
    # Stored, so that the join has two plain inputs and can split a hot digest.
    shared = stored(
        groups.where((F.col("_first") < F.col("_last")) | (F.col("_unnamed") > 0)).select("_digest", "_first"),
        "shared-digests",
    )
    later = F.coalesce(F.col(id_column) > F.col("_first"), F.col(id_column).isNull() & F.col("_first").isNotNull())
    return docs.join(shared, F.col(digest_column) == F.col("_digest"), "left").select(
        *(F.col(f"`{c}`") for c in docs.columns if c != name), later.alias(name)
    )
