"""The filter audit against applying every order of filters row by row."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.llm import audit, jobs


def applied(rows, names, labels):
    """`rows` are (part, failed names, labels held)."""
    expected = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        removed_by = dict.fromkeys(names, 0)
        for order in permutations(names):
            alive = own
            for step, name in enumerate(order, 1):
                gone = [r for r in alive if name in r[1]]
                alive = [r for r in alive if name not in r[1]]
                removed_by[name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(alive),
                    len(gone),
                    sum(name in r[1] for r in own) - len(gone),
                    sum(r[1] == {name} for r in own),
                    *(sum(label in r[2] for r in gone) for label in labels),
                )
        for order in permutations(names):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step] += (removed_by[name],)
    return expected


@pytest.mark.parametrize("names", ["A", "ABC", "ABCDE"])
def test_audit_matches_filters_applied_in_turn(spark, names):
    rng = random.Random(len(names))
    rows = [
        (rng.choice(["en", "de", None]), {n for n in names if rng.random() < 0.3}, {x for x in ("good", "toxic") if rng.random() < 0.4})
        for _ in range(300)
    ]
    # Nulls are conditions that do not hold; a column is named like a result.
    flags = [(p, *(n in f or None for n in names), "good" in h, "toxic" in h or None, 1) for p, f, h in rows]
    schema = f"part string, {''.join(f'{n} boolean, ' for n in names)}good boolean, toxic boolean, kept int"
    table = spark.createDataFrame(flags, schema).repartition(3)
    failures, labels = ({n: F.col(n) for n in group} for group in (names, ("good", "toxic")))
    found = audit.audit_filters(table, failures, F.col("part"), labels)
    expected = applied([(p or "", f, h) for p, f, h in rows], names, labels)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == expected
    assert audit.audit_filters(table.limit(0), failures, F.col("part")).count() == 0


def test_positional_popcount():
    for size in (0, 1, 2, 3, 7, 1000, 4097):
        words = np.random.default_rng(size).integers(0, 1 << 32, size, np.uint64).astype(np.uint32)
        assert list(audit.positional_popcount(words)) == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_filters_of_the_job(spark, tmp_path):
    """Each text fails exactly the filters named beside it."""
    varied = " ".join(f"w{i}" for i in range(120))
    texts = [
        (1, varied, ""), (2, varied, "E"), (3, None, "A"), (4, "", "AE"), (5, " \t\n", "A"),
        (6, " ".join(["Same\x85thing here"] * 60), "B"), (7, varied.upper(), "C"), (8, varied + " a|b", "D"),
        (9, "one two #", "AD"), (10, "X" * 5000, "AC"), (11, "la la la", "AB"),
    ]
    spark.createDataFrame([(i, t, "en") for i, t, _ in texts], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (7, None, None), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    held = {i: {n for n, x in (("good", q), ("toxic", t)) if x} for i, q, t in labels}
    expected = applied([("en", set(f), held.get(i, set())) for i, _, f in texts], "ABCDE", ("good", "toxic"))
    found = jobs.filter_interactions(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected


def test_later_copies(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (None, "a"), (2, "b"), (2, "b"), (None, "c"), (4, None), (5, None)]
    found = audit.with_later_copies(spark.createDataFrame(rows, "id int, digest string"), "id", "digest").collect()
    assert sorted((r["id"] or 0, r["digest"] or "") for r in found if r["is_copy"]) == [(0, "a"), (3, "a")]
    assert len(found) == len(rows)
