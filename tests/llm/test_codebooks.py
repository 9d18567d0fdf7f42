"""Vector compression against a version that compares everything in every round."""

import random
from hashlib import sha256

import numpy as np
import pytest

from marketlane.llm import codebooks, jobs

PARTS, ENTRIES, ROUNDS = 8, 16, 6


def compressed(rows):
    """Codes, errors and codebooks of (id, label, vector), all vectors of one length."""
    numbers = [np.floor(4096 * np.array(v, float)).astype(int).astype(object).reshape(PARTS, -1) for _, _, v in rows]
    books = [[n[p] for n in numbers[:ENTRIES]] for p in range(PARTS)]

    def assign():
        far = [[[sum((n[p] - e) ** 2) for e in books[p]] for p in range(PARTS)] for n in numbers]
        return [[(min(d), d.index(min(d))) for d in own] for own in far]

    for _ in range(ROUNDS):
        found = assign()
        for p in range(PARTS):
            for k in range(len(books[p])):
                own = [n[p] for n, f in zip(numbers, found) if f[p][1] == k]
                books[p][k] = sum(own) // len(own) if own else books[p][k]
    found = assign()
    return [("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for f in found], books


def vectors(count, size=16):
    rng = random.Random(count)
    # Few distinct values, so that distances tie and some vectors are equal.
    return [(i, rng.choice([None, 1, 2]), [rng.choice([-0.5, -0.1, 0.0, 0.1003, 0.7]) for _ in range(size)]) for i in range(count)]


@pytest.mark.parametrize("count", [0, 1, 9, 300])
def test_codes_match_full_comparison(spark, tmp_path, count):
    rows = vectors(count)
    broken = [(-1, 1, None), (-2, 1, []), (-3, 1, [0.1, None]), (-4, 1, [float("nan")] * 16), (-5, 1, [float("inf")] * 16), (-6, None, [1.0])]
    table = spark.createDataFrame(rows + broken * (count > 1), "vec_id long, label int, embedding array<float>")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = [(i, label, [float(np.float32(x)) for x in v]) for i, label, v in rows]
    codes, books = compressed(exact)
    digest = sha256(",".join(str(n) for book in books for entry in book for n in entry).encode()).hexdigest()
    by_label = {}
    for (_, label, _), (_, error) in zip(rows, codes):
        by_label[label] = by_label.get(label, 0) + error
    expected = {(i, code, error, by_label[label], digest) for (i, label, _), (code, error) in zip(rows, codes)}
    assert {tuple(r) for r in jobs.vector_codes(spark, str(tmp_path)).collect()} == expected


def test_columns_and_repeated_rows(spark):
    """Columns named like results are replaced, others stay; every row counts."""
    rows = [(1, [0.5, 0.25], "x", "y")] * 3 + [(None, [9e9, -9e9], None, None)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, codes string, row string")
    found, books = codebooks.compress_vectors(table, parts=2, entries=4)
    assert found.columns == ["vec_id", "row", "codes", "error"]
    assert sorted((r["vec_id"] or 0, r["row"], bytes(r["codes"]), r["error"]) for r in found.collect()) == [
        (0, None, b"\x03\x03", 0), (1, "y", b"\0\0", 0), (1, "y", b"\0\0", 0), (1, "y", b"\0\0", 0)
    ]
    assert [b.shape for b in books] == [(4, 1), (4, 1)]


def test_nearest_after_some_entries_moved():
    rng = np.random.default_rng(5)
    parts, book = rng.integers(-9, 9, (500, 2)), rng.integers(-9, 9, (16, 2))
    everything = np.ones(16, bool)
    codes, distances = codebooks.nearest(parts, book, everything, np.zeros(500), np.zeros(500, int))
    for chosen in ([], [3], [0, 7, 15], range(16)):
        later, moved = book.copy(), np.isin(np.arange(16), list(chosen))
        later[moved] = rng.integers(-9, 9, (moved.sum(), 2))
        expected = codebooks.nearest(parts, later, everything, codes, distances)
        assert all((a == b).all() for a, b in zip(codebooks.nearest(parts, later, moved, codes, distances), expected))
