"""Near-duplicates by shared shingles against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from marketlane.llm import minhash

WORDS = [f"{a}{b}" for a in ("mo", "ka", "ri", "lu") for b in ("ta", "ne", "so", "vi", "")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def texts():
    """Made-up texts: variants at all distances, short and odd ones, repeats."""
    rng = random.Random(11)
    found = [None, "", " \n\t", "one", "ONE", "one ", "a b", "a  B", "a b c", "b a", "É b c", "é b c", "x" * 70000, "la " * 300]
    for changes in (1, 2, 4, 8, 16):
        base = rng.choices(WORDS, k=120)
        for _ in range(14):
            own = list(base)
            for at in rng.sample(range(120), rng.randint(0, changes)):
                own[at] = f"{own[at]}{rng.randint(0, 9)}"
            found.append(" ".join(own))
    return found + found[:20]


@pytest.mark.parametrize("crowded, block", [(50, 1000), (2, 1000), (2, 5)])
def test_groups_match_all_pairs(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)
    own = [shingles(t) for t in texts()]
    group = list(range(len(own)))
    linked = [
        [j for j, b in enumerate(own) if a and 100 * len(a & b) >= 85 * len(a | b)] or [i] for i, a in enumerate(own)
    ]
    for _ in own:
        group = [min(group[j] for j in near) for near in linked]
    # A column named like a result, nulls beside it.
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts())], "doc_id long, text string, n_shingles int")
    found = minhash.near_duplicates(rows.repartition(4), crowded=crowded).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(own)}
    assert len(found) == len(own)


def test_repeated_and_missing_ids(spark):
    first, second = (" ".join(random.Random(i).choices(WORDS, k=60)) for i in (1, 2))
    rows = [(7, first), (7, first), (7, second), (None, first), (None, second), (None, None), (3, second + " x")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 3), (0, 7), (3, 3), (7, 3), (7, 7), (7, 7)]
    none = minhash.near_duplicates(spark.createDataFrame([], "doc_id int, text string"))
    assert none.count() == 0 and none.columns == ["doc_id", "n_shingles", "component_id"]


def test_overlaps():
    rng = random.Random(0)
    sets = [{rng.randint(0, 9000) for _ in range(rng.randint(1, 900))} for _ in range(40)]
    flat = np.array([x for s in sets for x in s])
    assert minhash.overlaps(flat, np.array([len(s) for s in sets])).tolist() == [[len(a & b) for b in sets] for a in sets]
