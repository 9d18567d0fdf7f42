"""MinHash near-duplicates: documents that share most of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.components import connected_components
from marketlane.llm.tables import stored
from marketlane.llm.texts import distinct, text_bytes, text_slices

# A chunk of a signature is one long of four 16-bit symbols.
SYMBOLS = 4
MISSED = 5e-6
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    similarity: int = 85,
    crowded: int = 50,
) -> DataFrame:
    """Group documents linked by steps of at least `similarity` percent.

    Similarity is that of the sets of distinct word shingles: shared ones by
    all of both. Words are separated by ASCII white space, A-Z count as a-z,
    and a text with fewer words is one shingle. Every link is confirmed on the
    full sets. Returns one row per document: its id, `n_shingles` and
    `component_id`, the smallest id that can be reached. Texts without a word
    are linked with nothing; repeated rows stay; a null id never names a
    component. Other columns are ignored.

    Equal sets are compared once however many documents share them. Signatures
    are cut into chunks of four symbols. Two that differ in fewer than half of
    all symbols have a chunk where at most one differs, so they meet in one of
    the keys made by leaving out each symbol in turn. A pair that is similar
    enough differs in more with a probability under 5 in a million.

    Sets under a key that more than `crowded` of them share are first compared
    with one of their number. If that does not link them all, they are
    compared block by block inside tasks, which return no pairs but trees.
    """
    prints = stored(set_signatures(docs, id_column, text_column, shingle_words, similarity), "shingle-signatures")
    sets = stored(
        prints.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(id_column).alias("first_id"),
            F.any_value("n_shingles").alias("n"),
            F.any_value("signature").alias("signature"),
        ),
        "shingle-sets",
    )
    members = _shared_keys(sets)
    texts = docs.select(F.col(id_column).alias("first_id"), F.col(text_column).alias("text"))
    links = _confirmed(_candidates(members, similarity, crowded), sets, texts, shingle_words, similarity)
    roots = stored(connected_components(links), "shingle-components")
    apart = _unresolved(members.where(F.col("sharing") > crowded), roots)
    if not apart.isEmpty():
        more = _links_in_blocks(apart, sets, texts, shingle_words, similarity)
        roots = stored(connected_components(links.union(more)), "shingle-components")
    rooted = stored(
        sets.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
            "digest", "first_id", F.coalesce("root", "digest").alias("root")
        ),
        "shingle-roots",
    )
    # Most components are one set: only the others need a second look.
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("digest", "component_id")
    return prints.join(named, "digest", "left").select(
        id_column,
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(id_column)).alias("component_id"),
    )


def symbols_needed(similarity: int) -> int:
    """Symbols of a signature, so that similar sets rarely differ in half of them."""
    differ = 1 - similarity / 100
    for size in range(2 * SYMBOLS, 1000, SYMBOLS):
        if sum(comb(size, i) * differ**i * (1 - differ) ** (size - i) for i in range(size // 2, size + 1)) < MISSED:
            return size
    raise ValueError(f"signatures cannot find pairs of {similarity}% similarity")


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the word shingles of each text."""
    data, starts = text_bytes(texts)
    letter = ~_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    inner = starts[:-1][starts[:-1] < len(data)]
    begins[inner] = letter[inner]
    at = np.flatnonzero(begins)
    before = np.concatenate([[0], np.cumsum(letter)])
    words = distinct(_LOWER[data[letter]], np.append(before[at], before[-1]))
    known = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    hashes = np.append(known[words.indices.to_numpy()], np.zeros(size, np.uint64))
    first = np.searchsorted(at, starts)
    found = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        count = min(size, end - begin)
        joined = np.zeros(max(1, end - begin - size + 1) if count else 0, np.uint64)
        for k in range(count):
            joined = _mixed(joined + hashes[begin + k : begin + k + len(joined)])
        found.append(np.unique(joined))
    return found


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over all others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of the least hash under each of several hash functions."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, (shingles[at : at + (1 << 14), None] * factors).min(axis=0))
    return (_mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)


def set_signatures(docs: DataFrame, id_column: str, text_column: str, size: int, similarity: int) -> DataFrame:
    """(id, n_shingles, digest of the set, signature) of every whole text."""
    symbols = symbols_needed(similarity)
    factors = np.random.RandomState(0).randint(0, 1 << 62, symbols).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            sets = shingle_sets(batch.column("text"), size)
            signs = [signature(s, factors).view(np.int64) if len(s) else None for s in sets]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array(signs, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], [id_column, "n_shingles", "digest", "signature"]
            )

    return docs.select(id_column, F.col(text_column).alias("text")).mapInArrow(
        run, f"`{id_column}` {kind}, n_shingles long, digest binary, signature array<long>"
    )


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _shared_keys(sets: DataFrame) -> DataFrame:
    """Sets under each key that at least two share: (key, sharing, shingles, digest, n, signature)."""
    masks = F.array(*(F.lit(~_signed(0xFFFF << 16 * i)) for i in range(SYMBOLS)))
    keys = (
        sets.select("digest", "n", F.posexplode("signature").alias("chunk", "symbols"))
        .select("digest", "n", "chunk", "symbols", F.explode(masks).alias("mask"))
        .select("digest", "n", F.xxhash64("chunk", "mask", F.col("symbols").bitwiseAND(F.col("mask"))).alias("key"))
    )
    sizes = stored(
        keys.groupBy("key").agg(F.count("*").alias("sharing"), F.sum("n").alias("shingles")).where("sharing > 1"),
        "key-sizes",
    )
    shared = keys.drop("n").join(sizes, "key")
    return stored(shared.join(sets.select("digest", "n", "signature"), "digest"), "shared-keys")


def _candidates(members: DataFrame, similarity: int, crowded: int) -> DataFrame:
    """Pairs (a, b) to confirm: all under small keys, and all with one set under crowded ones."""
    few, many = members.where(F.col("sharing") <= crowded), members.where(F.col("sharing") > crowded)
    one = many.groupBy("key").agg(F.min_by(F.struct("digest", "n", "signature"), "digest").alias("a"))
    row = F.struct("digest", "n", "signature")
    pairs = (
        few.select("key", row.alias("a"))
        .join(few.select("key", row.alias("b")), "key")
        .union(one.join(many.select("key", row.alias("b")), "key"))
    )
    lanes = " + ".join(f"int(((x ^ y) & {_signed(0xFFFF << 16 * i)}L) != 0)" for i in range(SYMBOLS))
    differ = F.expr(f"aggregate(zip_with(a.signature, b.signature, (x, y) -> {lanes}), 0, (s, n) -> s + n)")
    alike = 2 * differ < symbols_needed(similarity)
    smaller, larger = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    chosen = pairs.where("a.digest < b.digest").where(100 * smaller >= similarity * larger).where(alike)
    return chosen.select(F.col("a.digest").alias("a"), F.col("b.digest").alias("b")).distinct()


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _with_shingles(wanted: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the digests in `wanted`: (digest, hashes), from one text of each."""
    named = wanted.distinct().join(sets.select("digest", "first_id"), "digest")
    needed = texts.join(named, texts["first_id"].eqNullSafe(named["first_id"])).select("digest", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            found = shingle_sets(batch.column("text"), size)
            # Rows that repeat an id may have another text.
            own = [_digest(s) == d for s, d in zip(found, batch.column(0).to_pylist())]
            columns = [batch.column(0), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "hashes"]).filter(pa.array(own))

    return needed.mapInArrow(run, "digest binary, hashes array<long>").groupBy("digest").agg(
        F.any_value("hashes").alias("hashes")
    )


def _similar(shared: Column, n: Column, similarity: int) -> Column:
    """Whether `shared` of `n` shingles, counted in both sets, are enough."""
    return 100 * shared >= similarity * (n - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = stored(pairs, "candidate-pairs")
    full = stored(
        _with_shingles(pairs.select(F.explode(F.array("a", "b")).alias("digest")), sets, texts, size), "compared-sets"
    )
    left, right = (full.select(F.col("digest").alias(c), F.col("hashes").alias(f"{c}_hashes")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("a_hashes", "b_hashes")).cast("long")
    n = (F.size("a_hashes") + F.size("b_hashes")).cast("long")
    return stored(both.where(_similar(shared, n, similarity)).select("a", "b"), "confirmed-pairs")


def _unresolved(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the keys whose sets are not all in one component."""
    labelled = members.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "root", F.coalesce("root", "digest")
    )
    open_keys = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return stored(labelled.join(open_keys.select("key"), "key", "left_semi").drop("signature"), "unresolved-keys")


def _links_in_blocks(members: DataFrame, sets: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Trees over the similar sets of each key, found by comparing blocks of bounded size."""
    blocks = F.ceil(F.greatest(F.col("sharing") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("digest"), "blocks"))
    full = stored(_with_shingles(members.select("digest"), sets, texts, size), "block-sets")
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "digest", "root"
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        digests, block = rows["digest"].to_pylist(), rows["block"].to_numpy()
        _, roots = np.unique(np.array(rows["root"].to_pylist(), object), return_inverse=True)
        n = pa.compute.list_value_length(rows["hashes"]).to_numpy()
        shared = overlaps(rows["hashes"].combine_chunks().flatten().to_numpy(), n)
        linked = 100 * shared >= similarity * (n[:, None] + n - shared)
        linked &= roots[:, None] != roots
        if rows["low"][0] != rows["high"][0]:
            linked &= block[:, None] != block
        least = np.arange(len(n))
        while (lower := np.minimum(least, np.where(linked, least, len(n)).min(axis=1))).tolist() != least.tolist():
            least = lower
        tied = np.flatnonzero(least != np.arange(len(n)))
        ends = [pa.array([digests[i] for i in own], pa.binary()) for own in (least[tied], tied)]
        return pa.table(ends, ["a", "b"])

    return stored(
        pairs.join(full, "digest").groupBy("key", "low", "high").applyInArrow(compare, "a binary, b binary").distinct(),
        "block-links",
    )


def overlaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of shared hashes of every two sets, given one after the other."""
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Hashes of a single set are shared with none.
    common = count > 1
    number = np.cumsum(common) - 1
    owner, which = owner[common[which]], number[which[common[which]]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    shared = np.diag(sizes).astype(np.float32)
    width = 4096
    for low in range(0, int(common.sum()), width):
        own = slice(*np.searchsorted(which, [low, low + width]))
        held = np.zeros((len(sizes), width), np.float32)
        held[owner[own], which[own] - low] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, sizes)
    return shared.astype(np.int64)
