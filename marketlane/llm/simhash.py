"""SimHash near-duplicates: documents whose fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.components import connected_components
from marketlane.llm.tables import stored
from marketlane.llm.texts import text_slices

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 17


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    crowded: int = 200,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of few bits.

    Returns one row per document: its id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id that can be reached over links between
    fingerprints with at most `max_distance` differing bits. Other columns are
    ignored. A null, empty or blank text has fingerprint zero and is linked
    like any other; repeated rows stay; a null id never names a component.

    Fingerprints are compared once however many documents share them. A block
    with more than `crowded` of them is not compared pair by pair (see
    `fingerprint_links`), so groups of copies of any size stay affordable.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("bits").agg(F.min(id_column).alias("first_id")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups.select("bits"), max_distance, crowded))
    rooted = stored(
        groups.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
            "root", F.coalesce("root", "bits")
        ),
        "fingerprint-roots",
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        id_column, F.lpad(F.lower(F.hex("bits")), BITS // 4, "0").alias("fingerprint"), "component_id"
    )


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """64-bit SimHash of every whole text: (id, bits).

    Words are separated by ASCII white space and A-Z count as a-z. A bit is
    set if it is set in more than half of the hashes of the word shingles,
    repeats included. A text with fewer words is one shingle.
    """
    narrow = docs.select(id_column, F.col(text_column).alias("text"))
    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, bits long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([simhash(t or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [id_column, "bits"])

    return narrow.mapInArrow(run, schema)


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text in UTF-8; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def fingerprint_links(prints: DataFrame, max_distance: int, crowded: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within `max_distance` bits of each other.

    `prints` has distinct `bits`. They are cut into `max_distance + 2` blocks;
    two close fingerprints agree in at least two of them, so each pair of
    blocks is a key to join on, and the distance of the pairs found is then
    verified.

    Fingerprints under a key that more than `crowded` of them share are linked
    by their surroundings instead: two of them are close exactly if flipping
    at most half of `max_distance` bits (rounded up on one side) can make them
    equal. Every flipped value ties its origins to the smallest one, which
    takes rows in proportion to the fingerprints, not to their pairs.
    """
    keys = _block_keys(max_distance + 2)
    blocks = stored(
        prints.select("bits", F.posexplode(F.array(*keys)).alias("which", "value")), "fingerprint-blocks"
    )
    sizes = blocks.groupBy("which", "value").agg(F.count("*").alias("n")).where("n > 1")
    small = sizes.where(F.col("n") <= crowded).select("which", "value")
    shared = stored(blocks.join(small, ["which", "value"], "left_semi"), "shared-blocks")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = (
        shared.withColumnRenamed("bits", "a")
        .join(shared.withColumnRenamed("bits", "b"), ["which", "value"])
        .where((F.col("a") < F.col("b")) & near)
        .select("a", "b")
    )
    large = sizes.where(F.col("n") > crowded).select("which", "value")
    dense = blocks.join(large, ["which", "value"], "left_semi").select("bits").distinct()
    return pairs.union(_surrounding_links(dense, max_distance))


def _block_keys(blocks: int) -> list:
    """One key for each pair of blocks: the fingerprint with all other bits cleared."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [F.col("bits").bitwiseAND(F.lit(_signed(a | b))) for a, b in combinations(masks, 2)]


def _surrounding_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links through values that two fingerprints can both be turned into."""
    near, far = max_distance // 2, max_distance - max_distance // 2

    def flips(most: int) -> list[int]:
        chosen = (c for n in range(most + 1) for c in combinations(range(BITS), n))
        return [_signed(sum(1 << i for i in c)) for c in chosen]

    def turned(most: int) -> DataFrame:
        masks = F.array(*map(F.lit, flips(most)))
        return prints.select("bits", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("bits")))).alias("value"))

    least = turned(near).groupBy("value").agg(F.min("bits").alias("a"))
    return turned(far).join(least, "value").where("a != bits").select("a", F.col("bits").alias("b"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
