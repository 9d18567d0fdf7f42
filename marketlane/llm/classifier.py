"""Text classifier with learned vectors of words and their character n-grams.

A document is the average of the vectors of all its features: hashed words,
hashed character n-grams of the words, and hashed pairs of neighbouring
words. A softmax layer turns the average into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.texts import distinct, text_bytes, text_slices

BUCKETS = 1 << 16
NGRAMS = (3, 4)
_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Classifier:
    """Feature vectors (buckets x size), and the softmax layer (size x 2) with its bias."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs: DataFrame, label: str, text_column: str = "text", size: int = 8, epochs: int = 8, rate: float = 40.0
) -> Classifier:
    """Train on rows with a 0/1 `label`; other rows are ignored.

    The features of all rows are gathered on the driver, at most `BUCKETS`
    numbers a row, so pass a bounded sample. Without rows of both labels the
    model gives every text the same score.
    """
    rows = docs.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int").alias("label"), _features(F.col(text_column)).alias("features")
    )
    table = rows.toArrow()
    labels = table["label"].to_numpy()
    ids, weights = (table["features"].combine_chunks().field(i) if len(labels) else [] for i in (0, 1))
    random = np.random.default_rng(1)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, 2), np.float32)
    ones = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.log([1 - ones, ones]).astype(np.float32)
    if len(set(labels)) < 2:
        return Classifier(vectors, layer, bias)
    # A fixed order of rows, so that the model does not depend on the partitioning.
    documents = sorted(zip(labels.tolist(), ids, weights), key=lambda d: (d[0], len(d[1]), d[1].values.to_pylist()[:50]))
    documents = [(y, i.values.to_numpy(), w.values.to_numpy()) for y, i, w in documents]
    steps = epochs * len(documents)
    for step in range(steps):
        if step % len(documents) == 0:
            order = random.permutation(len(documents))
        label_, ids_, weights_ = documents[order[step % len(documents)]]
        if not len(ids_):
            continue
        mean = weights_ @ vectors[ids_]
        slope = _softmax(mean @ layer + bias)
        slope[label_] -= 1
        speed = 1 - step / steps
        vectors[ids_] -= rate * speed * weights_[:, None] * (layer @ slope)
        layer -= 0.5 * speed * np.outer(mean, slope)
        bias -= 0.05 * speed * slope
    return Classifier(vectors, layer, bias)


def score(text: Column, model: Classifier) -> Column:
    """Probability of label 1 for whole texts; an empty or null text gets that of no features."""
    worth = (model.vectors @ (model.layer[:, 1] - model.layer[:, 0])).astype(float)
    base = float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        for part in text_slices(iter([batch]), "text"):
            words = read_words(part.column(0))
            total = sum(_by_word(words, worth[bucket], valid) for bucket, valid in word_features(words))
            sums = _by_text(words, total[words.which]) + _by_text(words, *_pairs(words, worth))
            counts = features_per_text(words)
            found.append(1 / (1 + np.exp(-base - sums / np.maximum(counts, 1))))
        return pa.array(np.concatenate(found))

    return scored(text)


@dataclass(frozen=True)
class Words:
    """Distinct words in a row, padded with a space on either side, and the words of each text."""

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    which: np.ndarray
    first: np.ndarray


def read_words(texts: pa.Array) -> Words:
    data, starts = text_bytes(texts)
    space = np.zeros(256, bool)
    space[list(b" \t\n\x0b\x0c\r")] = True
    spaced = space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = spaced[:-1] & ~spaced[1:]
    cut[starts] = True
    bounds = np.flatnonzero(cut) if len(data) else np.zeros(1, int)
    pieces = distinct(data, bounds)
    trimmed = pc.ascii_trim_whitespace(pieces.dictionary.cast(pa.large_string()))
    nothing, blank = (pa.scalar(t, pa.large_string()) for t in ("", " "))
    flat, edges = text_bytes(pc.binary_join_element_wise(nothing, trimmed, nothing, blank))
    lengths = np.diff(edges)
    powers = np.multiply.accumulate(np.full(max([1, *lengths]), _PRIME))
    place = np.arange(len(flat)) - np.repeat(edges[:-1], lengths)
    hashes = np.add.reduceat(flat * powers[place], edges[:-1]) if len(lengths) else np.zeros(0, np.uint64)
    return Words(flat, edges, hashes, pieces.indices.to_numpy(), np.searchsorted(bounds, starts))


def _bucket(values: np.ndarray) -> np.ndarray:
    return ((values * _MIX) >> np.uint64(48)).astype(np.int64)


def word_features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets by byte of the distinct words, and which of them are features.

    The word itself stands at its first byte, an n-gram at the byte where it
    begins. N-grams are counted in bytes.
    """
    lengths = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], lengths) - np.arange(len(words.data))
    own = np.zeros(len(words.data), bool)
    own[words.bounds[:-1]] = True
    found = [(np.repeat(_bucket(words.hashes), lengths), own)]
    for n in NGRAMS:
        rolled = np.full(len(words.data), np.uint64(n))
        for k in range(n):
            rolled = rolled * _PRIME + np.roll(words.data, -k)
        found.append((_bucket(rolled), left >= n))
    return found


def _by_word(words: Words, values: np.ndarray, valid: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values * valid, words.bounds[:-1]) if len(words.hashes) else np.zeros(0)


def _pairs(words: Words, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bucket, valid = word_pairs(words)
    return worth[bucket], valid


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and the next one, and whether the next is in the same text.

    The hash of a pair is the exclusive or of its words' hashes, so all
    immediate repetitions share one vector, whatever the word.
    """
    hashes = words.hashes[words.which]
    valid = np.ones(len(hashes), bool)
    valid[words.first[1:][words.first[1:] > 0] - 1] = False
    return _bucket(np.uint64(7) + (hashes ^ np.roll(hashes, -1))), valid


def _by_text(words: Words, values: np.ndarray, valid: np.ndarray | bool = True) -> np.ndarray:
    """Sum over the words of each text."""
    out = np.zeros(len(words.first) - 1)
    filled = np.flatnonzero(np.diff(words.first))
    if len(filled):
        out[filled] = np.add.reduceat(values * valid, words.first[filled])
    return out


def features_per_text(words: Words) -> np.ndarray:
    counts = sum(_by_word(words, np.ones(len(words.data)), valid) for _, valid in word_features(words))
    return _by_text(words, counts[words.which]) + np.maximum(np.diff(words.first) - 1, 0)


def _features(text: Column) -> Column:
    """Buckets of a text's features, each once, and their shares."""

    @F.arrow_udf("ids array<int>, weights array<float>")
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for i in range(len(texts)):
            words = read_words(texts.slice(i, 1))
            times = np.bincount(words.which, minlength=len(words.hashes))
            counts = np.zeros(BUCKETS)
            for bucket, valid in word_features(words):
                np.add.at(counts, bucket[valid], np.repeat(times, np.diff(words.bounds))[valid])
            bucket, valid = word_pairs(words)
            np.add.at(counts, bucket[valid], 1)
            ids = np.flatnonzero(counts)
            rows.append((ids.astype(np.int32), (counts[ids] / max(1, counts.sum())).astype(np.float32)))
        kinds = (pa.list_(pa.int32()), pa.list_(pa.float32()))
        columns = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["ids", "weights"])

    return features(text)


def _softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max())
    return raised / raised.sum()
