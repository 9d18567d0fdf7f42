"""Linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

# Letters become a or A, digits 9, white space a space; other ASCII stays.
SHAPE = bytes(
    65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b > 127 else 57 if 48 <= b < 58 else 32 if b in b" \t\n\x0b\x0c\r" else b
    for b in range(256)
)
_EDGES = b".,;:!?\"'()[]{}<>#*$%&|"
_PATTERNS = [
    rb"[^9@]*",  # no digit, no address sign
    rb"[^@]+@[^@]+\.[aA]+",
    rb"[aA9._-]+[(\[][aA]{2}[)\]][aA9-]+(\.[aA9-]+)*\.[aA]+",
    rb"9{1,3}(\.9{1,3}){3}",
    rb"9+",
    rb"9{4}",
    rb"9+([.,]9+)?",
    rb"9{4}([-. ]9{4}){3}",
    rb"9{2,4}([-./]9{2,4}){2}",
    rb"9{4}-99-99|99?[./]99?[./]9{2,4}|99?:99(:99)?",
    rb"9{2,5}-9{3,8}",
    rb".*9/9.*",
    rb".*[aA]9.*|.*9[aA].*",
]
_SHAPES = [re.compile(p, re.DOTALL) for p in _PATTERNS]
_DIGITS = (0, 1, 2, 3, 4, 5, 7, 9, 12, 15, 16, 17, 20)


def shape_features(shape: bytes) -> np.ndarray:
    """What the model sees of a word: which forms its shape has, and its digits."""
    word = shape.strip()
    core = word.strip(_EDGES)
    digits = core.count(b"9")
    found = [1.0, word.startswith(b"+"), word.startswith(b"("), b")" in word[1:]]
    found += [p.fullmatch(core) is not None for p in _SHAPES]
    found += [lo <= digits < hi for lo, hi in zip(_DIGITS, (*_DIGITS[1:], 1 << 62))]
    return np.array(found, float)


@dataclass(frozen=True)
class Crf:
    """Emission weights (features x labels) and label transitions; label 0 is "outside"."""

    labels: tuple[str, ...]
    emission: np.ndarray
    transition: np.ndarray

    def certain(self, scores: np.ndarray) -> np.ndarray:
        """Words that are outside on every best path, whatever surrounds them.

        Holds where the lead of "outside" exceeds all that any other label
        could gain from its neighbours, so the chain can be cut there without
        changing the result.
        """
        t = self.transition
        gain = (t - t[:, :1]).max(axis=0) + (t - t[:1]).max(axis=1)
        return (scores[:, :1] - scores[:, 1:] > gain[1:]).all(axis=1)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best labels (Viterbi) of a batch of equally long runs between outside words."""
        batch, length, _ = scores.shape
        best = scores[:, 0] + self.transition[0]
        back = np.zeros(scores.shape, np.int8)
        for i in range(1, length):
            paths = best[:, :, None] + self.transition
            back[:, i] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, i]
        labels = np.zeros((batch, length), np.int8)
        labels[:, -1] = (best + self.transition[:, 0]).argmax(axis=1)
        for i in range(length - 1, 0, -1):
            labels[:, i - 1] = back[np.arange(batch), i, labels[:, i]]
        return labels


def train(
    sentences: list[list[tuple[str, str]]], labels: tuple[str, ...], steps: int = 400, decay: float = 0.002
) -> Crf:
    """Fit by gradient ascent (Adam) on the likelihood of labelled sentences.

    `sentences` are lists of (word, label). Each is taken to stand between
    outside words.
    """
    k, length = len(labels), max(map(len, sentences)) + 2
    shapes = [[shape_features(w.encode().translate(SHAPE)) for w, _ in s] for s in sentences]
    x = np.zeros((len(sentences), length, len(shapes[0][0])))
    y = np.zeros((len(sentences), length), int)
    for i, (sentence, features) in enumerate(zip(sentences, shapes)):
        x[i, 1 : len(sentence) + 1] = features
        y[i, 1 : len(sentence) + 1] = [labels.index(label) for _, label in sentence]
    # Padding is certain to be outside, so a sentence ends as it begins.
    fixed = np.where(x.any(axis=2, keepdims=True), 0.0, np.array([0.0] + [-1e4] * (k - 1)))
    truth, moves = np.eye(k)[y], np.zeros((k, k))
    np.add.at(moves, (y[:, :-1], y[:, 1:]), 1)
    emission, transition = np.zeros((x.shape[2], k)), np.zeros((k, k))
    means = [np.zeros_like(emission), np.zeros_like(transition)]
    squares = [np.zeros_like(emission), np.zeros_like(transition)]
    for step in range(1, steps + 1):
        scores = x @ emission + fixed
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for i in range(1, length):
            ahead[:, i] = scores[:, i] + _log_sum(ahead[:, i - 1, :, None] + transition, 1)
        for i in range(length - 2, -1, -1):
            behind[:, i] = _log_sum(transition + (scores + behind)[:, i + 1, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None])
        pairs = ahead[:, :-1, :, None] + transition + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        slopes = [
            np.einsum("stf,stk->fk", x, truth - expected) - decay * len(sentences) * emission,
            moves - np.exp(pairs).sum(axis=(0, 1)) - decay * len(sentences) * transition,
        ]
        for weights, slope, mean, square in zip((emission, transition), slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Crf(labels, emission, transition)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))
