"""Personal data in texts: exact patterns, and a model that finds what they miss.

The patterns decide what they match. A conditional random field over word
shapes then reads the whole text for the same kinds of data in other
notations (national phone numbers, cards in a row, spelled-out addresses);
what it finds must pass the check of its kind and must not overlap a match.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.crf import SHAPE, Crf, shape_features, train
from marketlane.llm.texts import distinct, text_bytes, text_slices

KINDS = ("email", "ip", "card", "phone")

# Labelled sentences, made up for training: {kind:text} marks personal data.
EXAMPLES = """
Call me on {phone:(020) 7946-0958} after six.
My number is {phone:0171 5550 1234} or ask Ann.
Fax: {phone:555-012-3456}, open daily.
Ring {phone:(555) 010-7788} or {phone:555.010.9922} today.
The office answers at {phone:+44 20 7946 0123} and by post.
Reach us: {phone:+1 (017) 555-7713}
{phone:020 7946 0111} is the front desk.
Write to {email:jo.doe@example.org} for help.
Mail {email:ann(at)example.com} or {email:team@mail.example.net}.
Contact {email:info[at]example.org}, please.
{email:a.b99@mail7.example.com} wrote this.
The card {card:4111 1111 1111 1111} was charged.
Pay with {card:4111111111111111} or {card:5500-0000-0000-0004}
Cards {card:4012888888881881} {card:5105105105105100} are for tests.
{card:4111.1111.1111.1111} was refused.
The host {ip:192.0.2.17} did not answer.
From {ip:198.51.100.4} to {ip:203.0.113.250} in two hops.
Version 2.0. of the licence, see page 12 of 40.
Released on 2024-05-17 at 10:30 with 3 changes.
It cost 19.99 in 1999 and 1,250.00 in 2024.
Order 10293847 was sent on 17.05.2024 to room 12.
In 2019 and 2020 we sold 1500 of 20000 units.
Build 10.4.2 fixes bug 12345 and bug 778899.
Key 9f3ab27c55d0e1 and token = "04dbebab91ab85687d33eeaaf9ac699e" expired.
The score was 3-2 after 90 minutes, 45 each.
Take 2 or 3 of them, 15% off until 31/12/2025.
File 2021/07/0132 and case 044/2019/118 are lost.
Chapter 4, verse 12-15, lines 100-250.
ISBN 978-3-16-148410-0 is out of print.
Nothing in this sentence is personal at all.
THE LOUD ONES!! SAY IT | AGAIN *** and again.
Une phrase en été, où rien n'est privé.
function f(x) returns x.y and a[i].b for all i.
"""

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits that an earlier start has seen.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED_EMAIL = re.compile(r"[\w.%+-]+(?:@|[(\[]at[)\]])[\w-]+(?:\.[\w-]+)+", re.IGNORECASE)
_LOOSE_CARD = re.compile(r"[0-9]+(?:[ .-][0-9]+)*")
_LOOSE_PHONE = re.compile(r"\+?(?:\([0-9]+\)|[0-9]+)(?:[ ./-]{1,2}(?:\([0-9]+\)|[0-9]{2,})){1,6}")
_MOST_WORDS = 19  # a card number has no more digits, so no more words


def with_personal_data(docs: DataFrame, text_column: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """Add `personal_data`: kind, start, end and `by_model` of each find in the whole text.

    Positions count code points, `end` exclusive; finds come by start, then in
    the order of `KINDS`. `by_model` tells finds of the model from matches of
    the patterns. A null or empty text has an empty list. All rows and other
    columns stay; a column that is already called `personal_data` is replaced.
    """
    model = trained_model(examples)
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_model", pa.bool_())])
    )

    @F.arrow_udf("array<struct<kind string, start long, end long, by_model boolean>>")
    def found(text: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "by_model")
        rows = [
            [dict(zip(names, (KINDS[k], start, end, added))) for start, k, end, added in spans]
            for _, spans in personal_data(text, model)
        ]
        return pa.array(rows, kind)

    return docs.withColumn("personal_data", found(F.col(text_column)))


def masked(docs: DataFrame, text_column: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """Replace personal data in the text by its kind, as in `<EMAIL>`.

    Finds that overlap are replaced together by the kind of the first. A null
    text stays null; everything else is left as it is.
    """
    model = trained_model(examples)

    @F.arrow_udf("string")
    def clean(text: pa.Array) -> pa.Array:
        return pa.array([mask(t, spans) for t, spans in personal_data(text, model)], pa.string())

    column = F.col(text_column)
    return docs.withColumn(text_column, F.when(column.isNotNull(), clean(column)))


def mask(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    parts, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def personal_data(texts: pa.Array, model: Crf) -> Iterator[tuple[str, list[tuple[int, int, int, bool]]]]:
    """Each text with its finds (start, kind, end, by model), in order."""
    shapes: dict[bytes, np.ndarray] = {}
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for part in text_slices(iter([batch]), "text"):
        guesses = model_finds(part.column(0), model, shapes)
        for row, text in enumerate(part.column(0).to_pylist()):
            text = text or ""
            spans = [(start, kind, end, False) for start, kind, end in pattern_finds(text)]
            if row in guesses:
                spans = sorted(spans + list(accepted(text, guesses[row], spans)))
            yield text, spans


def pattern_finds(text: str) -> list[tuple[int, int, int]]:
    """Matches of the exact patterns: (start, kind, end), in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", domain.end() if domain else at + 1)
    for m in _IP.finditer(text):
        if _octets(m[0]):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and _card_number(m[0]):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _octets(text: str) -> bool:
    return all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in text.split("."))


def _card_number(text: str) -> bool:
    digits = [ord(c) - 48 for c in text if c in "0123456789"]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def model_finds(
    texts: pa.Array, model: Crf, shapes: dict[bytes, np.ndarray]
) -> dict[int, list[tuple[int, list[tuple[int, int]]]]]:
    """Runs of words that the model gives one kind: per text, (kind, [(start, end) in bytes]).

    Every word is scored by its shape. The many that are certain to be
    outside cut the texts into short runs, which are decoded in batches of
    one length.
    """
    data, starts = text_bytes(texts)
    if not len(data):
        return {}
    flat = np.frombuffer(data.tobytes().translate(SHAPE), np.uint8)
    space = np.append(flat == 32, True)
    cut = np.zeros(len(flat) + 1, bool)
    cut[1:-1] = space[:-2] & ~space[1:-1]
    cut[starts] = True
    bounds = np.flatnonzero(cut)
    words = distinct(flat, bounds)
    known = words.dictionary.to_pylist()
    for shape in known:
        if shape not in shapes:
            shapes[shape] = shape_features(shape) @ model.emission
    scores = np.array([shapes[s] for s in known])
    which = words.indices.to_numpy()
    open_words = np.flatnonzero(~model.certain(scores)[which])
    if not len(open_words):
        return {}
    text_of = np.searchsorted(starts, bounds[open_words], "right") - 1
    fresh = np.ones(len(open_words), bool)
    fresh[1:] = (np.diff(open_words) > 1) | (np.diff(text_of) > 0)
    first = np.flatnonzero(fresh)
    length = np.diff(np.append(first, len(open_words)))
    labels = np.zeros(len(open_words), np.int8)
    for n in np.unique(length):
        at = first[length == n][:, None] + np.arange(n)
        labels[at] = model.decode(scores[which[open_words[at]]])
    fresh[1:] |= labels[1:] != labels[:-1]
    found: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    begins = np.flatnonzero(fresh)
    for lo, hi in zip(begins, np.append(begins[1:], len(open_words))):
        if labels[lo]:
            row = int(text_of[lo])
            runs = [(int(bounds[w] - starts[row]), int(bounds[w + 1] - starts[row])) for w in open_words[lo:hi]]
            found.setdefault(row, []).append((int(labels[lo]) - 1, runs))
    return found


def accepted(
    text: str, guesses: list[tuple[int, list[tuple[int, int]]]], spans: list[tuple[int, int, int, bool]]
) -> Iterator[tuple[int, int, int, bool]]:
    """The guesses that pass their kind's check and overlap no match of a pattern."""
    taken = [s[0] for s in spans]
    reach = list(accumulate((s[2] for s in spans), max))
    data = text.encode()
    byte = char = 0
    for kind, words in guesses:
        places = []
        for lo, hi in words:
            char += len(data[byte:lo].decode())
            byte = lo
            places.append((char, char + len(data[lo:hi].decode())))
        i = 0
        while i < len(places):
            for j in range(min(len(places), i + _MOST_WORDS), i, -1):
                if piece := _trimmed(kind, text, places[i][0], places[j - 1][1]):
                    before = bisect_left(taken, piece[1])
                    if not before or reach[before - 1] <= piece[0]:
                        yield piece[0], kind, piece[1], True
                    i = j - 1
                    break
            i += 1


def _trimmed(kind: int, text: str, start: int, end: int) -> tuple[int, int] | None:
    """The piece without punctuation around it, if it is valid data of its kind."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not (text[end - 1].isalnum() or text[end - 1] == ")"):
        end -= 1
    piece = text[start:end]
    digits = sum(c in "0123456789" for c in piece)
    valid = (
        lambda: _SPELLED_EMAIL.fullmatch(piece),
        lambda: _IP.fullmatch(piece) and _octets(piece),
        lambda: _LOOSE_CARD.fullmatch(piece) and _card_number(piece),
        lambda: 9 <= digits <= 15 and _LOOSE_PHONE.fullmatch(piece),
    )[kind]
    return (start, end) if end - start < 400 and valid() else None


def trained_model(examples: str = EXAMPLES) -> Crf:
    """Train the model on labelled sentences, one a line, written as in `EXAMPLES`."""
    labels = ("none", *KINDS)
    sentences = []
    for line in filter(None, map(str.strip, examples.splitlines())):
        sentence, label = [], "none"
        for word in line.split():
            if begun := re.search(r"\{(\w+):", word):
                label = begun[1]
            sentence.append((re.sub(r"\{\w+:|\}", "", word), label))
            if "}" in word:
                label = "none"
        sentences.append(sentence)
    return train(sentences, labels)
