r"""Chat template whose output can be read back exactly.

A turn is rendered as

    ### role: text
    </turn>

and a conversation as its turns in order. Inside a text, `### ` and `</turn>`
are control strings; a backslash before them makes them ordinary text. The
parser takes a control string without a backslash as markup, and one backslash
off any other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"
TRAINED_ROLE = "assistant"
_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ROLE = re.compile(r"((?:[^\\:]|\\.)*): ", re.DOTALL)


def format_turns(turns: DataFrame, role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Render every turn and mark the part of it that a model is trained on.

    Adds `formatted`, and `loss_start` and `loss_end`: the code points of
    `formatted` that hold an assistant's text (null for other roles). A
    conversation's training text is its `formatted` turns joined in order.
    Turns are rendered one by one, so a conversation of any length is spread
    over the cluster. A null role or text counts as empty; all other columns
    and repeated rows stay; columns of the added names are replaced.
    """

    @F.arrow_udf("formatted string, loss_start int, loss_end int")
    def rendered(role: pa.Array, text: pa.Array) -> pa.Array:
        rows = []
        for r, t in zip(role.to_pylist(), text.to_pylist()):
            piece, start, end = render(r or "", t or "")
            trained = r == TRAINED_ROLE
            rows.append((piece, start if trained else None, end if trained else None))
        kinds = (pa.string(), pa.int32(), pa.int32())
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["formatted", "loss_start", "loss_end"]
        )

    made = rendered(F.col(role_column).cast("string"), F.col(text_column).cast("string"))
    return (
        turns.drop("formatted", "loss_start", "loss_end").withColumn("_made", made).select("*", "_made.*").drop("_made")
    )


def render(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn, and where its text starts and ends in it.

    The turn is first rendered as it is and parsed; only a turn that does not
    come back the same has its control strings escaped, until it does.
    """
    source, escaped_role = [(role, text)], role
    while True:
        start = len(HEAD) + len(escaped_role) + 2
        piece = f"{HEAD}{escaped_role}: {text}\n{END}\n"
        if [(r, t) for r, t, _, _ in parse(piece)] == source:
            return piece, start, start + len(text)
        text = _CONTROL.sub(r"\\\1\2", text)
        escaped_role = re.sub(r"([\\:])", r"\\\1", role)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation: role, text, and the text's place in it.

    Returns what could be read up to the first violation of the grammar.
    """
    turns, at = [], 0
    while formatted.startswith(HEAD, at) and (head := _ROLE.match(formatted, at + len(HEAD))):
        start = head.end()
        mark = next((m for m in _CONTROL.finditer(formatted, start) if not m[1]), None)
        if not mark or mark[2] != END or formatted[mark.start() - 1] != "\n" or mark.start() - 1 < start:
            break
        if not formatted.startswith("\n", mark.end()):
            break
        end = mark.start() - 1
        turns.append((re.sub(r"\\(.)", r"\1", head[1], flags=re.DOTALL), unescape(formatted[start:end]), start, end))
        at = mark.end() + 1
    return turns if at == len(formatted) else turns + [("", formatted[at:], at, len(formatted))]


def unescape(text: str) -> str:
    """Take one backslash off each escaped control string."""
    return _CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def conversation_digests(
    formatted: DataFrame, conversation_column: str = "conv_id", order_column: str = "turn"
) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    One row per conversation: `n_turns`; `turns_sha256` over role, newline,
    text, newline of each turn; `loss_chars` and `loss_sha256` over all text
    under the loss mask; `formatted_chars`. A null conversation id is a
    conversation of its own; null order values come first, and turns of equal
    order follow by their rendered text.

    Each conversation streams through one task in order, since a digest needs
    its text in sequence, but only one turn at a time is in memory.
    """
    key = formatted.schema[conversation_column].dataType.simpleString()
    schema = (
        f"`{conversation_column}` {key}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long"
    )
    names = [conversation_column, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begun, kind, done = None, False, pa.null(), []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done))
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            done.clear()
            return out

        for batch in batches:
            kind = batch.schema.field(0).type
            for conversation, piece, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if not begun or conversation != current:
                    if begun:
                        done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, begun = conversation, True
                    n = loss_chars = chars = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, text, _, _ in parse(piece):
                    n += 1
                    turns.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    trained = unescape(piece[start:end])
                    loss_chars += len(trained)
                    loss.update(trained.encode())
                chars += len(piece)
            if done:
                yield flush()
        if begun:
            done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            yield flush()

    return (
        formatted.repartition(conversation_column)
        .sortWithinPartitions(conversation_column, order_column, "formatted")
        .select(conversation_column, "formatted", "loss_start", "loss_end")
        .mapInArrow(read, schema)
    )
