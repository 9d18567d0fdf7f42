"""Records to message payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bare_non_finite(json_text: Column, numeric_keys: Sequence[str]) -> Column:
    """Write NaN, Infinity and -Infinity of the given keys as bare JSON tokens.

    Spark's JSON writer quotes non-finite numbers ("NaN"); a decoder that
    reads only JSON numbers into numeric fields needs them bare.
    """
    if not numeric_keys:
        return json_text
    keys = "|".join(numeric_keys)
    return F.regexp_replace(json_text, f'("(?:{keys})"):"(NaN|Infinity|-Infinity)"', "$1:$2")


def encode_json_value(
    *columns: Column | str, numeric_keys: Sequence[str] = (), options: dict | None = None
) -> Column:
    """One UTF-8 JSON object per row, NULL fields written out as `null`.

    Keys are the column names in the given order. Non-finite values of
    `numeric_keys` are written as bare NaN, Infinity and -Infinity, which the
    decoder reads back as numbers. `options` adds JSON writer options (for
    example a timestamp format).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false", **(options or {})})
    return bare_non_finite(text, numeric_keys).cast("binary")
