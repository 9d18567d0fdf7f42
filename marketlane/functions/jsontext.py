"""Message payloads as text, and tests of what kind of JSON a text holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.functions._col import as_col

END = "_end_of_text"
VALUES = T.MapType(T.StringType(), T.VariantType())


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return as_col(value).cast("string")


def parse_json(text: Column | str, schema: T.DataType) -> Column:
    """The text as one JSON value of the given type; NULL for anything else.

    Spark's reader stops at the end of the first value and ignores the rest.
    The text is therefore read as the first element of an array whose second
    is a marker made from the text's hash: a text that ends early, closes the
    array or holds more values leaves something other than these two. Only
    double quotes are accepted. A struct carries the marker as a last field.
    """
    text = as_col(text)
    mark = F.xxhash64(text).cast("string")
    quoted = F.concat(F.lit('"'), mark, F.lit('"'))
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(END, T.StringType())])
    if isinstance(schema, T.StructType | T.MapType):
        last, found = F.concat(F.lit(f'{{"{END}":'), quoted, F.lit("}")), lambda value: value[END]
    elif isinstance(schema, T.ArrayType):
        last, found = F.concat(F.lit("["), quoted, F.lit("]")), lambda value: F.get(value, 0)
    else:
        last, found = quoted, lambda value: value
    wrapped = F.concat(F.lit("["), text, F.lit(","), last, F.lit("]"))
    parsed = F.from_json(wrapped, T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # A lambda's argument is evaluated once, however often it is used.
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & (found(F.get(p, 1)).cast("string") == mark))
    return F.get(F.get(whole, 0), 0)


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object (possibly empty, bare NaN allowed);
    false, never NULL, for anything else."""
    return parse_json(text, VALUES).isNotNull()


def checked_field(value: Column, field: T.DataType, kind: Column) -> Column:
    """A field read from JSON, or NULL if the JSON value was of another kind.

    The reader turns quoted "NaN" and "Infinity" into numbers, and objects and
    arrays into strings. `kind`, the type of the value as it was sent, is
    evaluated only where the result looks like one of these.
    """
    if isinstance(field, T.DoubleType):
        suspect = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
        return F.when(suspect & (kind == "STRING"), F.lit(None)).otherwise(value)
    if isinstance(field, T.StringType):
        suspect = value.startswith("{") | value.startswith("[")
        return F.when(suspect & (kind != "STRING"), F.lit(None)).otherwise(value)
    return value


def evaluated_once(expr: Column) -> Column:
    """A generator column holding `expr`, one output row per input row.

    Catalyst otherwise inlines a parsed struct into every field that reads
    it, re-parsing the JSON text once per field. Behind a generator the text
    is parsed once per row.
    """
    return F.explode(F.array(expr))


def is_json_array(text: Column | str) -> Column:
    """True when the text parses as a JSON array (possibly empty)."""
    return parse_json(text, T.ArrayType(T.VariantType())).isNotNull()
