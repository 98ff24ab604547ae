"""JSON column helpers built on Spark's VARIANT type.

A message is parsed once with ``try_parse_json``; checks and field access then
work on the binary variant instead of re-parsing text.  Field access is strict:
a count given as text or a fraction, or a time in another text form, yields
null for that field only, as a typed JSON reader would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feed times are text of the form 2024-12-01T00:00:00Z.
ISO_Z_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_Z_PARSE = "yyyy-MM-dd'T'HH:mm:ssX"


def utf8_text(value: Column) -> Column:
    """Binary value as text when it is valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


# Closes the array that a text is parsed in; see ``_in_array``.
_END = "end of text \u241e"


def _in_array(text: Column) -> Column:
    """A text parsed as the first of two array elements, the second being a marker.

    Spark's parser reads one value and ignores what follows it.  Inside an
    array, anything after the value spoils the array or moves the marker.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _whole(wrapped: Column) -> Column:
    """The value parsed by ``_in_array`` when it was the whole text, else null."""
    marked = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END)
    two = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(marked & two, F.variant_get(wrapped, "$[0]", "variant"))


def parse(text: Column) -> Column:
    """Text parsed as exactly one JSON value (VARIANT); null when it is anything else.

    The JSON literal ``null`` parses to a variant null, not to SQL NULL.
    """
    return _whole(_in_array(text))


def with_parsed(df: DataFrame, text: Column, name: str = "doc") -> DataFrame:
    """``df`` plus a column ``name`` holding ``parse(text)``, parsed once per row.

    Catalyst copies a projected expression into each filter it pushes below
    the projection, and a filter does not share repeated subexpressions, so
    checks on a parsed column would parse the text again for every reference.
    A generator output (here one element per row, so no row is added or
    lost) cannot be copied that way: later filters and projections read the
    parsed value instead of parsing again.
    """
    wrapped = df.select("*", F.inline(F.array(F.struct(_in_array(text).alias("__wrapped")))))
    return wrapped.select("*", F.inline(F.array(F.struct(_whole(F.col("__wrapped")).alias(name))))).drop("__wrapped")


def node(doc: Column, path: str) -> Column:
    """The variant found at a JSON path, or null when the path is absent."""
    return F.try_variant_get(doc, path, "variant")


def kind(doc: Column, path: str = "$") -> Column:
    """Type name of the value at a path: OBJECT<...>, ARRAY<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(node(doc, path))


def as_array(doc: Column, path: str = "$") -> Column:
    """The value at a path as array<variant>; null when it is not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def is_object(doc: Column, path: str = "$") -> Column:
    """True when the value at a path is a JSON object."""
    return F.try_variant_get(doc, path, "struct<>").isNotNull()


def text_field(doc: Column, path: str) -> Column:
    """A JSON string field as text; other JSON types give null."""
    return F.when(kind(doc, path) == F.lit("STRING"), F.variant_get(doc, path, "string"))


def long_field(doc: Column, path: str) -> Column:
    """A JSON integer field as bigint; text, fractions and others give null."""
    return F.when(kind(doc, path) == F.lit("BIGINT"), F.variant_get(doc, path, "bigint"))


def time_field(doc: Column, path: str) -> Column:
    """A JSON text time 'YYYY-MM-DDTHH:MM:SSZ' as a UTC timestamp; other forms give null."""
    raw = text_field(doc, path)
    return F.when(
        raw.rlike(ISO_Z_PATTERN), F.try_to_timestamp(raw, F.lit(ISO_Z_PARSE))
    )


def to_text(doc: Column) -> Column:
    """A variant rendered back as JSON text (keys, nulls and order of arrays kept)."""
    return F.to_json(doc)
