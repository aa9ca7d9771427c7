"""Decoders for message bodies (bytes holding one JSON object)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options shared by the decoders: JSON as the standard defines it,
# so single-quoted strings and NaN are malformed.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# The parser stops at the end of an object and ignores what follows.  So a body
# is parsed as the first of two array elements, and holds exactly one object
# if it starts like one and the array ends with the second element, which
# holds a mark made from the body: no body can be written to contain its own.
_LAST = "_last"
_STARTS_OBJECT = "^[ \\t\\n\\r]*\\{"
# The parser also rewrites numbers (1.50 as 1.5).  So each is turned into a
# string between two marks, which are taken out of the values afterwards.  The
# first group skips what is no number, whole strings included.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[ \t\n\r,\]}])"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(c: Column | str) -> Column:
    """The body's bytes as a string, without validation."""
    return _col(c).cast("string")


def lenient_text(c: Column | str) -> Column:
    """The body decoded as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(body_text(c))


def utf8_valid(c: Column | str) -> Column:
    """Null for a null body, else whether the bytes are well-formed UTF-8.

    Overlong forms, surrogates and stray continuation bytes are not.
    """
    return F.is_valid_utf8(body_text(c))


def _only_object(text: Column, kind: T.DataType, read: Callable[[Column, Callable[[Column], Column]], Column]) -> Column:
    """What ``read`` makes of the one object of ``text``, or null if that isn't one.

    The object is parsed once, as ``kind``: a map, or a struct with the field
    _last.  ``read`` gets it and a function that gives a value as it was written.
    """
    mark = F.concat(F.lit("n"), F.hex(F.xxhash64(text)))
    marked = F.regexp_replace(text, F.lit(_NUMBER), F.concat(F.lit('$1"'), mark, F.lit("$2"), mark, F.lit('"')))
    pair = F.concat(F.lit("["), marked, F.lit(f',{{"{_LAST}":"'), mark, F.lit('"}]'))
    parsed = F.when(text.rlike(_STARTS_OBJECT), F.from_json(pair, T.ArrayType(kind), JSON_OPTIONS))

    def whole(found: Column) -> Column:
        pair, mark, quote = found["pair"], found["mark"], F.lit('"')

        def written(value: Column) -> Column:
            nested = F.replace(F.replace(value, F.concat(quote, mark), F.lit("")), F.concat(mark, quote), F.lit(""))
            return F.when(F.contains(value, mark), F.replace(nested, mark, F.lit(""))).otherwise(value)

        return F.when((F.size(pair) == 2) & (pair[1][_LAST] == mark), read(pair[0], written))

    return F.transform(F.array(F.struct(parsed.alias("pair"), mark.alias("mark"))), whole)[0]


def decode_map(text: Column | str) -> Column:
    """Parse a JSON object into a map keeping every member.

    A JSON null gives a null value (the key stays present), a string its text,
    any other value its JSON text, with numbers as they are written.  Malformed
    text or a non-object gives null.
    """
    values = lambda found, written: F.transform_values(found, lambda _, value: written(value))
    return _only_object(_col(text), T.MapType(T.StringType(), T.StringType()), values)


def is_json_object(text: Column | str) -> Column:
    """Whether the text holds exactly one JSON object."""
    return decode_map(text).isNotNull()


def decode_fixed(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON into a struct of the given fields.

    Member names match exactly (case matters), unknown members are dropped,
    a missing member or JSON null gives null, a non-string value its JSON
    text as in ``decode_map``.  A null, malformed or non-object body gives a struct of nulls.
    """
    fields = lambda found, written: F.struct(*(written(found[f.name]).alias(f.name) for f in schema.fields))
    decoded = _only_object(_col(text), T.StructType([*schema.fields, T.StructField(_LAST, T.StringType())]), fields)
    return F.coalesce(decoded, F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields)))
