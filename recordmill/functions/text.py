"""Text cleaners for company fields.

All of them keep null as null and never trim, recase or collapse spaces unless
they say so.  They are plain Spark expressions (translate, regexp_replace,
split), so a whole table is cleaned inside generated code, with no Python
worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from company names before publishing: the ASCII
# punctuation marks except the double quote and the ampersand, then nine
# symbols (plus-minus, trade mark, character tie, en dash, copyright,
# almost-equal, degree, capital O with stroke, bullet).
SPECIAL_CHARS = "!#$%'()*+,-./:;<=>?@[\\]^_`{|}~±™⁀–©≈°Ø•"

# ASCII white space trimmed around numbers and keys: space, tab, line breaks.
ASCII_SPACE = " \t\n\r"

# Suffixes appended by the magnitude rule, tested in this order.
MILLION_WORD, MILLION_ZEROS = "Million", "000000"
BILLION_WORD, BILLION_ZEROS = "Billion", "000000000"

# Separator between the parts of a Headquarters address.
ADDRESS_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote (U+0022); other quote marks stay."""
    return F.translate(_col(c), '"', "")


def strip_name_commas(c: Column | str) -> Column:
    """Remove every comma; the spaces around it stay (``Acme, Inc.`` -> ``Acme Inc.``)."""
    return F.translate(_col(c), ",", "")


def strip_special_chars(c: Column | str) -> Column:
    """Remove the characters of SPECIAL_CHARS.  ``"`` and ``&`` stay."""
    return F.translate(_col(c), SPECIAL_CHARS, "")


def digits_only(c: Column | str) -> Column:
    """Keep the ASCII digits 0-9 in order; text without digits gives ``""``.

    Ranges and lists fuse: ``51-200`` gives ``51200``.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "")


def expand_magnitude(c: Column | str) -> Column:
    """The digits of the text, then six zeros if it contains ``Million``,
    else nine if it contains ``Billion`` (case-sensitive).

    The decimal point is dropped with the other non-digits, so
    ``$1.5 Million`` gives ``15000000``; this is the rule the published
    messages use, not a decimal-aware conversion.
    """
    c = _col(c)
    suffix = (
        F.when(c.contains(MILLION_WORD), F.lit(MILLION_ZEROS))
        .when(c.contains(BILLION_WORD), F.lit(BILLION_ZEROS))
        .otherwise(F.lit(""))
    )
    return F.concat(digits_only(c), suffix)


def _address_parts(c: Column) -> Column:
    # split() takes a regular expression; the separator has no special characters.
    return F.split(c, ADDRESS_SEPARATOR, -1)


def extract_country(c: Column | str) -> Column:
    """Last ``", "``-separated part of an address; text without the separator is returned whole."""
    return F.element_at(_address_parts(_col(c)), -1)


def extract_city(c: Column | str) -> Column:
    """Third part from the end of an address, or null with fewer than three parts."""
    return F.try_element_at(_address_parts(_col(c)), F.lit(-3))


def file_stem(c: Column | str) -> Column:
    """File name after the last ``/`` up to its first ``.`` (``in/q1.v2.xlsx`` -> ``q1``)."""
    return F.substring_index(F.substring_index(_col(c), "/", -1), ".", 1)


def trim_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII space, tab and line breaks."""
    return F.btrim(_col(c), F.lit(ASCII_SPACE))
