"""Integer parsers for keys and figures.

Spark's own casts are either lenient in ways the data must not be (ANSI off)
or throw on junk (ANSI on), so every parser first checks the text with a
regular expression and then uses ``try_cast`` for the range check.  The result
does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r]*"
# An optional sign and ASCII digits, with optional ASCII white space around.
STRICT_INTEGER = f"^{_WS}([+-]?[0-9]+){_WS}\\z"
# An optional sign, digits with an optional fraction; at least one digit.
LENIENT_NUMBER = f"^{_WS}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){_WS}\\z"
_LENIENT_PARTS = f"^{_WS}([+-]?)([0-9]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """A signed 64-bit integer, or null for anything else.

    Accepts only optional white space, an optional sign and ASCII digits:
    ``" 12 "`` -> 12, while ``12.0``, ``1e3``, ``""`` and overflow give null.
    """
    c = _col(c)
    digits = F.regexp_extract(c, STRICT_INTEGER, 1)
    return F.when(c.rlike(STRICT_INTEGER), digits.try_cast("bigint"))


def strict_long_after_commas(c: Column | str) -> Column:
    """strict_long after removing every comma (``1,200`` -> 1200)."""
    return strict_long(F.translate(_col(c), ",", ""))


def lenient_int32(c: Column | str) -> Column:
    """A signed 32-bit integer from decimal text, the fraction cut toward zero.

    ``12.9`` -> 12, ``.5`` -> 0, ``-3.70`` -> -3.  Exponents, hex, commas,
    inner spaces, empty text and values outside the 32-bit range give null.
    """
    c = _col(c)
    sign = F.regexp_extract(c, _LENIENT_PARTS, 1)
    whole = F.regexp_extract(c, _LENIENT_PARTS, 2)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(c.rlike(LENIENT_NUMBER), F.concat(sign, whole).try_cast("int"))
