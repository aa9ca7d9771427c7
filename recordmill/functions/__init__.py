"""Column -> Column functions.  Each is a native Spark expression, so it stays
inside whole-stage code generation and works the same on batch and streaming
DataFrames."""

from recordmill.functions.messages import (
    body_text,
    decode_fixed,
    decode_map,
    is_json_object,
    lenient_text,
    utf8_valid,
)
from recordmill.functions.numbers import lenient_int32, strict_long, strict_long_after_commas
from recordmill.functions.text import (
    SPECIAL_CHARS,
    digits_only,
    expand_magnitude,
    extract_city,
    extract_country,
    file_stem,
    strip_name_commas,
    strip_quotes,
    strip_special_chars,
    trim_ascii,
)

__all__ = [
    "SPECIAL_CHARS",
    "body_text",
    "decode_fixed",
    "decode_map",
    "digits_only",
    "expand_magnitude",
    "extract_city",
    "extract_country",
    "file_stem",
    "is_json_object",
    "lenient_int32",
    "lenient_text",
    "strict_long",
    "strict_long_after_commas",
    "strip_name_commas",
    "strip_quotes",
    "strip_special_chars",
    "trim_ascii",
    "utf8_valid",
]
