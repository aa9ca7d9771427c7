"""Literal input -> output cases for the cleaners and parsers."""

import pytest
from pyspark.sql import functions as F

from recordmill.functions import numbers, text

CASES = [
    (text.strip_quotes, '1 "Main" St, X', "1 Main St, X"),
    (text.strip_quotes, None, None),
    (text.strip_name_commas, "Acme, Inc.", "Acme Inc."),
    (text.strip_special_chars, "A&B, Inc.™", "A&B Inc"),
    (text.strip_special_chars, 'Øst - "Søn"', 'st  "Søn"'),
    (text.strip_special_chars, "a\\b_c's", "abcs"),
    (text.strip_special_chars, "Ltd® — ±ø•", "Ltd® — ø"),
    (text.digits_only, "10,000+", "10000"),
    (text.digits_only, "51-200", "51200"),
    (text.digits_only, "unknown", ""),
    (text.digits_only, "²3٣", "3"),
    (text.expand_magnitude, "$12 Million", "12000000"),
    (text.expand_magnitude, "$3 Billion", "3000000000"),
    (text.expand_magnitude, "$1.5 Million", "15000000"),
    (text.expand_magnitude, "$7 million", "7"),
    (text.expand_magnitude, "$500 Million - $1 Billion", "5001000000"),
    (text.expand_magnitude, "Million", "000000"),
    (text.expand_magnitude, "undisclosed", ""),
    (text.expand_magnitude, "7372.0", "73720"),
    (text.extract_country, "1 Main St, Austin, Texas, US", "US"),
    (text.extract_country, "Austin,Texas,US", "Austin,Texas,US"),
    (text.extract_country, None, None),
    (text.extract_city, "1 Main St, Austin, Texas, US", "Austin"),
    (text.extract_city, "Austin, Texas, 78701, US", "Texas"),
    (text.extract_city, "Paris, France", None),
    (text.file_stem, "in/q1.v2.xlsx", "q1"),
    (text.file_stem, "data/noext", "noext"),
    (numbers.strict_long, " 12 ", 12),
    (numbers.strict_long, "+7", 7),
    (numbers.strict_long, "12.0", None),
    (numbers.strict_long, "1e3", None),
    (numbers.strict_long, "", None),
    (numbers.strict_long, "9223372036854775808", None),
    (numbers.strict_long, None, None),
    (numbers.strict_long_after_commas, "3,000,000,000", 3000000000),
    (numbers.strict_long_after_commas, "0100", 100),
    (numbers.strict_long_after_commas, "5884, 5885", None),
    (numbers.lenient_int32, "12.9", 12),
    (numbers.lenient_int32, ".5", 0),
    (numbers.lenient_int32, "-3.70", -3),
    (numbers.lenient_int32, "12.", 12),
    (numbers.lenient_int32, "3000000000", None),
    (numbers.lenient_int32, "abc", None),
    (numbers.lenient_int32, "0x1F", None),
    (numbers.lenient_int32, "1 2", None),
]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_value(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fn(F.col("v")).alias("out")).first().out == expected


def test_idempotent_strippers(spark):
    df = spark.createDataFrame([('"A", ±B™ "C"',)], "v string")
    for fn in (text.strip_quotes, text.strip_special_chars):
        once = df.select(fn(F.col("v")).alias("v"))
        assert once.select(fn(F.col("v"))).first()[0] == once.first()[0]
