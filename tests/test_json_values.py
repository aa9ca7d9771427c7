"""Members of message bodies come back as they were written."""

import pytest
from pyspark.sql import functions as F

from recordmill.functions.messages import decode_fixed, decode_map
from recordmill.schema import record_schema

# A made-up body with numbers in odd but valid spellings, and text that looks like numbers.
BODY = r"""
{"price": 1.50, "big":123456789012345678901234567890.10 , "e" :1e3,"E":-0.5E-07, "zero": -0, "int": 7,
 "text": "1.50, \"2.0\": 3.10}", "none": null, "yes": true, "list": [1.50,"2.50",{"a":1e3}], "deep": {"x":0.10},
 "1.0": "key", "Id": 12.0, "Company_ID": 1e3}
"""
WRITTEN = {
    "price": "1.50",
    "big": "123456789012345678901234567890.10",
    "e": "1e3",
    "E": "-0.5E-07",
    "zero": "-0",
    "int": "7",
    "text": '1.50, "2.0": 3.10}',
    "none": None,
    "yes": "true",
    "list": '[1.50,"2.50",{"a":1e3}]',
    "deep": '{"x":0.10}',
    "1.0": "key",
    "Id": "12.0",
    "Company_ID": "1e3",
}


def test_values_keep_their_text(spark):
    df = spark.createDataFrame([(BODY,)], "body string")
    r = df.select(decode_map("body").alias("map"), decode_fixed("body", record_schema()).alias("record")).first()
    assert r.map == WRITTEN
    assert (r.record.Id, r.record.Company_ID, r.record.Website) == ("12.0", "1e3", None)


@pytest.mark.parametrize(
    "body",
    ['{"a":01}', '{"a":1.}', '{"a":.5}', '{"a":+1}', '{"a":1e}', '{"a":--1}', '{"a":1-2}', '{"a":1 2}', '{"a":1', "1", "{1:2}",
     '{"a":1},{"_last":"1"}]', '{"a":1}{"b":2}', '{"a":NaN}', '{"a" "b"}'],
)
def test_malformed_numbers_and_bodies_are_rejected(spark, body):
    df = spark.createDataFrame([(body,)], "body string")
    r = df.select(decode_map("body").alias("map"), decode_fixed("body", record_schema()).alias("record")).first()
    assert r.map is None and set(r.record) == {None}


def test_long_bodies(spark):
    many = ",".join(f'"k{i}":{i}.0,"s{i}":"\\\\{i}\\""' for i in range(20_000))
    df = spark.createDataFrame([("{" + many + "}",), ('{"a":"' + '\\"1.0' * 200_000 + '"}',)], "body string")
    sizes = [r.n for r in df.select(F.size(decode_map("body")).alias("n")).collect()]
    assert sizes == [40_000, 1]
