"""Strict operators stop the job by default and keep rejects apart in quarantine mode."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordmill.operators import keys
from recordmill.plans import messages
from recordmill.schema import RECORD_FIELDS


def test_strict_keys_fail_by_default(spark):
    df = spark.createDataFrame([("1", "10"), ("12.0", "11")], "Id string, Company_ID string")
    with pytest.raises(PySparkException):
        keys.cast_keys_strict(df).collect()
    kept = keys.cast_keys_strict(df, on_error="quarantine").collect()
    assert [(r.Id, r.Company_ID, r.error) for r in kept] == [(1, 10, None), (None, 11, "Id")]


def test_dynamic_decode_fails_on_a_bad_body(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.01/topic_messages.parquet")
    with pytest.raises(PySparkException):
        messages.decode_dynamic(msgs).collect()
    assert messages.decode_dynamic(msgs, "quarantine").count() + messages.rejected_bodies(msgs).count() == msgs.count()


def _py_record(value):
    if value is None:
        return [None] * len(RECORD_FIELDS)
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * len(RECORD_FIELDS)
    out = []
    for f in RECORD_FIELDS:
        v = obj.get(f)
        out.append(v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":")))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_struct_matches_plain_json(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    msgs = spark.read.parquet(f"{tables}/topic_messages.parquet").where(F.col("topic") == "lakh_data3")
    want = sorted(((r.partition, r.offset, *_py_record(r.value)) for r in msgs.collect()), key=repr)
    got = sorted(
        (tuple(r)[1:] for r in messages.flatten_struct(spark, tables).collect()), key=repr
    )
    assert got == want
