"""Results are whole or an error: long waits, long headers, old files, damaged packages, malformed JSON."""

import os
import time

import pytest

from recordmill.functions.messages import decode_fixed, decode_map
from recordmill.plans import streams
from recordmill.schema import RECORD_FIELDS, TOPIC_SCHEMA
from recordmill.sources.workbooks import parse_workbooks
from recordmill.streaming.runner import run_batches
from tests.xlsx import workbook

BODIES = {
    '{"Id":"1"}': {"Id": "1"},
    ' {"Id":null,"n":[1,{"a":2}]}\n': {"Id": None, "n": '[1,{"a":2}]'},
    "{}": {},
    '{"Id":"1"}}': None,
    '{"Id":"1"}{"Id":"2"}': None,
    '{"Id":"1"},{"Id":"2"}': None,
    '{"Id":"1"} x}': None,
    '{"Id":NaN}': None,
    '{"Id":"1"': None,
    '{"Id":"1"}]': None,
    '[{"Id":"1"}]': None,
    '"text"': None,
    "": None,
}


def test_only_whole_json_objects_decode(spark):
    schema = spark.createDataFrame([], "Id string").schema
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    for r in df.select("body", decode_map("body").alias("map"), decode_fixed("body", schema).alias("fixed")).collect():
        want = BODIES[r.body]
        assert r.map == want, r.body
        assert r.fixed.Id == (want or {}).get("Id"), r.body


def test_a_wait_that_runs_out_is_an_error(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    spark.range(5).write.mode("overwrite").parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema("id long").parquet(f"{scratch_dir}/in")
    with pytest.raises(TimeoutError):
        run_batches(stream, lambda df, _: time.sleep(8), f"{scratch_dir}/checkpoint", timeout_s=1)
    assert not [q for q in spark.streams.active if q.isActive]


def test_old_topic_file_is_read_after_a_restart(spark, scratch_dir):
    row = lambda n: spark.createDataFrame([(None, b"{}", "company_data_new", 0, n, None, 0)], TOPIC_SCHEMA)
    for n in range(2):
        row(n).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        if n:
            old = time.time() - 30 * 86400
            newest = max((e.path for e in os.scandir(f"{scratch_dir}/topic") if e.name.startswith("part-")), key=os.path.getmtime)
            os.utime(newest, (old, old))
        found = streams.topic_scan(spark, f"{scratch_dir}/topic", "company_data_new", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        assert found.count() == n + 1


def test_topic_without_messages_gives_an_empty_table(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/topic")
    paths = [f"{scratch_dir}/{x}" for x in ("table", "checkpoint")]
    found = streams.topic_to_table(spark, f"{scratch_dir}/topic", *paths)
    assert found.count() == 0 and set(found.columns) == set(RECORD_FIELDS)


def test_damaged_packages_are_reported_and_others_read(spark):
    good = workbook([[["Id"], ["1"]]])
    # corrupted for the test: bytes in the middle of the compressed sheet
    at = good.index(b"xl/worksheets/") + 30
    bad = good[:at] + b"\xff" * 20 + good[at + 20 :]
    rows = parse_workbooks(spark.createDataFrame([("a", good), ("b", bad), ("c", b"no package")], "path string, content binary")).collect()
    assert [r.path for r in rows if r.error is None] == ["a"]
    assert sorted(r.path for r in rows if r.error) == ["b", "c"]
