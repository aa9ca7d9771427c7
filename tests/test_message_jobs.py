"""Message jobs on small topics the test builds, against plain-Python expectations."""

import datetime as dt
import json
from collections import defaultdict

from recordmill.plans import keyed, messages
from recordmill.schema import RECORD_FIELDS, TOPIC_SCHEMA

# Made-up messages: numbers spelled twice, explicit nulls, unknown fields and rejected codes.
BODIES = [
    {"Id": "1", "Company_ID": "10", "Employees": "1200", "Ticker": "AAA", "Founded": 1999, "website": "w"},
    {"Id": "1", "Company_ID": "10", "Employees": "1,200", "Ticker": None, "Founded": None},
    {"Id": "2", "Company_ID": "20", "Employees": "many", "Revenue": ""},
    {"Id": "1", "Company_ID": "10", "Employees": "many", "Ticker": "AAB", "tags": ["a"]},
    {"Id": "3", "Company_ID": "30", "Siccode": ""},
    {"Id": "3", "Company_ID": "30", "Siccode": "", "Naicscode": ","},
    {"Id": "3", "Company_ID": "30", "Siccode": None},
    None,
]


def _tables(spark, folder, bodies):
    start = dt.datetime(2026, 3, 1)
    rows = [
        (None, None if b is None else json.dumps(b).encode(), "company_data_new", i % 2, i, start + dt.timedelta(seconds=i), 0)
        for i, b in enumerate(bodies)
    ]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


def test_change_log_lists_real_changes(spark, scratch_dir):
    log = messages.company_change_log(spark, _tables(spark, scratch_dir, BODIES)).collect()
    assert sorted((r.offset, r.field, r.Company_ID, r.old_value, r.new_value) for r in log) == [
        (0, "Employees", 10, None, "1200"),
        (0, "Id", 10, None, "1"),
        (0, "Ticker", 10, None, "AAA"),
        (1, "Ticker", 10, "AAA", None),
        (2, "Employees", 20, None, "many"),
        (2, "Id", 20, None, "2"),
        (2, "Revenue", 20, None, ""),
        (3, "Employees", 10, "1200", "many"),
        (3, "Ticker", 10, None, "AAB"),
    ]


def test_extra_fields_are_patched_by_name(spark, scratch_dir):
    found = messages.message_extra_fields(spark, _tables(spark, scratch_dir, BODIES)).collect()
    assert {r.Company_ID: r.extra for r in found} == {10: {"Founded": None, "website": "w", "tags": '["a"]'}, 20: {}}


def test_replay_accepts_what_the_new_rule_allows(spark, scratch_dir):
    tables = _tables(spark, scratch_dir, BODIES)
    found = messages.quarantine_replay(spark, tables).collect()
    assert sorted((r.offset, r.reason, r.accepted, r.new_reason) for r in found) == [
        (4, "bad_siccode", True, None),
        (5, "bad_siccode", False, "bad_naicscode"),
        (6, "bad_siccode", False, "bad_siccode"),
        (7, "null_body", False, "null_body"),
    ]
    same = messages.quarantine_replay(spark, tables, empty_codes=False).collect()
    assert len(same) == 4 and all(not r.accepted and r.new_reason == r.reason for r in same)


def test_keyed_messages_stay_in_order(spark, data_root):
    tables = f"{data_root}/odd"
    rows = spark.read.parquet(f"{tables}/company_rows.parquet").orderBy(*keyed.ARRIVAL).collect()
    want = defaultdict(list)
    for r in rows:
        want[r.Company_ID].append({f: r[f] for f in RECORD_FIELDS if r[f] is not None})
    got = defaultdict(list)
    for r in keyed.topic_publish_keyed(spark, tables).collect():
        got[r.key].append((r.seq, r.fields))
    assert set(got) == set(want)
    canon = lambda found: sorted(json.dumps(f, sort_keys=True) for f in found)
    for key, found in got.items():
        assert canon(f for _, f in found) == canon(want[key])
        if key is None:
            assert all(seq is None for seq, _ in found)
        else:
            assert [seq for seq, _ in sorted(found, key=lambda x: x[0])] == list(range(1, len(want[key]) + 1))
    positions = spark.read.parquet(f"{tables}/company_rows.parquet").select(*keyed.ARRIVAL)
    if positions.count() == positions.distinct().count():
        for key, found in got.items():
            assert key is None or [f for _, f in sorted(found, key=lambda x: x[0])] == want[key]
