"""The typed patch writer: quarantine, keyed table and history index, and retries."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from recordmill.plans import streams
from recordmill.schema import TOPIC_SCHEMA
from recordmill.sinks.tables import read_appended
from recordmill.streaming import jobs


def _messages(spark, bodies):
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (None, b if b is None or isinstance(b, bytes) else json.dumps(b).encode(), "company_data_new", 0, i,
         t0 + dt.timedelta(seconds=i), 0)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_retried_batch_writes_nothing_twice(spark, scratch_dir):
    # Made-up messages: two versions of one company, a bad code, a null body
    # and a cut-off body.
    bodies = [
        {"Id": "1", "Company_ID": "10", "Website": "a.example", "Employees": "1,200", "Revenue": ""},
        {"Id": "2", "Company_ID": "10", "Website": None, "Ticker": "AAB", "Siccode": "tbd"},
        {"Id": "3", "Company_ID": " 10 ", "Ticker": "AAC", "Employees": "many"},
        None,
        b'{"Id": "4", "Company_ID"',
    ]
    batch = _messages(spark, bodies)
    table, index, quarantine = (f"{scratch_dir}/{n}" for n in ("table", "index", "quarantine"))
    write = jobs.typed_patch_writer(table, index, quarantine)
    write(batch, 0)
    first = sorted(tuple(r) for r in jobs.typed_table(table, spark).collect())
    write(batch, 0)
    assert sorted(tuple(r) for r in jobs.typed_table(table, spark).collect()) == first
    assert read_appended(spark, index).count() == 2
    reasons = sorted(r.reason for r in read_appended(spark, quarantine).collect())
    assert reasons == ["bad_siccode", "not_json", "null_body"]
    row = jobs.typed_table(table, spark).first()
    assert (row.Company_ID, row.Id, row.Website, row.Ticker) == (10, 3, "a.example", "AAC")
    assert (row.Employees, row.Employees_raw, row.Revenue, row.Revenue_raw) == (None, "many", None, "")


def test_a_later_batch_with_older_messages_does_not_win(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    write = jobs.typed_patch_writer(table)
    newer = _messages(spark, [None, None, {"Id": "2", "Company_ID": "7", "Ticker": "NEW"}])
    older = _messages(spark, [{"Id": "1", "Company_ID": "7", "Ticker": "OLD", "Website": "w.example"}])
    write(newer, 0)
    write(older, 1)
    row = jobs.typed_table(table, spark).first()
    assert (row.Id, row.Ticker, row.Website) == (2, "NEW", "w.example")


def test_patching_a_stored_row_changes_only_carried_fields(spark):
    from pyspark.sql import functions as F

    from recordmill.operators import messages as msg
    from recordmill.plans.messages import typed_patch_table
    from recordmill.schema import TYPED_COLUMNS

    values = {n: None for n, _ in TYPED_COLUMNS}
    values.update(Company_ID=7, Id=1, Ticker="OLD", Website="w.example", Country="Norvania", City="Town", Employees=5)
    stored = spark.createDataFrame([tuple(values[n] for n, _ in TYPED_COLUMNS)], ", ".join(f"{n} {t}" for n, t in TYPED_COLUMNS))
    # Made-up message carrying a new ticker, an explicit null website and a new country only.
    changes = _messages(spark, [{"Id": "2", "Company_ID": "7", "Ticker": "NEW", "Website": None, "Country": "Estmark"}])
    row = typed_patch_table(msg.check_messages(changes), stored).where(F.col("Company_ID") == 7).first()
    assert (row.Id, row.Ticker, row.Website, row.Country, row.City, row.Employees) == (2, "NEW", None, "Estmark", "Town", 5)


def test_a_summary_follows_the_table_by_differences(spark, scratch_dir):
    # Made-up messages: companies that move, gain and lose figures, an older late message, and a hot company.
    batches = [
        [{"Id": "1", "Company_ID": str(k), "Country": "AB"[k % 2], "Employees": str(10 * k)} for k in range(1, 5)],
        [{"Id": "1", "Company_ID": "1", "Country": "C"}, {"Id": "1", "Company_ID": "2", "Employees": None, "Revenue": "7"}],
        [{"Id": "1", "Company_ID": "3", "Country": None}] + [{"Id": "1", "Company_ID": "9", "Country": "B", "Revenue": str(i)} for i in range(40)],
        [None],
        [{"Id": "1", "Company_ID": "3", "Country": "A"}, {"Id": "1", "Company_ID": "1", "Country": "A", "Employees": "many"}],
    ]
    table, summary = f"{scratch_dir}/table", f"{scratch_dir}/summary"
    write = jobs.typed_patch_writer(table, summary=("Country", summary))
    for i, bodies in enumerate(batches):
        for _ in range(2):  # the second time as a retry
            write(_messages(spark, [None] * 50 * i + bodies), i)
        rows = jobs.typed_table(table, spark)
        want = rows.groupBy("Country").agg(F.count("*"), F.sum("Employees"), F.sum("Revenue"))
        assert sorted(map(tuple, jobs.read_summary(spark, summary, "Country").collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_failure_between_table_and_index_is_made_good(spark, scratch_dir, monkeypatch):
    table, index, quarantine = (f"{scratch_dir}/{n}" for n in ("table", "index", "quarantine"))
    _messages(spark, [{"Id": "1", "Company_ID": "7", "Ticker": "A"}, None]).write.parquet(f"{scratch_dir}/topic")
    real = jobs.append_batch

    def fails(df, root, batch_id):
        if root == index:
            raise OSError("made up for the test: the index is away")
        real(df, root, batch_id)

    run = lambda: streams.topic_to_table_and_index(spark, f"{scratch_dir}/topic", table, index, quarantine, f"{scratch_dir}/checkpoint")
    monkeypatch.setattr(jobs, "append_batch", fails)
    with pytest.raises(Exception, match="the index is away"):
        run()
    assert jobs.typed_table(table, spark).count() == 1
    monkeypatch.setattr(jobs, "append_batch", real)
    assert [r.Ticker for r in run().collect()] == ["A"]
    assert (read_appended(spark, index).count(), read_appended(spark, quarantine).count()) == (1, 1)


def test_patches_carry_only_what_messages_set(spark, scratch_dir):
    # Made-up messages: numbers in several spellings, an unknown field, an explicit null and a rejected code.
    first = [{"Id": "1", "Company_ID": " 10", "Employees": "1,200", "Siccode": "0100", "Founded": 1.50}, {"Id": "2", "Company_ID": "20", "Revenue": ""}]
    second = [None, None, {"Id": "3", "Company_ID": "10", "Employees": "many", "City": None}, {"Id": "4", "Company_ID": "10", "Siccode": "x"}]
    os.makedirs(f"{scratch_dir}/store")

    def patch_many(rows):
        with open(f"{scratch_dir}/store/{uuid.uuid4().hex}", "w") as out:
            json.dump([[r.Company_ID, {n: [f.value, f.at.offset] for n, f in r.fields.items()}] for r in rows], out)

    write = jobs.external_patch_writer(patch_many, f"{scratch_dir}/quarantine", at_once=1)
    got = []
    for i, bodies in enumerate((first, second)):
        write(_messages(spark, bodies), i)
        calls = [json.load(open(f"{scratch_dir}/store/{f}")) for f in os.listdir(f"{scratch_dir}/store")]
        assert all(len(c) == 1 for c in calls)
        got.append({k: fields for [[k, fields]] in calls})
        os.rename(f"{scratch_dir}/store", f"{scratch_dir}/store-{i}")
        os.makedirs(f"{scratch_dir}/store")
    assert got == [
        {10: {"Id": ["1", 0], "Company_ID": ["10", 0], "Employees": ["1200", 0], "Siccode": ["100", 0], "Founded": ["1.5", 0]},
         20: {"Id": ["2", 1], "Company_ID": ["20", 1], "Revenue": ["", 1]}},
        {10: {"Id": ["3", 2], "Company_ID": ["10", 2], "Employees": ["many", 2], "City": [None, 2]}},
    ]
    assert sorted(r.reason for r in read_appended(spark, f"{scratch_dir}/quarantine").collect()) == ["bad_siccode", "null_body", "null_body"]
