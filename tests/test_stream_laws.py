"""Streaming pipelines over CSV drops the test builds: header binding, odd
quoting, one file per batch, and restarts from the checkpoint."""

import json
import os

from recordmill.operators import messages as msg
from recordmill.plans import keyed, streams
from recordmill.schema import RECORD_FIELDS
from tests.xlsx import workbook

HEADER = ",".join(RECORD_FIELDS)


def _line(values: dict) -> str:
    return ",".join(values.get(f, "") for f in RECORD_FIELDS)


def _write(folder, name, text, mtime, bom=False, crlf=False):
    path = os.path.join(folder, name)
    body = text.replace("\n", "\r\n") if crlf else text
    with open(path, "wb") as fh:
        fh.write((b"\xef\xbb\xbf" if bom else b"") + body.encode("utf-8"))
    os.utime(path, (mtime, mtime))


def _drops(folder):
    os.makedirs(folder, exist_ok=True)
    # Made-up company rows: quoted commas, doubled quotes, a line break inside
    # quotes, an empty quoted field and a leading-zero code.
    _write(
        folder,
        "z-first.csv",
        HEADER + "\n"
        + _line({"Id": "1", "Company_ID": "10", "Company_Name": '"Acme, ""Inc"""', "Siccode": "0958",
                 "Description": '"two\nlines"', "Website": '""'}) + "\n"
        + _line({"Id": "2", "Company_ID": "20", "Company_Name": "Beta"}) + "\n",
        1000,
        bom=True,
        crlf=True,
    )
    reordered = ["Company_ID", "Founded", "Id", "Website", "Company_Name"]
    _write(
        folder,
        "a-second.csv",
        ",".join(reordered) + "\n" + "10,1999,3,b.example,Acme Two\n" + "10,1999,3,b.example,Acme Two\n",
        2000,
    )
    _write(folder, "m-header-only.csv", HEADER + "\n", 3000)


def test_header_binding_and_quoting(spark, scratch_dir):
    folder = f"{scratch_dir}/drops"
    _drops(folder)
    rows = streams.csv_stream_scan(spark, folder, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = sorted((tuple(r) for r in rows.select("path", "Id", "Company_ID", "Company_Name", "Website", "Siccode", "Description").collect()), key=repr)
    assert got == sorted(
        [
            ("z-first.csv", "1", "10", 'Acme, "Inc"', "", "0958", "two\r\nlines"),
            ("z-first.csv", "2", "20", "Beta", None, None, None),
            ("a-second.csv", "3", "10", "Acme Two", "b.example", None, None),
            ("a-second.csv", "3", "10", "Acme Two", "b.example", None, None),
        ],
        key=repr,
    )


def test_incremental_load_restarts_and_counts(spark, scratch_dir):
    folder, table, ck = (f"{scratch_dir}/{n}" for n in ("drops", "table", "ck"))
    _drops(folder)
    first = streams.load_incremental(spark, folder, table, ck)
    by_key = {r.Company_ID: r for r in first.collect()}
    assert by_key["10"].Company_Name == "Acme Two" and by_key["10"].Siccode is None
    _write(folder, "b-late.csv", HEADER + "\n" + _line({"Id": "9", "Company_ID": "20", "Company_Name": "Beta New"}) + "\n", 4000)
    second = {r.Company_ID: r.Company_Name for r in streams.load_incremental(spark, folder, table, ck).collect()}
    assert second == {"10": "Acme Two", "20": "Beta New"}
    log = sorted(tuple(r) for r in streams.rows_written(spark, table).collect())
    assert log == [(0, 2, 2), (1, 2, 4), (2, 0, 4), (3, 1, 5)]


def test_snapshot_keeps_the_newest_file(spark, scratch_dir):
    folder = f"{scratch_dir}/drops"
    _drops(folder)
    snapshot = streams.load_snapshot(spark, folder, f"{scratch_dir}/snap", f"{scratch_dir}/ck")
    assert snapshot.count() == 0
    assert sorted(r.path for r in streams.file_rate_limit(spark, folder, f"{scratch_dir}/log", f"{scratch_dir}/ck2").orderBy("batch_id").collect()) == sorted(
        ["z-first.csv", "a-second.csv", "m-header-only.csv"]
    )


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF") if n in plan]


def test_cleaning_and_typing_stay_in_the_jvm(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{tables}/company_rows.parquet")
    assert _python_nodes(streams.cleaned_messages(rows)) == []
    assert _python_nodes(keyed.country_summary(spark, tables)) == []
    topic = spark.read.parquet(f"{tables}/topic_messages.parquet")
    assert _python_nodes(msg.typed_changes(msg.check_messages(topic))) == []


def test_workbook_folder_loads_past_damaged_files(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    # Made-up workbooks; the last two entries are no readable packages.
    books = {
        "a=b+c d.xlsx": (workbook([[["Id", "Company_Name"], ["007", 'Acme, "Inc"'], ["2", "Beta"]]]), 3000),
        "old.v2.xlsx": (workbook([[["Id"], ["1"]]]), 1000),
        "~$old.xlsx": (b"lock", 5000),
        "cut.xlsx": (workbook([[["Id"], ["9"]]])[:80], 6000),
    }
    for name, (content, mtime) in books.items():
        with open(f"{folder}/{name}", "wb") as out:
            out.write(content)
        os.utime(f"{folder}/{name}", (mtime, mtime))
    rows = streams.convert_and_load(spark, folder, f"{scratch_dir}/one").collect()
    assert sorted((r.stem, r.Id, r.Company_Name, r.Website) for r in rows) == [("a=b+c d", "007", "Acme Inc", None), ("a=b+c d", "2", "Beta", None)]
    assert spark.read.parquet(f"{scratch_dir}/one/rejected").count() == 2
    with open(f"{folder}/empty.xlsx", "wb") as out:
        out.write(workbook([[["Id"]]]))
    assert streams.convert_and_load(spark, folder, f"{scratch_dir}/two").count() == 0
