import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordmill.plans import files
from recordmill.schema import FILE_SCHEMA, RECORD_FIELDS
from recordmill.sources.workbooks import parse_workbooks, rejected_entries, workbook_rows
from tests.oracle import assert_same, duck
from tests.xlsx import workbook

SQL_CASES = [
    (files.file_stem, files.FILE_STEM_SQL),
    (files.workbook_stem_collisions, files.WORKBOOK_STEM_COLLISIONS_SQL),
    (files.csv_header_drift, files.CSV_HEADER_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_file_plan_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_export_reads_back_exactly(spark, data_root, folder, scratch_dir):
    tables = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{tables}/company_rows.parquet")
    want = Counter(
        tuple(r)
        for r in rows.select(F.substring_index(F.substring_index("source_file", "/", -1), ".", 1), *RECORD_FIELDS).collect()
    )
    got = Counter(tuple(r) for r in files.csv_export(spark, tables, scratch_dir).collect())
    assert got == want
    again = Counter(tuple(r) for r in files.csv_export(spark, tables, scratch_dir).collect())
    assert again == want


def _listing(spark, entries):
    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(p, t, len(c), c) for p, c in entries], FILE_SCHEMA)


def test_workbook_reader_cell_text(spark):
    book = workbook(
        [
            [
                ["Company_Name", "Siccode", "Active", "Notes"],
                ['"Acme", Inc.', ("n", "0958"), ("b", True), ("inline", "NA")],
                [("inline", "Beta"), None, ("b", False), "  padded  "],
                [None, ("n", "7372.5"), None, None],
            ],
            [["Other"], ["not company data"]],
        ]
    )
    # Made-up lock-file bytes, standing for an entry that is not a workbook.
    listing = _listing(spark, [("excel_data/a.v1.xlsx", book), ("excel_data/~$a.xlsx", b"\x00lock")])
    parsed = parse_workbooks(listing)
    got = {r.sheet_row: r.cells for r in workbook_rows(parsed).collect()}
    assert got == {
        2: {"Company_Name": '"Acme", Inc.', "Siccode": "0958", "Active": "True", "Notes": "NA"},
        3: {"Company_Name": "Beta", "Siccode": None, "Active": "False", "Notes": "  padded  "},
        4: {"Company_Name": None, "Siccode": "7372.5", "Active": None, "Notes": None},
    }
    assert [r.path for r in rejected_entries(parsed).collect()] == ["excel_data/~$a.xlsx"]


def test_workbook_conversion_cleans_and_combines_stems(spark, scratch_dir):
    header = ["Company_Name", "Headquarters", "Description", "Industry", "Id"]
    one = workbook([[header, ['"Acme", Inc.', '1 "Main" St, X', 'A "big" one', '"Retail"', ("n", "1")]]])
    two = workbook([[header, ["Beta, Ltd", "Y", "plain", "Tech", ("n", "2")]]])
    listing = _listing(spark, [("excel_data/q1.v1.xlsx", one), ("excel_data/q1.v2.xlsx", two)])
    rows = files.convert_workbooks(listing, scratch_dir)
    cells = sorted((r.path, tuple(sorted(r.cells.items()))) for r in rows.collect())
    assert dict(cells[0][1])["Company_Name"] == "Acme Inc."
    assert dict(cells[0][1])["Headquarters"] == "1 Main St, X"
    assert dict(cells[0][1])["Industry"] == "Retail"
    assert dict(cells[1][1])["Company_Name"] == "Beta Ltd"
    back = spark.read.option("header", "true").csv(f"{scratch_dir}/csv")
    assert sorted(r.Company_Name for r in back.collect()) == ["Acme Inc.", "Beta Ltd"]
    assert {r.stem for r in back.select("stem").collect()} == {"q1"}
