"""Exports and snapshots: what is written comes back, and large stems are shared out."""

import os

import pytest
from pyspark.sql import functions as F
from recordmill.sinks.tables import read_snapshot
from recordmill.sources.workbooks import PIECE_ROWS, list_workbooks, parse_workbooks
from recordmill.streaming.jobs import snapshot_writer
from tests.xlsx import workbook


def test_a_failed_snapshot_leaves_the_old_one(spark, scratch_dir):
    write = snapshot_writer(f"{scratch_dir}/table", ["id"])
    read = lambda: sorted(r.id for r in read_snapshot(spark, f"{scratch_dir}/table", "id long").collect())
    assert read() == []
    for i in range(4):
        write(spark.range(i + 1), i)
        write(spark.range(i + 1), i)
        assert read() == list(range(i + 1))
    # made up for the test: the second of two tasks fails while it writes
    broken = spark.range(0, 8, 1, 2).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        write(broken, 4)
    assert read() == [0, 1, 2, 3]
    assert sorted(os.listdir(f"{scratch_dir}/table"))[:2] == ["version=2", "version=3"]


def test_long_sheets_come_in_pieces_and_damaged_ones_not_at_all(spark, scratch_dir):
    n = 2 * PIECE_ROWS + 5
    book = workbook([[["Id"], *([("n", str(i))] for i in range(n))]])
    # corrupted for the test: bytes near the end of the compressed sheet
    at = book.index(b"xl/sharedStrings.xml") - 60
    damaged = book[:at] + b"\xff" * 9 + book[at + 9 :]
    for name, content in {"_a.xlsx": book, ".b.xlsx": workbook([[["Id"]]]), "c.xlsx": damaged}.items():
        with open(f"{scratch_dir}/{name}", "wb") as out:
            out.write(content)
    files = list_workbooks(spark, scratch_dir)
    assert files.count() == 3
    parsed = parse_workbooks(files).collect()
    assert sorted(int(r.cells["Id"]) for r in parsed if not r.error) == list(range(n))
    assert [os.path.basename(r.path) for r in parsed if r.error] == ["c.xlsx"]
