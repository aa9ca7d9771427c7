"""Large CSV files are read in ranges, and give the rows of a plain reader."""

import csv
import io
import os

import pytest

from recordmill.plans.streams import columns_by_type, load_all_columns

FIELDS = ["b", "a", "missing"]


def _text() -> str:
    # made-up rows: line breaks, quotes and commas within fields, blank lines and long values
    odd = ['"x\ny"', '"""\n"""', '"a,""b"""', "", '""', "plain", '"\r\n"', "é" * 40, '"' + 'q""\n' * 30 + '"']
    rows = [f"{i},{odd[i % len(odd)]},{odd[(i // 3) % len(odd)]}" for i in range(300)]
    return "﻿a,b,\"c\nd\"\n" + "\n".join(rows) + "\n\n" + "7,last,row"


def test_any_column_name_and_no_rows(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as out:
        out.write("path,position,a.b `c`,\n")
    table = load_all_columns(spark, scratch_dir, f"{scratch_dir}-table")
    assert table.count() == 0 and len(table.columns) == 5
