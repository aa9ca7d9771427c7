"""Spreadsheet workbooks (.xlsx): the first sheet's rows as header-named cell text.

Workbooks are listed like any files (``path, modificationTime, content``),
and each is opened inside a task through ``mapInArrow``, so a folder of
workbooks is read in parallel.  Only what the loaders need is read from the
package: the first sheet's cells as text (shared and inline strings,
numbers exactly as stored, booleans as ``True``/``False``); formulas,
styles and other sheets are ignored.  Entries that are not readable
workbook packages (such as ``~$`` lock files) give no rows and are reported
with an ``error``.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordmill.sources.storage import file_system, open_file

# Rows that a task holds at a time.
PIECE_ROWS = 4096
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)(\d*)")

WORKBOOK_ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _q(tag: str) -> str:
    return f"{{{_MAIN}}}{tag}"


def _text(node) -> str:
    """Text of a string item: its ``t`` runs, phonetic runs excluded."""
    if node is None:
        return ""
    direct = node.find(_q("t"))
    if direct is not None:
        return direct.text or ""
    return "".join((r.find(_q("t")).text or "") for r in node.findall(_q("r")) if r.find(_q("t")) is not None)


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = book.find(f"{_q('sheets')}/{_q('sheet')}")
        rid = sheet.get(f"{{{_REL}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall(f"{{{_PKG_REL}}}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (KeyError, AttributeError, ET.ParseError):
        pass
    candidates = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not candidates:
        raise ValueError("workbook has no worksheet")
    return candidates[0]


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell.find(_q("is")))
    v = cell.find(_q("v"))
    if v is None:
        return None
    raw = v.text or ""
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "True" if raw.strip() == "1" else "False"
    return raw


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    """The texts that cells refer to by number."""
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    shared = []
    with z.open("xl/sharedStrings.xml") as strings:
        nodes = ET.iterparse(strings, ("start", "end"))
        _, root = next(nodes)
        for event, node in nodes:
            if event == "end" and node.tag == _q("si"):
                shared.append(_text(node))
                root.clear()
    return shared


def sheet_rows(file: BinaryIO) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: cell text}) for every row of the first sheet.

    The sheet is read piece by piece; only the shared strings are held.
    """
    with zipfile.ZipFile(file) as z:
        shared, number, data = _shared_strings(z), 0, None
        with z.open(_first_sheet_path(z)) as sheet:
            for event, node in ET.iterparse(sheet, ("start", "end")):
                if event == "start":
                    data = node if node.tag == _q("sheetData") else data
                elif node.tag == _q("row") and data is not None:
                    number = int(node.get("r") or number + 1)
                    cells: dict[int, str | None] = {}
                    for j, cell in enumerate(node.findall(_q("c"))):
                        ref = cell.get("r")
                        cells[_column_index(ref) if ref else j] = _cell_text(cell, shared)
                    yield number, cells
                    data.clear()


def workbook_records(file: BinaryIO) -> Iterator[tuple[int, list[tuple[str, str | None]]]]:
    """The records of a workbook: (sheet row, [(header name, cell text)]) for
    every row after the header row; a skipped cell gives None."""
    rows = sheet_rows(file)
    _, first = next(rows, (0, {}))
    header = [(c, name) for c, name in sorted(first.items()) if name is not None and name != ""]
    for n, cells in rows:
        yield n, [(name, cells.get(c)) for c, name in header]


def _pieces(open_workbook: Callable[[], BinaryIO]) -> Iterator[list]:
    """The records of a workbook, PIECE_ROWS at a time.

    A workbook of several pieces is read to its end before the first is given
    out, so that a damaged one gives no records at all.
    """
    records = workbook_records(open_workbook())
    first = list(islice(records, PIECE_ROWS))
    if len(first) == PIECE_ROWS:
        for _ in records:
            pass
        records = workbook_records(open_workbook())
        first = list(islice(records, PIECE_ROWS))
    while first:
        yield first
        first = list(islice(records, PIECE_ROWS))


# Damaged, encrypted or otherwise unsupported packages.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, ValueError, KeyError, IndexError, ET.ParseError)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of workbooks given as (path, content), or as paths to open."""
    schema = pa.schema([("path", pa.string()), ("sheet_row", pa.int32()), ("cells", pa.map_(pa.string(), pa.string())), ("error", pa.string())])

    def rows(*values: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    for batch in batches:
        for path, *content in zip(*batch.columns):
            name = path.as_py()
            opened = (lambda: io.BytesIO(content[0].as_py() or b"")) if content else (lambda: open_file(name))
            try:
                for piece in _pieces(opened):
                    numbers, cells = zip(*piece)
                    yield rows([name] * len(piece), numbers, cells, [None] * len(piece))
            except UNREADABLE as exc:
                yield rows([name], [None], [None], [f"{type(exc).__name__}: {exc}"])


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of a folder of workbooks, whatever its name, as path, modificationTime and length."""
    fs, root = file_system(spark, folder)
    found = [s for s in fs.listStatus(root) if s.isFile()]
    rows = [(s.getPath().toString(), s.getModificationTime(), s.getLen()) for s in found]
    files = spark.createDataFrame(rows, "path string, ms bigint, length bigint")
    return files.select("path", F.timestamp_millis("ms").alias("modificationTime"), "length")


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Rows of every listed workbook: path, sheet_row, cells and error.

    ``files`` has the workbooks' path, and their bytes in a column ``content``
    or else tasks open the path.  Entries that cannot be read give one row with
    ``error`` set and no cells.
    """
    tasks = files.sparkSession.sparkContext.defaultParallelism
    given = [c for c in ("path", "content") if c in files.columns]
    return files.select(*given).repartition(tasks, "path").mapInArrow(_reader, WORKBOOK_ROW_SCHEMA)


def workbook_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select("path", "sheet_row", "cells")


def rejected_entries(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("path", "error")
