"""Jobs over landed files: stems, header drift, workbook reading and the
CSV exports.

File listings are small next to their contents; the jobs that open
contents (workbooks, headers) do it per file inside tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.functions.text import file_stem as stem_of
from recordmill.operators.cleaning import clean_workbook_columns
from recordmill.schema import RECORD_FIELDS
from recordmill.sinks.csv_export import read_csv_export, write_csv_per_stem
from recordmill.sinks.tables import overwrite_snapshot
from recordmill.sources.workbooks import parse_workbooks, rejected_entries, workbook_rows
from recordmill.tables import fresh_dir, read_table


def file_stem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stem of every landed workbook and CSV drop."""
    paths = read_table(spark, tables_dir, "workbooks").select("path").unionByName(
        read_table(spark, tables_dir, "csv_drops").select("path")
    )
    return paths.select("path", stem_of("path").alias("stem"))


def _stem_sql(c: str) -> str:
    return f"split_part(string_split({c}, '/')[-1], '.', 1)"


FILE_STEM_SQL = f"""
SELECT path, {_stem_sql('path')} AS stem FROM workbooks
UNION ALL SELECT path, {_stem_sql('path')} AS stem FROM csv_drops
"""


def workbook_stem_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems that two or more workbook-folder entries map to, with their paths."""
    entries = read_table(spark, tables_dir, "workbooks").select("path", stem_of("path").alias("stem"))
    return (
        entries.groupBy("stem")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("files") > 1)
    )


WORKBOOK_STEM_COLLISIONS_SQL = f"""
SELECT {_stem_sql('path')} AS stem, count(*) AS files, list_sort(list(path)) AS paths
FROM workbooks GROUP BY 1 HAVING count(*) > 1
"""


def _header_line(content: Column) -> Column:
    line = F.regexp_extract(content.cast("string"), "^([^\\r\\n]*)", 1)
    return F.regexp_replace(line, "^\\x{FEFF}", "")


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header lines of the CSV drops and how each differs from the record.

    ``missing`` lists absent record fields in record order, ``extra`` the
    header's other names in header order, and ``reordered`` tells whether
    the record fields present appear out of record order.
    """
    record = F.array(*[F.lit(f) for f in RECORD_FIELDS])
    files = read_table(spark, tables_dir, "csv_drops").select(_header_line(F.col("content")).alias("header"))
    grouped = files.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    names = F.split(F.col("header"), ",", -1)
    known = F.filter(names, lambda n: F.array_contains(record, n))
    expected = F.filter(record, lambda f: F.array_contains(names, f))
    return grouped.select(
        "header",
        "files",
        F.filter(record, lambda f: ~F.array_contains(names, f)).alias("missing"),
        F.filter(names, lambda n: ~F.array_contains(record, n)).alias("extra"),
        (known != expected).alias("reordered"),
    )


_RECORD_LIST_SQL = "[" + ", ".join(f"'{f}'" for f in RECORD_FIELDS) + "]"

CSV_HEADER_DRIFT_SQL = f"""
WITH h AS (
  SELECT regexp_replace(regexp_extract(decode(content), '^([^\\r\\n]*)', 1), '^' || chr(65279), '') AS header
  FROM csv_drops),
g AS (SELECT header, count(*) AS files, string_split(header, ',') AS names FROM h GROUP BY header)
SELECT header, files,
       list_filter({_RECORD_LIST_SQL}, lambda f: NOT list_contains(names, f)) AS missing,
       list_filter(names, lambda n: NOT list_contains({_RECORD_LIST_SQL}, n)) AS extra,
       list_filter(names, lambda n: list_contains({_RECORD_LIST_SQL}, n))
         <> list_filter({_RECORD_LIST_SQL}, lambda f: list_contains(names, f)) AS reordered
FROM g
"""


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-sheet records of every workbook entry, as header-named cell text."""
    return workbook_rows(parse_workbooks(read_table(spark, tables_dir, "workbooks")))


def rejected_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook-folder entries that are not readable workbooks, with the reason."""
    return rejected_entries(parse_workbooks(read_table(spark, tables_dir, "workbooks")))


def export_columns(rows: DataFrame) -> list[str]:
    """Column names of a workbook export: the record fields that occur, in
    record order, then the other header names in code point order.

    Only the distinct header names reach the Spark driver.
    """
    names = {r.name for r in rows.select(F.explode(F.map_keys("cells")).alias("name")).distinct().collect()}
    return [f for f in RECORD_FIELDS if f in names] + sorted(names - set(RECORD_FIELDS))


def convert_workbooks(files: DataFrame, out_dir: str) -> DataFrame:
    """Convert workbooks to CSV, one output per file stem, under ``out_dir``/csv.

    Double quotes are removed from the four text columns and commas from the
    name; workbooks sharing a stem land in the same output, and a new export
    of a stem replaces the earlier one.  Entries that are not workbooks are
    listed in ``out_dir``/rejected.  Returns the converted records, read from
    ``out_dir``/records, so each workbook is parsed once.
    """
    spark = files.sparkSession
    overwrite_snapshot(parse_workbooks(files), f"{out_dir}/records")
    parsed = spark.read.parquet(f"{out_dir}/records")
    overwrite_snapshot(rejected_entries(parsed), f"{out_dir}/rejected")
    rows = workbook_rows(parsed).select(
        stem_of("path").alias("stem"), "path", "sheet_row", clean_workbook_columns(F.col("cells")).alias("cells")
    )
    table = rows.select("stem", *[F.col("cells").getItem(c).alias(c) for c in export_columns(rows)])
    write_csv_per_stem(table, f"{out_dir}/csv")
    return rows


def workbooks_to_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert every workbook of the folder to CSV and return the converted records."""
    return convert_workbooks(read_table(spark, tables_dir, "workbooks"), out_dir or fresh_dir(spark, "workbook-export"))


def export_rows_csv(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write CSV rows as one CSV output per stem of their source file and read them back."""
    table = rows.select(stem_of("source_file").alias("stem"), *RECORD_FIELDS)
    write_csv_per_stem(table, out_dir)
    return read_csv_export(rows.sparkSession, out_dir, RECORD_FIELDS)


def csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export company_rows as CSV per source-file stem; the written rows read back."""
    target = out_dir or fresh_dir(spark, "csv-export")
    return export_rows_csv(read_table(spark, tables_dir, "company_rows"), target)
