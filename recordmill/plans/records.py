"""Row-by-row jobs over the parsed CSV rows (``company_rows``).

Every job here is a projection: no shuffle, and only the columns it names
are read from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.functions import text as tx
from recordmill.operators import figures, keys, projection
from recordmill.schema import RECORD_FIELDS
from recordmill.tables import read_table

ROW_KEY = ("source_file", "line_no")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "company_rows")


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove double quotes from name, headquarters, description and industry."""
    cols = ("Company_Name", "Headquarters", "Description", "Industry")
    return _rows(spark, tables_dir).select(*ROW_KEY, *[tx.strip_quotes(c).alias(c) for c in cols])


STRIP_QUOTES_SQL = """
SELECT source_file, line_no,
       replace(Company_Name, '"', '') AS Company_Name,
       replace(Headquarters, '"', '') AS Headquarters,
       replace(Description, '"', '') AS Description,
       replace(Industry, '"', '') AS Industry
FROM company_rows
"""


def strip_name_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove commas from the company name."""
    return _rows(spark, tables_dir).select(*ROW_KEY, tx.strip_name_commas("Company_Name").alias("Company_Name"))


STRIP_NAME_COMMAS_SQL = """
SELECT source_file, line_no, replace(Company_Name, ',', '') AS Company_Name FROM company_rows
"""


def strip_special_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the special punctuation and symbol characters from the company name."""
    return _rows(spark, tables_dir).select(
        *ROW_KEY, tx.strip_special_chars("Company_Name").alias("Company_Name")
    )


STRIP_SPECIAL_CHARS_SQL = """
SELECT source_file, line_no,
       regexp_replace(Company_Name,
         '[!#$%''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~±™⁀–©≈°Ø•]', '', 'g') AS Company_Name
FROM company_rows
"""


def digits_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep only the ASCII digits of the head count."""
    return _rows(spark, tables_dir).select(*ROW_KEY, tx.digits_only("Employees").alias("Employees"))


DIGITS_ONLY_SQL = """
SELECT source_file, line_no, regexp_replace(Employees, '[^0-9]', '', 'g') AS Employees FROM company_rows
"""


def expand_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue as digits plus the zeros of Million or Billion."""
    return _rows(spark, tables_dir).select(*ROW_KEY, tx.expand_magnitude("Revenue").alias("Revenue"))


def _magnitude_sql(c: str) -> str:
    return (
        f"regexp_replace({c}, '[^0-9]', '', 'g') || CASE WHEN contains({c}, 'Million') THEN '000000' "
        f"WHEN contains({c}, 'Billion') THEN '000000000' ELSE '' END"
    )


EXPAND_MAGNITUDE_SQL = f"""
SELECT source_file, line_no, {_magnitude_sql('Revenue')} AS Revenue FROM company_rows
"""


def normalize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The magnitude rule applied to the industry codes."""
    return _rows(spark, tables_dir).select(
        *ROW_KEY,
        tx.expand_magnitude("Siccode").alias("Siccode"),
        tx.expand_magnitude("Naicscode").alias("Naicscode"),
    )


NORMALIZE_CODES_SQL = f"""
SELECT source_file, line_no, {_magnitude_sql('Siccode')} AS Siccode,
       {_magnitude_sql('Naicscode')} AS Naicscode
FROM company_rows
"""


def extract_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last part of the headquarters address."""
    return _rows(spark, tables_dir).select(*ROW_KEY, tx.extract_country("Headquarters").alias("Country"))


EXTRACT_COUNTRY_SQL = """
SELECT source_file, line_no, string_split(Headquarters, ', ')[-1] AS Country FROM company_rows
"""


def extract_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third part from the end of the headquarters address."""
    return _rows(spark, tables_dir).select(*ROW_KEY, tx.extract_city("Headquarters").alias("City"))


EXTRACT_CITY_SQL = """
SELECT source_file, line_no,
       CASE WHEN len(string_split(Headquarters, ', ')) >= 3
            THEN string_split(Headquarters, ', ')[-3] END AS City
FROM company_rows
"""


def fill_numeric_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null figures become the text 0."""
    return projection.fill_numeric_defaults(_rows(spark, tables_dir).select(*ROW_KEY, *RECORD_FIELDS))


_FIELDS_SQL = ", ".join(RECORD_FIELDS)

FILL_NUMERIC_DEFAULTS_SQL = f"""
SELECT source_file, line_no, * EXCLUDE (source_file, line_no, file_time)
  REPLACE (coalesce(Employees, '0') AS Employees, coalesce(Revenue, '0') AS Revenue,
           coalesce(Siccode, '0') AS Siccode, coalesce(Naicscode, '0') AS Naicscode)
FROM company_rows
"""


def fill_name_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A null company name becomes the empty string."""
    return projection.fill_name_default(_rows(spark, tables_dir).select(*ROW_KEY, *RECORD_FIELDS))


FILL_NAME_DEFAULT_SQL = """
SELECT source_file, line_no, * EXCLUDE (source_file, line_no, file_time)
  REPLACE (coalesce(Company_Name, '') AS Company_Name)
FROM company_rows
"""


def project_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly the sixteen record fields of every row."""
    return projection.project_company(_rows(spark, tables_dir))


PROJECT_COMPANY_SQL = f"SELECT {_FIELDS_SQL} FROM company_rows"

_WS = "[ \\t\\n\\r]*"


def cast_keys_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and Company_ID as 32-bit integers, junk and overflow null."""
    rows = _rows(spark, tables_dir).select(*ROW_KEY, "Id", "Company_ID")
    return keys.cast_keys_lenient(rows)


def _lenient_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_WS}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){_WS}') "
        f"THEN TRY_CAST(regexp_extract({c}, '^{_WS}([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({c}, '^{_WS}[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


CAST_KEYS_LENIENT_SQL = f"""
SELECT source_file, line_no, {_lenient_sql('Id')} AS Id, {_lenient_sql('Company_ID')} AS Company_ID
FROM company_rows
"""


def strict_long_sql(c: str) -> str:
    """DuckDB form of the strict 64-bit integer rule."""
    return (
        f"CASE WHEN regexp_full_match({c}, '{_WS}[+-]?[0-9]+{_WS}') "
        f"THEN TRY_CAST(regexp_extract({c}, '^{_WS}([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def cast_keys_strict(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Id and Company_ID as 64-bit integers; rows with a bad key carry an error."""
    rows = _rows(spark, tables_dir).select(*ROW_KEY, "Id", "Company_ID")
    return keys.cast_keys_strict(rows, on_error=on_error)


CAST_KEYS_STRICT_SQL = f"""
SELECT source_file, line_no, {strict_long_sql('Id')} AS Id, {strict_long_sql('Company_ID')} AS Company_ID,
       nullif(concat_ws(',', CASE WHEN {strict_long_sql('Id')} IS NULL THEN 'Id' END,
                             CASE WHEN {strict_long_sql('Company_ID')} IS NULL THEN 'Company_ID' END), '') AS error
FROM company_rows
"""


def parse_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count as a 64-bit integer, unparsed text kept in Employees_raw."""
    return figures.parse_employees(_rows(spark, tables_dir).select(*ROW_KEY, "Employees"))


EMPLOYEES_VALUE_SQL = strict_long_sql("replace(Employees, ',', '')")

PARSE_EMPLOYEES_SQL = f"""
SELECT source_file, line_no, {EMPLOYEES_VALUE_SQL} AS Employees,
       CASE WHEN Employees IS NOT NULL AND {EMPLOYEES_VALUE_SQL} IS NULL THEN Employees END AS Employees_raw
FROM company_rows
"""


def parse_revenue(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Revenue as a 64-bit integer; empty kept in Revenue_raw, junk rejected."""
    rows = _rows(spark, tables_dir).select(*ROW_KEY, "Revenue")
    return figures.parse_revenue(rows, on_error=on_error)


_REVENUE_VALUE_SQL = strict_long_sql("replace(Revenue, ',', '')")

PARSE_REVENUE_SQL = f"""
SELECT source_file, line_no, {_REVENUE_VALUE_SQL} AS Revenue,
       CASE WHEN Revenue = '' THEN '' END AS Revenue_raw,
       coalesce(Revenue <> '' AND {_REVENUE_VALUE_SQL} IS NULL, false) AS rejected
FROM company_rows
"""


def parse_codes(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Industry codes as 64-bit integers; rows with a code that does not parse are rejected."""
    rows = _rows(spark, tables_dir).select(*ROW_KEY, "Siccode", "Naicscode")
    return figures.parse_codes(rows, on_error=on_error)


_SIC_SQL = strict_long_sql("replace(Siccode, ',', '')")
_NAICS_SQL = strict_long_sql("replace(Naicscode, ',', '')")

PARSE_CODES_SQL = f"""
SELECT source_file, line_no, {_SIC_SQL} AS Siccode, {_NAICS_SQL} AS Naicscode,
       ({_SIC_SQL}) IS NULL OR ({_NAICS_SQL}) IS NULL AS rejected
FROM company_rows
"""


def title_case_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's own text rule (trim and title-case) applied to Industry
    through the Python cleaner hook."""
    rows = _rows(spark, tables_dir).select(*ROW_KEY, "Industry")
    return projection.custom_cleaner(rows, "Industry", lambda s: s.strip().title())
