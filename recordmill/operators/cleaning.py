"""Record cleaning as whole-table projections.

``clean_for_publish`` is the cleaner that runs before records are sent as
messages; ``clean_workbook_columns`` is the one applied to converted
workbooks.  Both are single ``select``s of native expressions, so Catalyst
merges them with neighbouring projections and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmill.functions.text import (
    digits_only,
    expand_magnitude,
    extract_city,
    extract_country,
    strip_name_commas,
    strip_quotes,
    strip_special_chars,
)
from recordmill.operators.projection import fill_name_default, fill_numeric_defaults
from recordmill.schema import NUMERIC_TEXT_FIELDS, QUOTED_TEXT_FIELDS, RECORD_FIELDS


def clean_for_publish(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the record fields and derive ``Country`` and ``City``.

    Null figures become ``"0"`` and a null name ``""``; the name loses the
    special characters; Employees keeps its digits; Revenue, Siccode and
    Naicscode keep their digits plus the magnitude zeros.  Country and City
    come from the original Headquarters.  Every other column, input extras
    included, is cast to text so the row can be encoded as a message; the
    ``keep`` columns (such as arrival positions) pass through unchanged.
    """
    out = fill_name_default(fill_numeric_defaults(df, NUMERIC_TEXT_FIELDS))
    out = out.withColumns(
        {
            "Company_Name": strip_special_chars("Company_Name"),
            "Employees": digits_only("Employees"),
            "Revenue": expand_magnitude("Revenue"),
            "Siccode": expand_magnitude("Siccode"),
            "Naicscode": expand_magnitude("Naicscode"),
            "Country": extract_country("Headquarters"),
            "City": extract_city("Headquarters"),
        }
    )
    return out.select(*keep, *[F.col(c).cast("string").alias(c) for c in out.columns if c not in keep])


def encode_json(df: DataFrame, columns: list[str] | None = None, name: str = "value") -> DataFrame:
    """One JSON object per row; null fields are left out, empty strings kept."""
    cols = columns if columns is not None else df.columns
    return df.select(F.to_json(F.struct(*cols)).alias(name))


def clean_workbook_columns(cells: Column) -> Column:
    """Remove ``"`` from the four text columns and ``,`` from the name in a
    header-name -> text map of one workbook row.  Other entries are unchanged."""

    def clean(k: Column, v: Column) -> Column:
        out = v
        out = F.when(k.isin(*QUOTED_TEXT_FIELDS), strip_quotes(out)).otherwise(out)
        return F.when(k == "Company_Name", strip_name_commas(out)).otherwise(out)

    return F.transform_values(cells, clean)


__all__ = ["RECORD_FIELDS", "clean_for_publish", "clean_workbook_columns", "encode_json"]
