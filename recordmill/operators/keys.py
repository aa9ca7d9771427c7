"""Casts of the record keys ``Id`` and ``Company_ID``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmill.functions.numbers import lenient_int32, strict_long
from recordmill.operators.policy import FAIL, enforce

KEY_FIELDS = ("Id", "Company_ID")


def cast_keys_lenient(df: DataFrame, fields: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Keys -> 32-bit integers; junk and overflow give null, fractions are cut off.

    Each value is cast alone; a bad value never rejects the row.
    """
    return df.withColumns({f: lenient_int32(F.col(f)) for f in fields})


def cast_keys_strict(
    df: DataFrame, fields: Sequence[str] = KEY_FIELDS, on_error: str = FAIL, error_column: str = "error"
) -> DataFrame:
    """Keys -> 64-bit integers; a missing, null or non-integer key is an error.

    Under ``quarantine`` the row is kept with ``error`` naming the failed
    fields (comma separated, in ``fields`` order) and null for a good row.
    """
    parsed = {f: strict_long(F.col(f)) for f in fields}
    failed = [F.when(parsed[f].isNull(), F.lit(f)) for f in fields]
    out = df.withColumns(parsed).withColumn(error_column, F.concat_ws(",", *failed))
    out = out.withColumn(error_column, F.when(F.col(error_column) != "", F.col(error_column)))
    return enforce(out, F.col(error_column), on_error, fields)
