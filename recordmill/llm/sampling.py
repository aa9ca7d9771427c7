"""Bounded samples for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def thinned(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """The rows whose ``key`` hash is low enough to leave about twice ``most`` of them.

    Put before ``orderBy(key).limit(most)``, so that tasks don't each send
    ``most`` rows to the driver.
    """
    share = 2 * most / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(key, F.lit(1 << 40)) < int(share * (1 << 40)))
