"""Keyed upserts: replace (a later row sets every field) and patch (a later row
sets only the fields it carries).

Both are one hash-partitioned aggregation by key.  ``max_by`` is a combinable aggregate, so Spark reduces each key
inside every map task before the shuffle: a key that holds a third of all
rows still leaves each task as one row, and the reduce side of the shuffle
sees at most one row per key per map task.

Merging into a stored table is the same aggregation over the union of the
stored rows and the changes.  The stored table keeps, next to the values,
the arrival position of the row (replace) or of each field's last writer
(patch), so applying the same changes again, or cutting them into other
batches, gives the same table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "_order"
ROWS = "_rows"
AT_PREFIX = "_at_"


def at(field: str) -> str:
    """Name of the column holding the arrival position of ``field``'s value."""
    return AT_PREFIX + field


def _public(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ORDER, ROWS) and not c.startswith(AT_PREFIX)]


# ----------------------------------------------------------------- replace


def replace_changes(df: DataFrame, key: str, fields: Sequence[str], order: Column) -> DataFrame:
    """Shape rows as replace-upsert changes: key, fields, their arrival position and a count of 1."""
    return df.select(key, *(f for f in fields if f != key), order.alias(ORDER), F.lit(1).cast("bigint").alias(ROWS))


def replace_reduce(changes: DataFrame, key: str) -> DataFrame:
    """One row per key: the fields of the key's last row by ``_order``, nulls included.

    All null keys form one key.  The output keeps ``_order`` so it can be
    stored and merged again, and counts the key's rows in ``_rows``.
    """
    fields = [c for c in changes.columns if c not in (key, ORDER, ROWS)]
    last = F.max_by(F.struct(*fields), F.col(ORDER))
    return (
        changes.groupBy(key)
        .agg(last.alias("_last"), F.max(ORDER).alias(ORDER), F.sum(ROWS).alias(ROWS))
        .select(key, "_last.*", ORDER, ROWS)
    )


def replace_merge(stored: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """Stored table (with ``_order``) upserted with changes; keys without changes stay."""
    union = changes if stored is None else stored.unionByName(changes)
    return replace_reduce(union, key)


# ------------------------------------------------------------------- patch


def patch_changes(
    df: DataFrame, key: str, values: Mapping[str, Column], present: Mapping[str, Column], order: Column
) -> DataFrame:
    """Shape rows as patch-upsert changes.

    ``values`` maps each field to its value and ``present`` to whether the
    row carries it.  An absent field gets a null position, so it never wins;
    a present null does win and erases the value.
    """
    cols = [F.col(key)]
    for f, v in values.items():
        cols.append(v.alias(f))
        cols.append(F.when(present[f], order).alias(at(f)))
    return df.select(*cols)


def patch_reduce(changes: DataFrame, key: str) -> DataFrame:
    """One row per key: each field from the key's last row that carried it.

    The output keeps the ``_at_`` columns so it can be stored and merged again.
    """
    fields = [c for c in changes.columns if c != key and not c.startswith(AT_PREFIX)]
    aggs = []
    for f in fields:
        aggs.append(F.max_by(F.col(f), F.col(at(f))).alias(f))
        aggs.append(F.max(at(f)).alias(at(f)))
    return changes.groupBy(key).agg(*aggs)


def patch_merge(stored: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """Stored table (with ``_at_`` columns) patched with changes."""
    union = changes if stored is None else stored.unionByName(changes)
    return patch_reduce(union, key)


def stored_as_patch_base(df: DataFrame, key: str, oldest: Column) -> DataFrame:
    """A table without positions as the base of a patch merge.

    ``oldest`` is a position that sorts before every change (a struct of
    typed nulls).  Every stored field counts as present at that position, so
    a change replaces exactly the fields it carries.
    """
    cols = [F.col(key)]
    for f in df.columns:
        if f != key:
            cols += [F.col(f), oldest.alias(at(f))]
    return df.select(*cols)


def public_columns(df: DataFrame) -> DataFrame:
    """Drop the position columns kept for later merges."""
    return df.select(*_public(df))
