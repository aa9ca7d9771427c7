"""Table sinks on any Hadoop-compatible file system.

A job never overwrites the path it reads.  A keyed table is a base and the
changes of every micro-batch since, merged when the table is read, so a batch
writes what it changes and not the whole table.  Append-only tables get one
partition per micro-batch.  All of these are overwritten on retry, so a replay
adds nothing twice while real repeated messages are all kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.sources.storage import file_system

STRETCH_PREFIX = "since="
BASE, COUNTS = "base", "counts"
CHANGES_PREFIX = "changes="
BATCH_PREFIX = "batch_id="
VERSION_PREFIX = "version="


def _ids(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<prefix><number>`` in ``root``."""
    fs, jpath = file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()] if fs.exists(jpath) else []
    return sorted(int(name[len(prefix) :]) for name in names if name.startswith(prefix))


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been finished."""
    fs, jpath = file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(jpath)


def _committed_ids(spark: SparkSession, root: str, prefix: str) -> list[int]:
    return [i for i in _ids(spark, root, prefix) if _committed(spark, f"{root}/{prefix}{i}")]


class KeyedTable:
    """A table of one row per key, to which micro-batches apply changes.

    ``reduce`` turns rows, stored or new, into one row per key; it must give
    the same result however the rows are grouped.  Batches are kept in
    stretches of ``compact_every``.  Each stretch begins with a base, the merged
    table after all earlier batches, and a count of the rows of each of them.
    So a batch looks at its own stretch only, however old the stream is, and
    all stretches but the newest two may be removed by the owner of the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reduce: Callable[[DataFrame], DataFrame],
        compact_every: int = 50,
        rows: str = "count(*)",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reduce = reduce
        self.compact_every = compact_every
        self.rows = rows

    def _newest(self, before: float = float("inf")) -> tuple[str | None, list[int]]:
        """The last stretch that has changes, and begins ``before`` a batch, with the ids of its batches."""
        for first in sorted(_ids(self.spark, self.root, STRETCH_PREFIX), reverse=True):
            stretch = f"{self.root}/{STRETCH_PREFIX}{first}"
            if first < before and (ids := _committed_ids(self.spark, stretch, CHANGES_PREFIX)):
                return stretch, ids
        return None, []

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Store the changes of one micro-batch, one row per key."""
        first = batch_id - batch_id % self.compact_every
        stretch = f"{self.root}/{STRETCH_PREFIX}{first}"
        if first and not _committed(self.spark, f"{stretch}/{BASE}"):
            before, ids = self._newest(first)
            if before:
                self._counted(before, ids).coalesce(1).write.mode("overwrite").parquet(f"{stretch}/{COUNTS}")
                self._merged(before, ids).write.mode("overwrite").parquet(f"{stretch}/{BASE}")
        self.reduce(changes).write.mode("overwrite").parquet(f"{stretch}/{CHANGES_PREFIX}{batch_id}")

    def _parts(self, stretch: str, ids: list[int]) -> list[str]:
        base = [f"{stretch}/{BASE}"] if _committed(self.spark, f"{stretch}/{BASE}") else []
        return [*base, *(f"{stretch}/{CHANGES_PREFIX}{i}" for i in ids)]

    def _merged(self, stretch: str, ids: list[int]) -> DataFrame:
        parts = self._parts(stretch, ids)
        stored = self.spark.read.parquet(*parts)
        return stored if len(parts) == 1 else self.reduce(stored)

    def read(self) -> DataFrame | None:
        """The table after all batches, or None before the first."""
        stretch, ids = self._newest()
        return self._merged(stretch, ids) if stretch else None

    def before(self, batch_id: int, changed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame | None:
        """``columns`` of the rows with the keys of ``changed``, as they were before a batch, or None.

        Of the stored table only these columns are read, and only the rows
        that are asked for are shuffled.
        """
        stretch, ids = self._newest(batch_id)
        parts = self._parts(stretch, [i for i in ids if i < batch_id]) if stretch else []
        if not parts:
            return None
        stored, keys = self.spark.read.parquet(*parts).select(key, *columns), changed.select(key)
        return self.reduce(stored.join(keys, stored[key].eqNullSafe(keys[key]), "left_semi"))

    def _counted(self, stretch: str, ids: list[int]) -> DataFrame:
        changes = self.spark.read.option("basePath", stretch).parquet(*(f"{stretch}/{CHANGES_PREFIX}{i}" for i in ids))
        counts = changes.groupBy(F.col(CHANGES_PREFIX.rstrip("=")).cast("bigint").alias("batch_id")).agg(F.expr(self.rows).alias("rows"))
        batches = self.spark.createDataFrame([(i,) for i in ids], "batch_id bigint").join(counts, "batch_id", "left")
        batches = batches.select("batch_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
        earlier = f"{stretch}/{COUNTS}"
        return batches.union(self.spark.read.parquet(earlier)) if _committed(self.spark, f"{stretch}/{BASE}") else batches

    def batches(self) -> DataFrame:
        """(batch_id, rows) of all batches so far; a retried one counts once."""
        stretch, ids = self._newest()
        return self._counted(stretch, ids) if stretch else self.spark.createDataFrame([], "batch_id bigint, rows bigint")


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of an append-only table."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id}")


def read_appended(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All committed partitions of an append-only table, with ``batch_id``."""
    ids = _committed_ids(spark, root, BATCH_PREFIX)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no committed batches under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).parquet(*[f"{root.rstrip('/')}/{BATCH_PREFIX}{i}" for i in ids])


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_version(df: DataFrame, root: str, batch_id: int) -> str:
    """Write the whole of a snapshot table beside its earlier versions; readers switch to it once it is complete."""
    version = f"{root.rstrip('/')}/{VERSION_PREFIX}{batch_id}"
    df.write.mode("overwrite").parquet(version)
    return version


def read_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete version of a snapshot table, or an empty table if there is none yet."""
    for i in reversed(_ids(spark, root, VERSION_PREFIX)):
        if _committed(spark, f"{root}/{VERSION_PREFIX}{i}"):
            return spark.read.parquet(f"{root}/{VERSION_PREFIX}{i}")
    return spark.createDataFrame([], schema)
