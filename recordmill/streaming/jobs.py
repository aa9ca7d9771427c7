"""Micro-batch writers used with ``foreachBatch``.

Each is a factory returning ``fn(batch_df, batch_id)``.  They are safe to
retry: everything a batch writes is keyed by its batch id, be it changes of a
keyed table or rows of an append-only one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recordmill.operators import messages as msg
from recordmill.operators import upsert
from recordmill.sinks.tables import KeyedTable, append_batch, write_version
from recordmill.schema import KEY, RECORD_FIELDS, typed_schema
from recordmill.sources.storage import file_system
from recordmill.streaming.runner import finish

BatchFn = Callable[[DataFrame, int], None]


def replaced_table(spark: SparkSession, root: str, key: str = KEY) -> KeyedTable:
    """A keyed table whose changes set every field."""
    return KeyedTable(spark, root, partial(upsert.replace_reduce, key=key), rows=f"sum({upsert.ROWS})")


def patched_table(spark: SparkSession, root: str, key: str = KEY) -> KeyedTable:
    """A keyed table whose changes set only the fields they carry."""
    return KeyedTable(spark, root, partial(upsert.patch_reduce, key=key))


def snapshot_writer(target: str, columns: Sequence[str]) -> BatchFn:
    """Each micro-batch replaces the whole target table with its rows.

    Until a batch is written, readers get the table before it.  Of the
    versions that this writer has made, it keeps the last two.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        version = write_version(batch.select(*columns), target, batch_id)
        if version not in made:
            made.append(version)
        if len(made) > 2:
            fs, old = file_system(batch.sparkSession, made.pop(0))
            fs.delete(old, True)

    return write


def replace_upsert_writer(
    table_root: str,
    order: Callable[[], Column],
    fields: Sequence[str] = RECORD_FIELDS,
    key: str = KEY,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchFn:
    """Replace-upsert each micro-batch into a keyed table.

    ``order`` gives the arrival position of a row within the stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        replaced_table(batch.sparkSession, table_root, key).apply(upsert.replace_changes(rows, key, fields, order()), batch_id)

    return write


def external_upsert_writer(
    upsert_many: Callable[[list[Row]], None],
    order: Callable[[], Column],
    fields: Sequence[str] = RECORD_FIELDS,
    key: str = KEY,
    at_once: int = 1000,
) -> BatchFn:
    """Hand the changes of each micro-batch, one row per key, to a writer for an external store.

    ``upsert_many`` runs on the executors and gets up to ``at_once`` rows a
    call; each replaces all ``fields`` of its key.  A batch is finished before
    the next one starts.  After a failure it may be handed over again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = upsert.replace_reduce(upsert.replace_changes(batch, key, fields, order()), key)
        changes.select(*fields).foreachPartition(_in_bulk(upsert_many, at_once))

    return write


def _in_bulk(fn: Callable[[list[Row]], None], at_once: int) -> Callable[[Iterator[Row]], None]:
    def send(rows: Iterator[Row]) -> None:
        while some := list(islice(rows, at_once)):
            fn(some)

    return send


def external_patch_writer(patch_many: Callable[[list[Row]], None], quarantine_root: str | None = None, at_once: int = 1000) -> BatchFn:
    """Hand what the messages of each micro-batch set, one row per company, to a writer for an external store.

    ``patch_many`` runs on the executors and gets up to ``at_once`` rows of
    Company_ID and ``fields``, a dict from each name to its value and the
    position of the message with it.  Fields that no message carries are not in
    it.  A store that keeps a field's newest position ends up the same however
    messages are cut into batches, and when a batch is handed over again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = msg.check_messages(batch).persist()
        try:
            if quarantine_root:
                append_batch(msg.quarantined(checked), quarantine_root, batch_id)
            msg.document_patches(checked).foreachPartition(_in_bulk(patch_many, at_once))
        finally:
            checked.unpersist()

    return write


def typed_patch_writer(
    table_root: str,
    index_root: str | None = None,
    quarantine_root: str | None = None,
    summary: tuple[str, str] | None = None,
) -> BatchFn:
    """Patch-upsert accepted messages into a typed keyed table.

    Rejected messages go to the quarantine table with their reason; accepted
    ones are appended to the history index.  The writes are not one
    transaction: each is idempotent per batch id, so a retried batch
    converges to the same state.  With ``summary = (group, path)`` the
    differences that a batch makes go to the per-group summary in ``path``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = msg.check_messages(batch).persist()
        try:
            if quarantine_root:
                append_batch(msg.quarantined(checked), quarantine_root, batch_id)
            table, changes = patched_table(spark, table_root), msg.typed_changes(checked)
            table.apply(changes, batch_id)
            if summary:
                group, path = summary
                summary_table(spark, path, group).apply(summary_changes(table, changes, batch_id, group), batch_id)
            if index_root:
                append_batch(msg.history_documents(checked), index_root, batch_id)
        finally:
            checked.unpersist()

    return write


# What a summary adds up: companies, and the figures of those that have any.
SUMMED = ("companies", "employees", "with_employees", "revenue", "with_revenue")


def summary_table(spark: SparkSession, root: str, group: str) -> KeyedTable:
    """A keyed table of differences per ``group``, which add up to the summary."""
    return KeyedTable(spark, root, lambda rows: rows.groupBy(group).agg(*(F.sum(c).alias(c) for c in SUMMED)))


def summary_changes(table: KeyedTable, changes: DataFrame, batch_id: int, group: str, key: str = KEY) -> DataFrame:
    """What a batch of changes to a patched table adds to each group: the new figures of
    the companies that it touches, less their old ones."""
    columns = [c for f in (group, "Employees", "Revenue") for c in (f, upsert.at(f))]
    new = table.reduce(changes.select(key, *columns))
    old = table.before(batch_id, new, key, columns)

    def figures(rows: DataFrame, sign: int) -> DataFrame:
        amounts = [x for c in ("Employees", "Revenue") for x in (F.coalesce(F.col(c), F.lit(0)) * sign, F.col(c).isNotNull().cast("bigint") * sign)]
        return rows.select(group, F.lit(sign).cast("bigint"), *amounts).toDF(group, *SUMMED)

    if old is None:
        return figures(new, 1)
    return figures(table.reduce(old.unionByName(new)), 1).union(figures(old, -1))


def read_summary(spark: SparkSession, root: str, group: str) -> DataFrame:
    """Companies, employees and revenue per ``group`` after all batches; a sum without any figure is null."""
    total = summary_table(spark, root, group).read()
    if total is None:
        return spark.createDataFrame([], f"{group} string, companies bigint, employees bigint, revenue bigint")
    sums = [F.when(F.col(f"with_{c}") > 0, F.col(c)).alias(c) for c in ("employees", "revenue")]
    return total.where("companies > 0").select(group, "companies", *sums)


def typed_table(table_root: str, spark: SparkSession) -> DataFrame:
    """The typed keyed table as it is now, without position columns."""
    table = patched_table(spark, table_root).read()
    return spark.createDataFrame([], typed_schema()) if table is None else table.select(*typed_schema().names)


def index_writer(index_root: str) -> BatchFn:
    """Append every message whose body is one JSON object to the history index."""

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = msg.history_documents(msg.check_messages(batch), accepted_only=False)
        append_batch(docs, index_root, batch_id)

    return write


def run_rows(stream: DataFrame, writer, checkpoint_dir: str, timeout_s: float | None = None) -> None:
    """Hand every row of ``stream`` to ``writer`` on the executors and wait.

    ``writer`` is a function of one Row, or an object with ``open(partition_id,
    epoch_id)``, ``process(row)`` and ``close(error)`` (one instance per
    partition and epoch), as ``DataStreamWriter.foreach`` takes.  The stream
    is processed as far as it is available now.
    """
    query = (
        stream.writeStream.foreach(writer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s=timeout_s)
