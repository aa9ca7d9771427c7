"""The streaming pipelines.

Each takes the folders it reads and writes: a watched folder of CSV drops or
a topic (a Kafka topic, or offline a folder of Parquet files in topic
layout), the targets, and a checkpoint folder.  Every pipeline is a
Structured Streaming query with a checkpoint, so a restart continues after
the last committed micro-batch, and every target write is idempotent per
batch id.  ``trigger`` is ``available_now`` (process what is there, then
stop) or an interval such as ``"2 seconds"``.  Each returns what it wrote,
read back as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.functions.text import file_stem
from recordmill.operators import messages as msg
from recordmill.operators.cleaning import clean_for_publish, encode_json
from recordmill.plans.files import convert_workbooks
from recordmill.schema import RECORD_FIELDS, TOPIC_SCHEMA, record_schema
from recordmill.sinks.csv_export import folder_stem, set_export_times
from recordmill.sinks.tables import append_batch, overwrite_snapshot, read_appended, read_snapshot
from recordmill.sinks.topics import file_topic_writer, publish_kafka
from recordmill.sources.csv_files import (
    FIELD,
    POSITION,
    batch_csv_rows,
    list_csv_drops,
    quoted,
    relative_path,
    stream_csv_drops,
    stream_csv_files,
    typed_csv_rows,
)
from recordmill.sources.topics import EARLIEST, KAFKA_SCHEME, LATEST, topic_stream
from recordmill.sources.workbooks import list_workbooks
from recordmill.streaming import jobs
from recordmill.streaming.runner import AVAILABLE_NOW, finish, run_batches, with_trigger

COMPANY_TOPIC = "company_data_new"
RECORD_TOPIC = "lakh_data3"
DROP_COLUMNS = ("path", *RECORD_FIELDS)


def _drops(spark: SparkSession, drops_dir: str, max_files: int | None = 1) -> DataFrame:
    rows = stream_csv_drops(spark, drops_dir, max_files_per_trigger=max_files)
    return rows.withColumn("path", relative_path("path", drops_dir))


def _run_drops(
    spark: SparkSession,
    drops_dir: str,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    max_files: int | None = 1,
    in_order: bool = False,
) -> None:
    """Hand the rows of every micro-batch of drops, with its id, to ``fn``."""

    def write(files: DataFrame, batch_id: int) -> None:
        rows = batch_csv_rows(files, in_order=in_order)
        fn(rows.withColumn("path", relative_path("path", drops_dir)), batch_id)

    run_batches(stream_csv_files(spark, drops_dir, max_files), write, checkpoint, trigger)


def _drop_order():
    return F.struct("modificationTime", "path", POSITION)


# ------------------------------------------------------------- CSV drops


def csv_stream_scan(
    spark: SparkSession,
    drops_dir: str,
    out_dir: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving CSV drops into a Parquet table, each file once.

    The file sink commits through its own log, so together with the
    checkpoint a restart neither skips nor repeats a file.  Set
    ``max_files_per_trigger`` to bound the size of a micro-batch.
    """
    stream = _drops(spark, drops_dir, max_files=max_files_per_trigger).select(*DROP_COLUMNS)
    writer = stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    query = with_trigger(writer, trigger).start()
    finish(query, trigger)
    return spark.read.parquet(out_dir)


def file_rate_limit(spark: SparkSession, drops_dir: str, log_root: str, checkpoint: str) -> DataFrame:
    """One CSV file per micro-batch, oldest first: which file each batch took.

    The listing itself is streamed (not the parsed rows), so header-only
    files are counted too.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", "1")
        .load(drops_dir)
        .select(relative_path("path", drops_dir).alias("path"))
    )

    def log(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "path"), log_root, batch_id)

    run_batches(files, log, checkpoint)
    return read_appended(spark, log_root).select("batch_id", "path")


def load_snapshot(
    spark: SparkSession, drops_dir: str, target: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> DataFrame:
    """Stream the drops one file per batch; each batch overwrites the snapshot.

    The final snapshot holds the data rows of the newest file (none for a
    header-only file).
    """
    _run_drops(spark, drops_dir, jobs.snapshot_writer(target, DROP_COLUMNS), checkpoint, trigger)
    return read_snapshot(spark, target, record_schema(("path",)))


def convert_and_load(spark: SparkSession, workbooks_dir: str, work_dir: str) -> DataFrame:
    """Convert a folder of workbooks to CSV and stream these, one per batch, into a snapshot table.

    The CSVs load in the order of their newest workbooks, so the snapshot
    ends with the records of the last stem.  ``work_dir`` receives the
    exports, the list of rejected entries, the snapshot and the checkpoint.
    """
    files = list_workbooks(spark, workbooks_dir)
    convert_workbooks(files, work_dir)
    rejected = spark.read.parquet(f"{work_dir}/rejected").select("path")
    stems = files.select("path", "modificationTime").join(rejected, "path", "left_anti").groupBy(file_stem("path").alias("stem"))
    newest = stems.agg(F.unix_millis(F.max("modificationTime")).alias("ms")).orderBy("ms", "stem").collect()
    set_export_times(spark, f"{work_dir}/csv", newest, RECORD_FIELDS)
    rows = load_snapshot(spark, f"{work_dir}/csv", f"{work_dir}/snapshot", f"{work_dir}/checkpoint")
    folder = F.regexp_extract("path", "^stem=([^/]*)/", 1)
    stem = folder_stem(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))))
    return rows.select(stem.alias("stem"), *RECORD_FIELDS)


def load_all_columns(spark: SparkSession, drops_dir: str, target: str) -> DataFrame:
    """Load all CSV drops, whatever their columns, into one table and return it.

    The table has the file's ``path`` and a column for each name in any header
    (after ``FIELD``), typed by the values of all files.  Names are compared
    exactly, so the table belongs to a session of its own that tells ``Id``
    from ``ID``.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    rows = typed_csv_rows(list_csv_drops(exact, drops_dir))
    overwrite_snapshot(rows.withColumn("path", relative_path("path", drops_dir)), target)
    return exact.read.parquet(target)


def columns_by_type(table: DataFrame) -> DataFrame:
    """A table of ``load_all_columns`` as path and the maps integers, doubles and texts, by column name."""

    def values(kind: str) -> Column:
        entries = [x for c, t in table.dtypes if t == kind and c != "path" for x in (F.lit(c.removeprefix(FIELD)), quoted(c))]
        return (F.create_map(*entries) if entries else F.create_map()).cast(f"map<string,{kind}>")

    return table.select("path", values("bigint").alias("integers"), values("double").alias("doubles"), values("string").alias("texts"))


def external_upsert(
    spark: SparkSession, drops_dir: str, upsert_many: Callable[[list[Row]], None], checkpoint: str, trigger: str = AVAILABLE_NOW
) -> None:
    """Stream the drops one file per batch and hand each company's last row of a file to ``upsert_many``.

    The rows have the file's ``path`` and the record fields; see
    ``external_upsert_writer`` for how the function is called.
    """
    writer = jobs.external_upsert_writer(upsert_many, _drop_order, DROP_COLUMNS)
    _run_drops(spark, drops_dir, writer, checkpoint, trigger)


def external_patch(
    spark: SparkSession,
    topic_dir: str,
    patch_many: Callable[[list[Row]], None],
    quarantine_root: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    max_per_trigger: int | None = None,
) -> None:
    """Stream the company topic from the start and hand what each batch sets in each company to ``patch_many``.

    See ``external_patch_writer`` for how the function is called; rejected
    messages go to the quarantine table with their reason.
    """
    stream = topic_stream(spark, topic_dir, COMPANY_TOPIC, EARLIEST, checkpoint, max_per_trigger)
    run_batches(stream, jobs.external_patch_writer(patch_many, quarantine_root), checkpoint, trigger)


def load_incremental(
    spark: SparkSession,
    drops_dir: str,
    table_root: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the drops one file per batch and replace-upsert them by Company_ID text.

    Rows apply in arrival order (file time, path, position in file).
    """
    _run_drops(spark, drops_dir, jobs.replace_upsert_writer(table_root, _drop_order), checkpoint, trigger)
    latest = jobs.replaced_table(spark, table_root).read()
    if latest is None:
        return spark.createDataFrame([], ", ".join(f"{f} string" for f in RECORD_FIELDS))
    return latest.select(*RECORD_FIELDS)


def rows_written(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows upserted per micro-batch into a replaced table, with the running total.

    Counted from the stored changes, so a retried batch counts once.  The
    total is a window over one row per batch.
    """
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return jobs.replaced_table(spark, table_root).batches().withColumn("total", F.sum("rows").over(running))


def cleaned_messages(stream: DataFrame) -> DataFrame:
    """CSV rows cleaned for publishing and encoded as JSON ``value`` strings."""
    cleaned = clean_for_publish(stream.select(*RECORD_FIELDS))
    return encode_json(cleaned, [*RECORD_FIELDS, "Country", "City"])


def clean_and_publish(
    spark: SparkSession,
    drops_dir: str,
    topic_dir: str,
    checkpoint: str,
    trigger: str = "2 seconds",
    topic: str = COMPANY_TOPIC,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Stream the drops, clean each row and publish it as a JSON message without a key.

    A batch takes one file, or as many as ``max_files_per_trigger`` allows
    (None: all that are there).  In a topic folder, messages stand in the order
    of their rows.  Returns the published bodies as text (read back from a
    topic folder; a Kafka topic is not read back).
    """
    if topic_dir.startswith(KAFKA_SCHEME):
        values = cleaned_messages(_drops(spark, drops_dir, max_files_per_trigger))
        writer = publish_kafka(values, topic_dir[len(KAFKA_SCHEME) :], topic, checkpoint).outputMode("update")
        finish(with_trigger(writer, trigger).start(), trigger)
        return values.sparkSession.createDataFrame([], "value string")
    publish = file_topic_writer(topic_dir, topic)
    _run_drops(
        spark, drops_dir, lambda rows, batch_id: publish(cleaned_messages(rows), batch_id), checkpoint, trigger, max_files_per_trigger, in_order=True
    )
    return read_topic_values(spark, topic_dir)


def drops_to_company_table(spark: SparkSession, drops_dir: str, work_dir: str, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Clean and publish the drops, then load the topic into the typed company table and the history index.

    Messages stand in the topic in the order of their rows, however many files
    a batch takes.  Both halves keep their checkpoint in ``work_dir``.
    """
    topic = f"{work_dir}/topic"
    clean_and_publish(spark, drops_dir, topic, f"{work_dir}/publish-checkpoint", trigger, max_files_per_trigger=None)
    targets = (f"{work_dir}/{name}" for name in ("table", "index", "quarantine", "load-checkpoint"))
    return topic_to_table_and_index(spark, topic, *targets, trigger)


def read_topic_values(spark: SparkSession, topic_dir: str) -> DataFrame:
    return read_appended(spark, topic_dir, TOPIC_SCHEMA).select(F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- topics


def topic_scan(
    spark: SparkSession,
    topic_dir: str,
    topic: str,
    out_dir: str,
    checkpoint: str,
    starting: str = EARLIEST,
    trigger: str = AVAILABLE_NOW,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Copy one topic's messages, undecoded, into a Parquet table."""
    stream = topic_stream(spark, topic_dir, topic, starting, checkpoint, max_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    finish(with_trigger(writer, trigger).start(), trigger)
    return spark.read.parquet(out_dir)


def start_topic_scan(spark: SparkSession, topic_dir: str, topic: str, out_dir: str, checkpoint: str, starting: str):
    """Start a topic copy with a timed trigger and return the running query."""
    stream = topic_stream(spark, topic_dir, topic, starting, checkpoint)
    writer = stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime="1 second").start()


def topic_to_table(
    spark: SparkSession,
    topic_dir: str,
    table_root: str,
    checkpoint: str,
    starting: str = LATEST,
    trigger: str = AVAILABLE_NOW,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the record topic, decode the sixteen fields, cast keys leniently
    and replace-upsert by the INT Company_ID."""
    stream = topic_stream(spark, topic_dir, RECORD_TOPIC, starting, checkpoint, max_per_trigger)
    writer = jobs.replace_upsert_writer(table_root, msg.position, prepare=msg.fixed_load_rows)
    run_batches(stream, writer, checkpoint, trigger)
    latest = jobs.replaced_table(spark, table_root).read()
    if latest is None:  # no message yet
        latest = msg.fixed_load_rows(spark.createDataFrame([], TOPIC_SCHEMA))
    columns = ("Id", "Company_ID") + tuple(f for f in RECORD_FIELDS if f not in ("Id", "Company_ID"))
    return latest.select(*columns)


def topic_to_table_and_index(
    spark: SparkSession,
    topic_dir: str,
    table_root: str,
    index_root: str,
    quarantine_root: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    summary: tuple[str, str] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the company topic from the start: quarantine rejected messages,
    patch-upsert accepted ones by Company_ID and index every accepted message."""
    stream = topic_stream(spark, topic_dir, COMPANY_TOPIC, EARLIEST, checkpoint, max_per_trigger)
    writer = jobs.typed_patch_writer(table_root, index_root, quarantine_root, summary)
    run_batches(stream, writer, checkpoint, trigger)
    return jobs.typed_table(table_root, spark)


def country_summary_stream(
    spark: SparkSession,
    topic_dir: str,
    table_root: str,
    summary_path: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    group: str = "Country",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a per-country summary of the patched company table up to date
    after every micro-batch of the company topic, by the differences it makes."""
    stream = topic_stream(spark, topic_dir, COMPANY_TOPIC, EARLIEST, checkpoint, max_per_trigger)
    run_batches(stream, jobs.typed_patch_writer(table_root, summary=(group, summary_path)), checkpoint, trigger)
    return jobs.read_summary(spark, summary_path, group)


def index_append(spark: SparkSession, topic_dir: str, index_root: str, checkpoint: str) -> DataFrame:
    """Append every decodable company message to the history index."""
    stream = topic_stream(spark, topic_dir, COMPANY_TOPIC, EARLIEST, checkpoint)
    run_batches(stream, jobs.index_writer(index_root), checkpoint)
    return read_appended(spark, index_root).select("topic", "partition", "offset", "doc")


def batch_sink(
    spark: SparkSession, drops_dir: str, fn: Callable[[DataFrame, int], None], checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> None:
    """Hand every micro-batch of the CSV drop stream, with its id, to ``fn``."""
    _run_drops(spark, drops_dir, fn, checkpoint, trigger)


__all__ = [
    "batch_sink",
    "clean_and_publish",
    "convert_and_load",
    "country_summary_stream",
    "csv_stream_scan",
    "drops_to_company_table",
    "external_patch",
    "external_upsert",
    "file_rate_limit",
    "index_append",
    "load_all_columns",
    "load_incremental",
    "load_snapshot",
    "rows_written",
    "topic_scan",
    "topic_to_table",
    "topic_to_table_and_index",
]
