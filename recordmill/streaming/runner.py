"""Starting and bounding streaming queries.

Every query has a checkpoint, so a restart continues where the last
committed micro-batch ended.  ``available_now`` processes what is there and
stops (for scheduled and bounded runs); a processing-time trigger runs
micro-batches at a fixed interval until the caller stops it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordmill.sources.storage import file_system

AVAILABLE_NOW = "available_now"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
RENAMED_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_checkpoint(spark: SparkSession, checkpoint_dir: str) -> Iterator[None]:
    """Let streams that run meanwhile write a checkpoint on a local or mounted disk in less time.

    Spark's default starts processes for each file there.  Its other way needs
    a file system that renames at once, as a disk does; elsewhere, and where the
    session has a setting of its own, nothing changes.
    """
    fs, _ = file_system(spark, checkpoint_dir)
    if fs.getUri().getScheme() != "file" or spark.conf.get(CHECKPOINT_FILES, None):
        yield
        return
    spark.conf.set(CHECKPOINT_FILES, RENAMED_FILES)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES)


def with_trigger(writer: DataStreamWriter, trigger: str = AVAILABLE_NOW) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_batches(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: str = AVAILABLE_NOW,
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``fn(batch_df, batch_id)`` for every micro-batch of ``stream``.

    Streams turn adaptive execution off.  What ``fn`` runs are batch queries, so
    they get the caller's setting back and use few tasks for small batches.
    """
    adaptive = stream.sparkSession.conf.get("spark.sql.adaptive.enabled")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", adaptive)
        fn(batch, batch_id)

    writer = stream.writeStream.foreachBatch(write).outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def finish(query: StreamingQuery, trigger: str = AVAILABLE_NOW, timeout_s: float | None = None) -> None:
    """Wait until ``query`` has processed what is available, then leave it stopped.

    With ``timeout_s``, a query that takes longer is stopped and TimeoutError
    is raised; what it has committed stays, and a restart goes on from there.
    """
    if trigger != AVAILABLE_NOW:
        query.processAllAvailable()
        query.stop()
    elif timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream had not finished after {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def run_batches(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: str = AVAILABLE_NOW,
    output_mode: str = "update",
    timeout_s: float | None = None,
) -> None:
    """Start a micro-batch job and wait until it has processed what is available."""
    with quick_checkpoint(stream.sparkSession, checkpoint_dir):
        finish(start_batches(stream, fn, checkpoint_dir, trigger, output_mode), trigger, timeout_s)
