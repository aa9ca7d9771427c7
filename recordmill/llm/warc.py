"""Write web pages to WARC archives and read such archives in parallel.

Archives hold one gzip member a record, so a reader may start anywhere: each
task takes a byte range, looks for the start of a gzip member, checks that it
opens with a WARC header, and then reads the records that start in its range,
the last one past its end.  Payloads that occur again are written once; later
pages refer to the first.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordmill.tables import fresh_dir

MEMBER = b"\x1f\x8b\x08"
PIECE = 1 << 16
# The type of a row that stands for an unreadable record.
DAMAGED = "-damaged-"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = """record_id string, record_type string, target_uri string, refers_to string,
            payload_digest string, payload_length long, payload binary"""


def _record(row_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record; a revisit has the response's HTTP header without its payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    kind = [("WARC-Type", "response")]
    if refers_to is None:
        block += payload
    else:
        kind = [("WARC-Type", "revisit"), ("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields = [
        *kind,
        ("WARC-Record-ID", f"<urn:page:{'' if row_id is None else row_id}>"),
        ("WARC-Target-URI", "".join((url or "").split())),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_warc(pages: DataFrame, path: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 100) -> DataFrame:
    """Archive ``pages`` under ``path`` and return the files, as (file, bytes).

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    smallest id is a response and the others are revisits that refer to it.
    Null html is an empty payload.  Rows that repeat an id and its payload are
    responses each; rows with a null id are revisits if any other page has
    their payload.  Other columns are ignored.  Without ``path``, a new folder
    under ``spark.checkpoint.dir`` is used; any file system that Arrow opens
    will do.  Files of failed tasks may be left there but are not returned.
    """
    spark = pages.sparkSession
    state = fresh_dir(spark, "warc")
    path = path or f"{state}/archives"
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    same = rows.where(F.length("payload") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    same.where("n > 1").select("digest", "first").write.parquet(f"{state}/repeated")
    refers = F.when(F.col("id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = rows.join(spark.read.parquet(f"{state}/repeated"), "digest", "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, folder = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        system.create_dir(folder, recursive=True)
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for values in zip(*batch.columns):
                    out.write(_record(*(v.as_py() for v in values), date))
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"file": [f"{path}/{name}"], "bytes": [size]})

    files = rows.select("id", "url", "payload", "digest", refers.alias("refers_to")).mapInArrow(archive, "file string, bytes long")
    files.write.parquet(f"{state}/files")
    return spark.read.parquet(f"{state}/files")


def members(source, start: int, end: int) -> Iterator[bytes | None]:
    """The WARC records whose gzip members start in the bytes start..end of an open file, None for a damaged one."""
    data = bytearray(source.read_at(end - start + PIECE, start))
    at = 0
    while 0 <= (at := data.find(MEMBER, at)) < end - start:
        unzip, parts, taken = zlib.decompressobj(31), [], at
        try:
            while not unzip.eof:
                if taken >= len(data):
                    more = source.read_at(16 * PIECE, start + len(data))
                    if not more:
                        raise zlib.error("cut off")
                    data += more
                piece = bytes(data[taken : taken + PIECE])
                parts.append(unzip.decompress(piece))
                taken += len(piece)
                if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                    raise zlib.error("another kind of member")
        except zlib.error:
            if parts and parts[0].startswith(b"WARC/"):
                yield None
            at += 1
            continue
        at = taken - len(unzip.unused_data)
        yield b"".join(parts)


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(fields.get("content-length", len(rest)))]
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_length": sizes[0] if revisit and sizes else len(payload),
        "payload": None if revisit else payload,
    }


def read_warc(files: DataFrame, split_bytes: int = 32 << 20, checks: Observation | None = None) -> DataFrame:
    """The records of gzipped WARC ``files`` (file, bytes), read in ranges of ``split_bytes``.

    A revisit has a null payload, and the length that its HTTP header states.
    Records that are damaged or cut off are left out; once the result has been
    computed, ``checks`` tells how many, as ``damaged``.  No files give no rows.
    """
    starts = F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))
    splits = files.where("bytes > 0").select("file", "bytes", F.explode(starts).alias("start"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                name = split["file"]
                system, place = fs.FileSystem.from_uri(name) if "://" in name else (fs.LocalFileSystem(), name)
                with system.open_input_file(place) as source:
                    held, size = [], 0
                    for record in members(source, split["start"], min(split["start"] + split_bytes, split["bytes"])):
                        held.append({"record_type": DAMAGED} if record is None else _parsed(record))
                        size += len(record or b"")
                        if size > 64 * PIECE:
                            yield pa.RecordBatch.from_pylist(held, schema=ARROW)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=ARROW)

    records = splits.repartition(tasks).mapInArrow(scan, RECORD)
    damaged = F.coalesce(F.col("record_type") == DAMAGED, F.lit(False))
    if checks:
        records = records.observe(checks, F.count_if(damaged).alias("damaged"))
    return records.where(~damaged)


_TEXTS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
ARROW = pa.schema([*((c, pa.string()) for c in _TEXTS), ("payload_length", pa.int64()), ("payload", pa.binary())])
