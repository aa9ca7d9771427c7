"""Find and remove long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``min_length`` bytes that also starts
anywhere else.  To find these strings, suffixes of the corpus are compared by
their first ``min_length`` bytes, in two steps that keep memory bounded:

1.  A difference cover picks a few positions out of each period such that any
    two equal strings have a picked position at the same place.  Only the
    windows at these positions are compared over the whole corpus.  A suffix
    can repeat only if the next window that it shares does.
2.  The suffixes that are left are dealt into buckets and each bucket is
    sorted by itself.  Suffixes are ordered by a 64-bit fingerprint of their
    first bytes instead of the bytes, since only equality matters here.

Passages can be counted in words instead.  Then the strings of that many words
are compared, one from each word on, first by short fingerprints and those that
seem to repeat by whole ones.

Texts stay in stored blocks.  What travels are sorted fingerprints, each once
per block however often it occurs there, and back comes one bit for each, so a
passage found in a third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordmill.tables import fresh_dir

# Fingerprints that one task sorts at a time.
BUCKET_KEYS = 1 << 20
CHUNK = 1 << 17
BASE = 0x9E3779B97F4A7C15
QUESTION = "bucket int, block long, keys binary"
ANSWER = "block long, bucket int, flags binary"
# Bytes of letters, digits and non-ASCII characters; those that begin another word: white space and the first of an ideograph or kana.
_LETTER, _BREAK = np.zeros((2, 256), bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BREAK[[9, 10, 11, 12, 13, 32, *range(0xE3, 0xEA)]] = True
ADDED = ("kept", "n_bytes", "n_removed", "spans")


@cache
def difference_cover(min_length: int) -> tuple[int, np.ndarray]:
    """(period, offsets): any distance modulo the period is a difference of two offsets.

    The steps between offsets follow the construction of Colbourn and Ling,
    with the largest period that leaves windows of over half ``min_length``.
    """
    r = -1
    while 24 * (r + 1) ** 2 + 36 * (r + 1) + 13 <= min_length // 2:
        r += 1
    if r < 0:
        return 1, np.zeros(1, np.int64)
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *steps])


@cache
def _factors(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, the powers of BASE, and those of its inverse."""

    def powers(base: int) -> np.ndarray:
        x = np.full(n, base, np.uint64)
        x[0] = 1
        return np.cumprod(x)

    return np.random.default_rng(7).integers(0, 2**64, 256, np.uint64), powers(BASE), powers(pow(BASE, -1, 2**64))


def fingerprints(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes from each of the sorted ``starts``."""
    values, up, down = _factors(CHUNK + length)
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + CHUNK, CHUNK))
    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if i < j:
            part = data[k * CHUNK : (k + 1) * CHUNK + length]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * up[: len(part)], out=sums[1:])
            at = starts[i:j] - k * CHUNK
            out[i:j] = (sums[at + length] - sums[at]) * down[at]
    return _mixed(out)


def run_fingerprints(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the bytes first..last (end not included) of each run; both are sorted."""
    values, up, down = _factors(CHUNK + 1)
    out, shift = np.zeros(len(first), np.uint64), np.empty(len(first), np.uint64)
    total, power, inverse = np.zeros(1, np.uint64), up[:1], down[:1]
    for start in range(0, len(data), CHUNK):
        part = data[start : start + CHUNK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        sums = sums * power + total
        i, j = np.searchsorted(first, [start, start + CHUNK])
        out[i:j] -= sums[first[i:j] - start]
        shift[i:j] = down[first[i:j] - start] * inverse
        i, j = np.searchsorted(last, [start, start + CHUNK], "right")
        out[i:j] += sums[last[i:j] - start]
        total, power, inverse = sums[-1:], power * up[CHUNK], inverse * down[CHUNK]
    return _mixed(out * shift)


def _mixed(out: np.ndarray) -> np.ndarray:
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def merged(first: np.ndarray, last: np.ndarray, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unions of the sorted ranges first..last (end not included) that touch, unless ``apart`` says otherwise."""
    if not len(first):
        return first, last
    new = first[1:] > last[:-1]
    if apart is not None:
        new |= apart
    return first[np.append(True, new)], last[np.append(new, True)]


class Block:
    """The texts of one stored block as one run of bytes."""

    def __init__(self, payload: bytes, text_col: str, min_length: int, min_words: int | None = None):
        self.table = pa.ipc.open_stream(payload).read_all().combine_chunks()
        column = self.table.column(text_col)
        text = pa.concat_arrays(column.chunks or [pa.array([], column.type)]).cast(pa.large_binary())
        _, offsets, data = text.buffers()
        edges = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1] if offsets else np.zeros(1, np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
        self.edges = edges - edges[0]
        self.valid = np.asarray(text.is_valid())
        self.min_length = min_length
        self.runs = self._word_runs(min_words) if min_words else None

    def _word_runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``n`` words of a document starts and ends, without the marks around it."""
        new = _BREAK[self.data]
        new[self.edges[self.edges < len(self.data)]] = True
        starts, ends = [], []
        begun, word, letter = 0, -1, -1  # words begun so far, the last one with a letter, and its last letter
        for start in range(0, len(new), CHUNK):
            at = np.flatnonzero(_LETTER[self.data[start : start + CHUNK]])
            words = begun + np.cumsum(new[start : start + CHUNK])
            begun = words[-1]
            if len(at):
                words, at = words[at], at + start
                other = np.diff(words, prepend=word) != 0
                starts.append(at[other])
                ends.append(np.append(letter, at[:-1])[other] + 1)
                word, letter = words[-1], at[-1]
        first = np.concatenate([*starts, np.zeros(0, np.int64)])
        last = np.append(np.concatenate([*ends, np.zeros(0, np.int64)]), letter + 1)[1:]
        first, last = first[: max(0, len(first) - n + 1)], last[n - 1 :]
        inside = last <= self.edges[self.document(first) + 1]
        return first[inside], last[inside]

    def ends(self, at: np.ndarray) -> np.ndarray:
        """The ends of the compared strings that start ``at``."""
        return self.runs[1][np.searchsorted(self.runs[0], at)] if self.runs else at + self.min_length

    def document(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, at, "right") - 1

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """The cover's positions, or those of all runs of words, and the fingerprints of their windows."""
        if self.runs:
            return self.runs[0], run_fingerprints(self.data, *self.runs)
        period, offsets = difference_cover(self.min_length)
        at = (np.arange(0, len(self.data), period)[:, None] + offsets).ravel()
        at = at[at < len(self.data)]
        window = self.min_length - period + 1
        at = at[at + window <= self.edges[self.document(at) + 1]]
        return at, fingerprints(self.data, at, window)

    def suffixes(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the suffixes that share a window at the ``repeated`` positions, and their fingerprints."""
        period, _ = difference_cover(self.min_length)
        doc = self.document(repeated)
        first = np.maximum(repeated - period + 1, self.edges[doc])
        last = np.minimum(repeated + 1, self.edges[doc + 1] - self.min_length + 1)
        first, last = merged(first[first < last], last[first < last])
        n = last - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return at, fingerprints(self.data, at, self.min_length)


def _unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and whether each occurs more than once."""
    keys = np.sort(keys)
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return keys[new], np.append(~new[1:], False)[: len(keys)][new]


def _questions(block: int, keys: np.ndarray, bits: int, narrow: bool) -> pa.RecordBatch:
    """A row for each bucket, the leading ``bits`` of the keys; narrow keys keep only the 32 bits after these."""
    keys, _ = _unique(_short(keys, bits) if narrow else keys)
    low = 32 if narrow else 64 - bits
    cuts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(low))
    ends = np.append(cuts[1:], len(keys))
    used = np.flatnonzero(cuts < ends)
    packed = keys.astype("<u4" if narrow else "<u8")
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used.astype(np.int32)),
            pa.array(np.full(len(used), block, np.int64)),
            pa.array([packed[cuts[b] : ends[b]].tobytes() for b in used], pa.binary()),
        ],
        names=["bucket", "block", "keys"],
    )


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys >> np.uint64(32 - bits)


def _repeated(keys: np.ndarray, answers: list[dict] | None) -> np.ndarray:
    """Which ``keys`` of a block occur twice in it or, by the answers of all buckets, elsewhere."""
    known, twice = _unique(keys)
    parts = [np.frombuffer(a["flags"], np.uint8) for a in sorted(answers or [], key=lambda a: a["bucket"])]
    if parts:
        twice = twice | np.concatenate(parts).astype(bool)
    known = known[twice]
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _answers(questions: DataFrame, narrow: bool) -> DataFrame:
    """For each block and bucket, one byte a key: 1 if another block has the key too."""

    def sort_bucket(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_buffer(), "<u4" if narrow else "<u8") for k in table.column("keys")]
        known, twice = _unique(np.concatenate(parts))
        known = known[twice]
        found = [np.zeros(len(p), np.uint8) for p in parts]
        if len(known):
            found = [(known[np.minimum(np.searchsorted(known, p), len(known) - 1)] == p).astype(np.uint8) for p in parts]
        return pa.table(
            {"block": table.column("block"), "bucket": table.column("bucket"), "flags": pa.array([f.tobytes() for f in found], pa.binary())}
        )

    return questions.groupBy("bucket").applyInArrow(sort_bucket, ANSWER)


def _without(block: Block, at: np.ndarray, whole_characters: bool) -> pa.Table:
    """The block's rows with what is left when the strings that start ``at`` are out."""
    data, edges = block.data, block.edges
    doc = block.document(at)
    first, last = merged(at, block.ends(at), doc[1:] != doc[:-1])
    if whole_characters:
        inside = np.append((data & 0xC0) == 0x80, False)
        for _ in range(3):
            first = first - inside[first]
            last = last + inside[last]
        first[1:] = np.maximum(first[1:], last[:-1])
    doc = block.document(first)
    n = len(edges) - 1
    gaps = np.diff(np.append(np.column_stack([first, last]).ravel(), len(data)), prepend=0)
    kept = data[np.repeat(np.arange(len(gaps)) % 2 == 0, gaps)]
    removed = np.bincount(doc, last - first, n).astype(np.int64)
    ends = np.cumsum(np.append(0, np.diff(edges) - removed))
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    spans = pa.StructArray.from_arrays([pa.array(first - edges[doc]), pa.array(last - first)], ["start", "length"])
    columns = (
        pc.if_else(pa.array(block.valid, pa.bool_()), texts, None).cast(pa.binary()),
        pa.array(np.diff(edges)),
        pa.array(removed),
        pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32), spans),
    )
    table = block.table
    for name, column in zip(ADDED, columns):
        table = table.append_column(name, column)
    return table


def _store_blocks(docs: DataFrame, text_col: str, block_bytes: int, path: str, name: str) -> DataFrame:
    """Rows in their stored form: about ``block_bytes`` of text in each block, all columns kept.

    The table is bucketed by block, so that joining answers to it moves no text.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def stored() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for h in held:
                    out.write_batch(h)
            return pa.RecordBatch.from_pydict({"block": [block], "n_bytes": [size], "payload": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(), dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                end = min(batch.num_rows, int(np.searchsorted(sizes, before + block_bytes - size)) + 1)
                held.append(batch.slice(start, end - start))
                size += int(sizes[end - 1] - before)
                start = end
                if size >= block_bytes:
                    yield stored()
                    block, held, size = block + 1, [], 0
        if held:
            yield stored()

    spark = docs.sparkSession
    blocks = docs.mapInArrow(store, "block long, n_bytes long, payload binary")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.sparkSession.sparkContext.defaultParallelism)
    writer = blocks.write.bucketBy(n, "block").option("path", path).option("compression", "uncompressed")
    writer.format("parquet").saveAsTable(name)
    return spark.table(name)


def remove_repeats(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = 400,
    whole_characters: bool = False,
    block_bytes: int = 8 << 20,
    min_words: int | None = None,
) -> DataFrame:
    """``docs`` with what is left of each text once all repeated passages are out.

    Adds kept (the remaining bytes), n_bytes, n_removed and spans (start and
    length in bytes of each removed run); columns of the same names are
    replaced.  Every copy of a passage goes, the first too, and passages that
    overlap count as well.  All is judged on the texts as given.  With
    ``whole_characters``, characters that would be cut go whole, so that kept
    is valid UTF-8.

    With ``min_words``, a passage is that many words or more, of any length in
    bytes, and ``min_length`` has no effect.  Words stand between white space
    and have a letter or digit; each ideograph or kana is one.  Marks before the
    first letter of a passage and after its last one are not compared and stay.

    A null text has kept null and no bytes.  Repeated rows are documents of
    their own.  Texts shorter than ``min_length`` stay as they are.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.drop(*(c for c in ADDED if c != text_col))
    path = fresh_dir(spark, "repeats")
    name = "repeats_" + path.rstrip("/").rpartition("-")[2]
    blocks = _store_blocks(docs, text_col, block_bytes, path, name)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    period, offsets = difference_cover(min_length)
    compared = total // 5 if min_words else total * len(offsets) // period
    bits = min(24, max(6, (compared // BUCKET_KEYS).bit_length()))

    def ask_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                _, keys = Block(payload.as_buffer(), text_col, min_length, min_words).sample()
                yield _questions(number, keys, bits, narrow=True)
        pa.default_memory_pool().release_unused()  # the process stays for tasks of other stages

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block, np.ndarray, np.ndarray, pa.RecordBatch, int]]:
        for batch in batches:
            for i, payload in enumerate(batch.column("payload")):
                block = Block(payload.as_buffer(), text_col, min_length, min_words)
                at, keys = block.sample()
                seen = _repeated(_short(keys, bits), batch.column("samples")[i].as_py())
                found = (at[seen], keys[seen]) if min_words else block.suffixes(at[seen])
                yield batch.column("block")[i].as_py(), block, *found, batch, i
        pa.default_memory_pool().release_unused()

    def ask_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, _, keys, _, _ in opened(batches):
            yield _questions(number, keys, bits, narrow=False)

    schema = T.StructType(
        [
            *docs.schema,
            T.StructField("kept", T.BinaryType()),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))),
        ]
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, at, keys, batch, i in opened(batches):
            at = at[_repeated(keys, batch.column("suffixes")[i].as_py())]
            yield from _without(block, at, whole_characters).to_batches()

    def gathered(answers: DataFrame, name: str) -> DataFrame:
        return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "flags")).alias(name))

    samples = gathered(_answers(blocks.select("block", "payload").mapInArrow(ask_samples, QUESTION), True), "samples")
    samples.write.parquet(f"{path}-samples")
    known = blocks.select("block", "payload").join(spark.read.parquet(f"{path}-samples"), "block", "left")
    suffixes = gathered(_answers(known.mapInArrow(ask_suffixes, QUESTION), False), "suffixes")
    return known.join(suffixes, "block", "left").mapInArrow(remove, schema)
