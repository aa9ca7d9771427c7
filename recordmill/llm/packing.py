"""Pack documents into training sequences of nearly equal compute cost.

A transformer spends time in proportion to a document's tokens and, for
attention, to their square.  Documents are placed in descending length, each
into the sequence that is cheapest so far; one that finds no room there is
cut and its rest placed again.  Every sequence is filled exactly: what is left
of a block after the full sequences goes to shorter ones whose lengths are
powers of two, so no padding is needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recordmill.llm.tokens import encoded_documents, tokenizer_path


def sequence_sizes(tokens: int, max_tokens: int) -> list[int]:
    """Lengths of the sequences that hold exactly ``tokens``: full ones, then powers of two."""
    rest = tokens % max_tokens
    return [max_tokens] * (tokens // max_tokens) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def balance(lengths: list[int], max_tokens: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill every sequence.

    ``quadratic`` is the cost of a pair of tokens relative to that of a token.
    """
    sizes = sequence_sizes(sum(lengths), max_tokens)
    full = sum(s == max_tokens for s in sizes)
    filled = [0] * len(sizes)
    cheapest = [(0.0, s) for s in range(full)]
    waiting = [(-n, doc, 0) for doc, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    short = iter(range(full, len(sizes)))
    pieces = []
    while waiting:
        left, doc, start = heapq.heappop(waiting)
        cost, seq = heapq.heappop(cheapest) if cheapest else (0.0, next(short))
        n = min(-left, sizes[seq] - filled[seq])
        pieces.append((doc, start, n, seq, filled[seq]))
        filled[seq] += n
        if filled[seq] < sizes[seq]:
            heapq.heappush(cheapest, (cost + n + quadratic * n * n, seq))
        if n < -left:
            heapq.heappush(waiting, (left + n, doc, start + n))
    return pieces


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 2048,
    end_id: int = 1,
    model_width: int = 2048,
    block_tokens: int = 1 << 21,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: ``id_col``, start, length, doc_tokens, sequence_id, offset, and
    ids (the piece's token ids, little-endian unsigned 32-bit).  Each document
    is its token ids and then ``end_id``; a null or empty text is ``end_id``
    alone.  Every row is a document of its own, repeated and null ids
    included; other columns are ignored.  An empty table gives no rows.

    Tasks pack what they read, ``block_tokens`` at a time, so nothing is
    shuffled and memory doesn't grow with the input.  ``sequence_id`` is unique
    but has gaps.  The attention share of the cost follows from ``model_width``.
    """
    path = tokenizer_path(tokenizer)
    key = docs.schema[id_col]
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([key, *(T.StructField(c, T.LongType()) for c in longs), T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for keys, ids in encoded_documents(batches, path, end_id, block_tokens):
            pieces = balance([len(x) for x in ids], max_tokens, 1 / (6 * model_width))
            doc, start, length, seq, offset = np.array(pieces, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(doc)),
                    *map(pa.array, (start, length, np.array([len(ids[d]) for d in doc]), seq + first, offset)),
                    pa.array([ids[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces], pa.binary()),
                ],
                names=schema.names,
            )
            first += int(seq.max()) + 1

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
