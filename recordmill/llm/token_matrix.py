"""Write documents as rows of a token-id matrix, ready for a training loader.

Documents are packed by best fit: in descending length, each goes to the row
with the least room that still holds it.  A tree over the possible amounts of
room finds that row.  Documents longer than a row fill whole rows first and
only their rest is packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recordmill.llm.tokens import encoded_documents, tokenizer_path


class RoomTree:
    """Rows by their room, with search for the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, row) with the least room of at least ``need``, taken out; None if there is none."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: all to its right lies under a higher node
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: list[int], width: int) -> list[list[tuple[int, int, int]]]:
    """Rows of pieces (document, start, length); each row holds at most ``width`` tokens."""
    rows = [[(d, s, width)] for d, n in enumerate(lengths) for s in range(0, n - width + 1, width)]
    rest = sorted(((n % width, d) for d, n in enumerate(lengths) if n % width), key=lambda x: (-x[0], x[1]))
    tree = RoomTree(width)
    for n, d in rest:
        found = tree.take(n)
        if found is None:
            found = width, len(rows)
            rows.append([])
        room, row = found
        rows[row].append((d, lengths[d] - n, n))
        if room > n:
            tree.put(room - n, row)
    return rows


def token_matrix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    block_tokens: int = 1 << 21,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per sequence of ``width`` token ids, padded with ``pad_id``.

    Columns: sequence_id; doc_ids and starts (of each segment, the document and
    how many of its ids come before); cu_seqlens (0 and the end of each
    segment); input_ids and position_ids (``width`` little-endian unsigned
    32-bit numbers each; positions start again at 0 with each segment and with
    the padding).  Joining a document's segments by their starts gives back
    all its ids, ``end_id`` last.

    A null or empty text is ``end_id`` alone; repeated and null ids are
    documents of their own; other columns are ignored.  An empty table gives
    no rows.  Tasks pack what they read in blocks, without a shuffle.
    """
    path = tokenizer_path(tokenizer)
    schema = T.StructType(
        [
            T.StructField("sequence_id", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)),
            T.StructField("starts", T.ArrayType(T.LongType())),
            T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
            T.StructField("input_ids", T.BinaryType()),
            T.StructField("position_ids", T.BinaryType()),
        ]
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        count = np.arange(width, dtype="<u4")
        for keys, ids in encoded_documents(batches, path, end_id, block_tokens):
            rows = best_fit([len(x) for x in ids], width)
            for at in range(0, len(rows), 512):
                some = rows[at : at + 512]
                matrix = np.full((len(some), width), pad_id, dtype="<u4")
                places = np.empty_like(matrix)
                ends, segments = [], [p for pieces in some for p in pieces]
                first_segment = np.cumsum([0, *map(len, some)], dtype=np.int32)
                for r, pieces in enumerate(some):
                    to = [0]
                    for d, s, n in pieces:
                        matrix[r, to[-1] : to[-1] + n] = ids[d][s : s + n]
                        places[r, to[-1] : to[-1] + n] = count[:n]
                        to.append(to[-1] + n)
                    places[r, to[-1] :] = count[: width - to[-1]]
                    ends.append(to)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(at, at + len(some)) + first),
                        pa.ListArray.from_arrays(first_segment, keys.take(pa.array([d for d, _, _ in segments]))),
                        pa.ListArray.from_arrays(first_segment, pa.array([s for _, s, _ in segments], pa.int64())),
                        pa.array(ends, pa.list_(pa.int32())),
                        pa.array([x.tobytes() for x in matrix], pa.binary()),
                        pa.array([x.tobytes() for x in places], pa.binary()),
                    ],
                    names=schema.names,
                )
            first += len(rows)

    return docs.select(id_col, text_col).mapInArrow(fill, schema)
