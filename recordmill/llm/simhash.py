"""Find near-duplicate documents by their SimHash fingerprints.

Each bit of a fingerprint is the majority of that bit among the hashes of the
document's word shingles, so similar texts differ in few bits.  All distinct
fingerprints are compared exactly, in tiles, by exclusive-or and bit counts.
Fingerprints within a distance cannot differ more than that in their numbers
of set bits.  A tile therefore holds the fingerprints with the same numbers of
set bits in each 16-bit quarter, and only tiles whose numbers differ by no
more than the distance in all are compared: about one pair of tiles in twenty
by weight.  A tile that outgrows a task is cut, and each part meets each part
of its partners in a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordmill.llm.components import components, spanning_links
from recordmill.tables import fresh_dir

SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
QUARTERS = 4
# Fingerprints that one task holds at a time, those lent by other tiles included.
TASK_ROWS = 500_000
# Fingerprints in one part of a tile.
PART_ROWS = 125_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.cumsum([0, *(len(w) + 1 for w in words)])
    n = max(1, len(words) - shingle + 1)
    starts, ends = edges[:n].tolist(), (edges[-n:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        part = zip(starts[at : at + (1 << 15)], ends[at : at + (1 << 15)])
        hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in part], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(``id_col``, bits): the fingerprint of each row as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], names=[id_col, "bits"])

    schema = T.StructType([docs.schema[id_col], T.StructField("bits", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def near_links(unique: DataFrame, distance: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Links a-b that connect all rows of ``unique`` (node, bits) within ``distance`` bits.

    Of the pairs inside a group only as many are returned as connect it.
    """
    steps = [s for s in product(range(-distance, distance + 1), repeat=QUARTERS) if sum(map(abs, s)) <= distance]
    lent = [s for s in steps if s >= (0,) * QUARTERS]  # of two tiles, one lends to the other; each also meets itself
    counts = [F.bit_count(F.shiftrightunsigned("bits", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    place = sum((c.cast("int") * 64**q for q, c in enumerate(counts)), F.lit(0))
    shift = F.explode(F.array(*(F.lit(sum(d * 64**q for q, d in enumerate(s))) for s in lent))).alias("shift")
    tile = (F.col("own") + F.col("shift")).alias("tile")

    # Into how many parts each tile's own rows are cut, and all rows that they meet.
    # There are 17^4 tiles at most, so the table can be sent to every task.
    sizes = unique.groupBy(place.alias("own")).agg(F.count("*").alias("n")).select("n", "own", shift).groupBy(tile)
    sizes = sizes.agg(F.sum(F.when(F.col("shift") == 0, F.col("n"))).alias("home"), F.sum("n").alias("met")).where("home is not null")
    parts = [F.ceil(F.col(c) / part_rows).cast("int").alias(f"{c}_parts") for c in ("home", "met")]
    sizes = sizes.select("*", *parts)
    rows = sizes.agg(F.sum(F.col("home") * F.col("met_parts") + F.col("met") * F.col("home_parts"))).first()[0] or 0
    buckets = max(64, rows // TASK_ROWS)

    def group(home_part: Column, met_part: Column, home: bool) -> Column:
        return F.struct(F.xxhash64("tile", home_part, met_part).alias("group"), F.lit(home).alias("home"))

    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    home_part = F.pmod(F.xxhash64("node"), F.col("home_parts")).cast("int")
    met_part = F.pmod(F.xxhash64("node"), F.col("met_parts")).cast("int")
    as_home = F.when(F.col("shift") == 0, F.transform(every("met_parts"), lambda m: group(home_part, m, True)))
    as_met = F.transform(every("home_parts"), lambda h: group(h, met_part, False))
    dealt = (
        unique.select("node", "bits", place.alias("own"))
        .select("node", "bits", "own", shift)
        .select("node", "bits", "shift", tile)
        .join(F.broadcast(sizes), "tile")
        .select("node", "bits", F.explode(F.when(F.col("shift") == 0, F.concat(as_home, as_met)).otherwise(as_met)).alias("in"))
        .select("node", "bits", "in.*", F.pmod("in.group", F.lit(buckets)).cast("int").alias("bucket"))
    )

    def compare(table: pa.Table) -> pa.Table:
        node, bits, group, home = (table.column(c).to_numpy() for c in ("node", "bits", "group", "home"))
        order = np.lexsort((~home, group))  # group by group, the tile's own rows first
        node, bits, home, group = node[order], bits[order].view(np.uint64), home[order], group[order]
        edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
        found = [(np.empty(0, np.int64),) * 2]
        for start, end in zip(edges, edges[1:]):
            met = start + int(home[start:end].sum())
            for i in range(start, met, 256):
                mine = bits[i : min(i + 256, met), None]
                for j in range(met, end, 8192):
                    a, b = np.nonzero(np.bitwise_count(mine ^ bits[None, j : min(j + 8192, end)]) <= distance)
                    a, b = node[a + i], node[b + j]
                    if (a != b).any():
                        found.append(_fewest(a, b))
        a, b = _fewest(*(np.concatenate(x) for x in zip(*found)))
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("bucket").applyInArrow(compare, "a long, b long")


def _fewest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = spanning_links(at[: len(a)], at[len(a) :], len(nodes))
    return nodes[a], nodes[b]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """(``id_col``, bits, component_id) of each row of ``docs``.

    Documents are linked if their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest id that links lead to, the row's
    own included.  Words are split at ASCII white space after lower-casing A-Z.
    A text of fewer than ``shingle`` words is one shingle; a null text or one
    without words has fingerprint 0.  Repeated rows stay.  A row with a null id
    takes the component of the rows with its fingerprint and links no others
    (null if there are none).  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "simhash")
    fingerprints(docs, id_col, text_col, shingle).write.parquet(f"{path}/documents")
    marked = spark.read.parquet(f"{path}/documents")
    marked.groupBy("bits").agg(F.min(id_col).cast("long").alias("node")).where("node is not null").write.parquet(f"{path}/unique")
    unique = spark.read.parquet(f"{path}/unique")
    groups = components(near_links(unique, distance))
    named = unique.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    named.write.parquet(f"{path}/components")
    return marked.join(spark.read.parquet(f"{path}/components"), "bits", "left").select(id_col, "bits", "component_id")
