"""Deal documents into shards of equal bytes, each a box in metadata space.

The documents are split as a k-d tree: a part is cut at the median of its
bytes, along the metadata column in which it is widest.  For a number of shards
all parts are cut equally often, for a target size while they are over it.
Medians are found by counting bytes in bins over all rows and counting again
inside the bin that holds the median, so the driver sees a few thousand sums.
Everything is done with Spark columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordmill.tables import fresh_dir

# A place along a column: its value, then a hash of the text, then one of the id.
VALUE_BITS, TEXT_BITS, ID_BITS, BIN_BITS = 24, 24, 12, 12
PLACE_BITS = VALUE_BITS + TEXT_BITS + ID_BITS
# Rows that are numbered together.
SLOT_ROWS = 20_000


@dataclass
class Part:
    """A part of the documents: its rows, its bytes, and once cut, where and into what."""

    rows: Column
    weight: int
    column: int = 0
    place: int = 0
    halves: tuple[Part, Part] | None = None


def _cut(table: DataFrame, parts: list[Part], places: list[Column], tolerance: float) -> None:
    """Cut each part at the median of its weight along its widest column."""
    number = F.coalesce(*(F.when(p.rows, F.lit(i)) for i, p in enumerate(parts)))
    table = table.withColumn("_part", number).where("_part is not null")
    ends = [f(p) for p in places for f in (F.min, F.max)]
    for row in table.groupBy("_part").agg(*ends).collect():
        widths = [high - low for low, high in zip(row[1::2], row[2::2])]
        parts[row[0]].column = widths.index(max(widths))
    below, open_parts = [0] * len(parts), set(range(len(parts)))
    for bits in range(PLACE_BITS - BIN_BITS, -1, -BIN_BITS):
        offset = F.coalesce(*(F.when(F.col("_part") == i, places[parts[i].column] - parts[i].place) for i in open_parts))
        bins = F.shiftright(offset, bits)
        counted = table.select("_part", bins.alias("bin"), "size").where(F.col("bin").between(0, (1 << BIN_BITS) - 1))
        sums: dict[int, list] = {i: [] for i in open_parts}
        for i, b, weight in counted.groupBy("_part", "bin").agg(F.sum("size")).collect():
            sums[i].append((b, weight))
        for i, found in sums.items():
            for b, weight in sorted(found):
                if below[i] + weight >= parts[i].weight / 2:
                    break
                below[i] += weight
            parts[i].place += b << bits
            if weight <= tolerance * parts[i].weight or not bits:
                if parts[i].weight / 2 - below[i] > weight / 2:  # the bin's upper end is nearer
                    parts[i].place += 1 << bits
                    below[i] += weight
                open_parts.discard(i)
        if not open_parts:
            break
    for part, weight in zip(parts, below):
        low = places[part.column] < part.place
        part.halves = Part(part.rows & low, weight), Part(part.rows & ~low, part.weight - weight)


def assign_shards(
    docs: DataFrame,
    by: dict[str, Column],
    target_bytes: int | None = None,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.001,
) -> DataFrame:
    """(``id_col``, size, text_crc32, shard, slot) of each row of ``docs``.

    ``by`` names numeric metadata to cut along.  Parts are cut until they hold
    ``target_bytes`` or less, or until there are ``shards`` of them (a power of
    two, up to some hundreds), numbered from 0; then they differ by no more than
    the documents at the cuts weigh, and with few documents some are empty.
    ``size`` is the text's UTF-8 bytes and 1 for its end; ``slot`` counts a
    shard's rows from 0 without gaps.

    Equal texts stay in one shard if their metadata are equal too, as those
    that follow from the text are, unless together they weigh more than
    ``tolerance`` of a part.  Null texts count as empty and null metadata as 0.
    Repeated rows stay.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = fresh_dir(spark, "shards")
    docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"by{i}") for i, c in enumerate(by.values())),
    ).write.parquet(f"{path}/rows")
    table = spark.read.parquet(f"{path}/rows")
    total, count, *ends = table.agg(
        F.sum("size"), F.count("*"), *(f(f"by{i}") for i in range(len(by)) for f in (F.min, F.max))
    ).first()
    levels = ((shards or 1) - 1).bit_length()
    ties = F.pmod(F.xxhash64("crc"), F.lit(1 << TEXT_BITS)) * (1 << ID_BITS) + F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS))
    places = []
    for i, (low, high) in enumerate(zip(ends[::2], ends[1::2])):
        scale = ((1 << VALUE_BITS) - 1) / ((high or 0) - (low or 0) or 1)
        value = F.floor((F.col(f"by{i}") - (low or 0)) * scale).cast("long")
        places.append(value * (1 << (TEXT_BITS + ID_BITS)) + ties)

    least = target_bytes * (1 + 10 * tolerance) if target_bytes else 0
    leaves, level = [Part(F.lit(True), total or 0)], 0
    while (target_bytes or level < levels) and (large := [p for p in leaves if p.weight > least]):
        _cut(table, large, places, tolerance)
        if all(min(h.weight for h in p.halves) == 0 for p in large):
            break  # single documents
        leaves = [x for p in leaves for x in (p.halves or (p,))]
        level += 1
    shard = F.coalesce(*(F.when(p.rows, F.lit(i)) for i, p in enumerate(leaves))).cast("int")

    groups = F.pmod(F.xxhash64("id", "crc"), F.lit(max(64, (count or 0) // SLOT_ROWS)))
    placed = table.select("id", "size", "crc", shard.alias("shard"), groups.alias("group"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("group")) - F.col("n")
    starts = placed.groupBy("shard", "group").agg(F.count("*").alias("n")).select("shard", "group", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "group").orderBy("id", "crc", "size")) - 1
    return (
        placed.withColumn("within", within)
        .join(starts, ["shard", "group"])
        .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("start") + F.col("within")).alias("slot"))
    )
