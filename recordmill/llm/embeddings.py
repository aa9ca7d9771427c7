"""Find near-duplicate vectors by hashing that keeps close vectors together.

Unit vectors are projected on random directions whose entries are normally
distributed, and each projection is cut into steps of equal width.  Vectors a
short Euclidean distance apart mostly fall on the same steps.  Twelve steps
together name a bucket, and sixteen tables of buckets give each close pair
many chances; pairs within a bucket are then compared exactly.

Equal vectors are compared as one.  A bucket with many vectors is cut into
tiles, and every pair of tiles becomes a group of its own, so no task holds a
whole large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmill.llm.components import components, spanning_links
from recordmill.tables import fresh_dir

TABLES, STEPS, WIDTH = 16, 12, 2.0
TILE = 4096
# Vectors that a task holds at a time.
TASK_ROWS = 50_000


def buckets(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """The bucket of each unit vector in each table, as 64-bit numbers."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    directions = rng.normal(size=(vectors.shape[1], TABLES * STEPS))
    steps = np.floor((vectors @ directions + rng.uniform(0, WIDTH, TABLES * STEPS)) / WIDTH).astype(np.int64)
    mix = rng.integers(1, 2**62, STEPS) | 1
    return (steps.reshape(-1, TABLES, STEPS) * mix).sum(2)


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(batch.column("vector").value_lengths())
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            found = pa.array(list(buckets(_unit(rows.column("vector")))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, found], names=["node", "copies", "vector", "buckets"])


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        group, place, tile, crossed, node, copies = (
            table.column(c).to_numpy() for c in ("group", "place", "tile", "crossed", "node", "copies")
        )
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1, append=group[order[-1]] + 1))
        keys = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        vectors = table.column("vector").combine_chunks()
        links, ends = np.zeros(len(node), np.int64), [(np.empty(0, np.int64),) * 2]
        for start, end in zip(edges, edges[1:]):
            if end - start < 2:
                continue
            rows = order[start:end]
            x = _unit(vectors.take(pa.array(rows)))
            for i in range(0, len(rows), 1024):
                a, b = np.nonzero(x[i : i + 1024] @ x[i:].T >= cosine)
                a, b = rows[a[a < b] + i], rows[b[a < b] + i]
                if crossed[rows[0]]:
                    a, b = a[tile[a] != tile[b]], b[tile[a] != tile[b]]
                # A pair counts in the first table where it shares a bucket.
                new = ~((keys[a] == keys[b]) & (np.arange(TABLES) < place[rows[0]])).any(1)
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                ends.append(spanning_links(a, b, len(node)) if len(a) > 1 else (b, a))
        a, b = spanning_links(*(np.concatenate(x) for x in zip(*ends)), len(node))
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "node": np.concatenate([node[linked], node[a]]),
                "links": np.concatenate([links[linked], np.zeros(len(a), np.int64)]),
                "other": pa.array(np.concatenate([node[linked], node[b]])),
            }
        )

    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) of each row of ``vectors``.

    Two vectors are linked if they share a bucket and their cosine, in double
    precision, is ``cosine`` or more.  ``n_links`` counts the other rows linked
    with a row, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the row with that id.

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    are linked with nothing, as are vectors of different lengths.  Repeated
    rows count as vectors of their own.  A row with a null id takes the
    component of equal vectors, and is never kept.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "vectors")
    x = F.col(vector_col)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    usable = F.coalesce(usable, F.lit(False))
    keys = [F.when(usable, F.xxhash64(F.lit(seed), x)).alias(f"key{seed}") for seed in (1, 2)]
    vectors.select(id_col, *keys).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    distinct = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), x.alias("vector"), *keys).groupBy("key1", "key2")
    distinct.agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct").where("node is not null")

    kind = distinct.schema["vector"].dataType.simpleString()
    hashed = distinct.select("node", "copies", "vector").mapInArrow(_bucketed, f"node long, copies long, vector {kind}, buckets array<long>")
    hashed.write.parquet(f"{path}/hashed")
    hashed = spark.read.parquet(f"{path}/hashed")
    places = F.posexplode("buckets").alias("place", "bucket")
    large = hashed.select(places).groupBy("place", "bucket").count().where(F.col("count") > TILE)
    large = large.select("place", "bucket", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tiles = F.coalesce("tiles", F.lit(1))
    meets = F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other_tile")
    pair = F.struct(F.least("tile", "other_tile"), F.greatest("tile", "other_tile"))
    tasks = max(64, hashed.count() * TABLES // TASK_ROWS)
    dealt = (
        hashed.select("*", places)
        .join(large, ["place", "bucket"], "left")
        .withColumn("tile", F.pmod(F.xxhash64("node"), tiles).cast("int"))
        .select("*", meets)
        .withColumn("group", F.xxhash64("place", "bucket", pair, F.size("vector")))
        .select("group", "place", "tile", (F.col("tile") != F.col("other_tile")).alias("crossed"), "node", "copies", "vector", "buckets")
        .withColumn("task", F.pmod("group", F.lit(tasks)))
    )
    dealt.groupBy("task").applyInArrow(_compare(cosine), "node long, links long, other long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    groups = components(links.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.select("key1", "key2", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    named.select("key1", "key2", F.coalesce("links", F.lit(0)).alias("links"), "copies", F.coalesce("component", "node").alias("group")).write.parquet(
        f"{path}/named"
    )
    found = rows.join(spark.read.parquet(f"{path}/named"), ["key1", "key2"], "left")
    component = F.coalesce("group", F.col(id_col).cast("long"))
    return found.select(
        id_col,
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col(id_col) == component, F.lit(False)).alias("kept"),
    )
