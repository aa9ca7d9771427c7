"""Connected components of links between rows, as Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmill.tables import fresh_dir


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same of ``n`` nodes as the links a-b, at most one a node."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, end, low)
            np.minimum.at(root, before[end], low)
        root = root[root]
        if (root == before).all():
            node = np.flatnonzero(root != np.arange(n))
            return node, root[node]


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that ``links`` (columns a and b) names.

    ``component`` is the smallest node that can be reached.  Links are turned
    into stars around the smallest neighbour, by turns over all neighbours and
    over the smaller ones, until nothing changes; that takes a number of turns
    that grows with the logarithm of the longest path.  Each turn is written
    to the shared folder.  A node with very many links is a join key that
    adaptive execution splits, since the other side has one row for it.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "components")
    written = 0

    def kept(df: DataFrame) -> DataFrame:
        nonlocal written
        written += 1
        df.write.parquet(f"{path}/{written}")
        return spark.read.parquet(f"{path}/{written}")

    def star(links: DataFrame, all_neighbours: bool) -> DataFrame:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if all_neighbours:
            ends = ends.union(ends.select("b", "a"))
        centre = kept(ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        moved = ends.join(centre, "a")
        if all_neighbours:
            return moved.where("b > a").select("b", "low").distinct().toDF("a", "b")
        return moved.where("b != low").select("b", "low").union(centre.where("a != low")).distinct().toDF("a", "b")

    links = kept(links.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long")))
    state = None
    while True:
        links = kept(star(kept(star(links, True)), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        state = now
