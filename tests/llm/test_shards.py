"""Every document is in one shard, shards weigh the same, and slots have no gaps."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordmill.llm.jobs import document_shards
from recordmill.llm.shards import assign_shards


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    made = [(i, "é" * int(rng.integers(0, 300)), int(rng.integers(0, 9)), 0) for i in range(3000)]
    copies = [(5000 + i, "a text that a third of all rows share " * 5, 3, 0) for i in range(1500)]
    return made + copies + [(None, None, None, 0), (7, None, 1, 0), (7, None, 1, 0)]


def test_shards_weigh_the_same(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int, size int")
    got = assign_shards(docs, {"length": F.length("text"), "kind": F.col("kind")}, shards=8).collect()
    assert Counter((r.doc_id, r.text_crc32) for r in got) == Counter((i, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    weight, slots = defaultdict(int), defaultdict(list)
    for r in got:
        weight[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(weight) == list(range(8))
    assert max(weight.values()) < 1.02 * min(weight.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("count", [3, 60])
def test_long_documents_give_no_more_shards(spark, count):
    sizes = np.random.default_rng(6).integers(1000, 90_000, count).tolist()
    docs = spark.createDataFrame([(i, "x" * n) for i, n in enumerate(sizes)], "doc_id long, text string")
    weight = Counter()
    for r in assign_shards(docs, {"length": F.length("text")}, shards=8).collect():
        weight[r.shard] += r["size"]
    assert sum(weight.values()) == sum(sizes) + count
    assert set(weight) <= set(range(8)) and len(weight) == min(count, 8)
    if count > 8:
        assert max(weight.values()) - min(weight.values()) <= 2 * max(sizes)


def test_copies_from_different_sources_stay_together(spark, scratch_dir):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("ab é你"), int(rng.integers(1, 400)))) for _ in range(4000)]
    rows = [(i, texts[i % len(texts)], f"source {i % 7}") for i in range(12_000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    shards, weight = defaultdict(set), Counter()
    for r in document_shards(spark, scratch_dir).collect():
        shards[r.doc_id % len(texts)].add(r.shard)
        weight[r.shard] += r["size"]
    # seven cuts make eight shards, and each may divide the copies of one text
    assert sum(len(s) > 1 for s in shards.values()) <= 7
    assert max(weight.values()) < 1.02 * min(weight.values()) and len(weight) == 8


def test_target_bytes_and_texts_over_it(spark):
    docs = spark.createDataFrame([(i, "x" * 99) for i in range(40)] + [(99, "y" * 5000)], "doc_id long, text string")
    got = assign_shards(docs, {"length": F.length("text")}, target_bytes=1000).collect()
    weight = Counter()
    for r in got:
        weight[r.shard] += r["size"]
    assert len(got) == 41 and sorted(weight.values())[-1] <= 5100 and sorted(weight.values())[-2] <= 1010


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(docs, {"length": F.length("text")}, shards=8).count() == 0
