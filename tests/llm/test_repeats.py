"""Removed passages are those that a search of every pair of positions finds."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recordmill.llm.repeats import Block, difference_cover, remove_repeats


def brute_force(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    starts: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            starts[t[i : i + length]] = starts.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        edge = np.flatnonzero(gone[1:] != gone[:-1])
        out.append([(int(a), int(b - a)) for a, b in zip(edge[::2], edge[1::2])])
    return out


def letters(rng, n: int) -> str:
    return "".join(rng.choice(list("abcdefgh éß你"), n))


@pytest.fixture(scope="module")
def texts() -> list:
    rng = np.random.default_rng(3)
    shared = [letters(rng, n) for n in (30, 39, 40, 41, 80, 300)]
    made = [None, "", "short", "a" * 200, "ab" * 90, shared[5], shared[5], shared[5][:100]]
    for _ in range(60):
        made.append("".join(letters(rng, int(rng.integers(0, 60))) + shared[rng.integers(6)][rng.integers(3) :] for _ in range(4)))
    return made


@pytest.mark.parametrize("length", [8, 40, 100])
@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_same_spans_as_brute_force(spark, texts, length, block_bytes):
    rows = [(i, t, f"kept as it is {i}", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_bytes int").repartition(3)
    want = brute_force([(t or "").encode() for t in texts], length)
    got = {r.doc_id: r for r in remove_repeats(docs, min_length=length, block_bytes=block_bytes).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert [tuple(s) for s in got[i].spans] == want[i]
        left, end = b"", 0
        for a, n in want[i]:
            left, end = left + data[end:a], a + n
        assert got[i].kept == (None if t is None else left + data[end:])
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), sum(n for _, n in want[i]))
        assert got[i].lang == f"kept as it is {i}"


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_passages_counted_in_words(spark, block_bytes):
    rng = np.random.default_rng(5)
    draw = lambda n: " ".join(rng.choice(["a", "be", "(é", "--", "x.\n", "long" * 9, "你好"], n))
    shared = [draw(n) for n in (5, 9, 20)]
    texts = [None, "", "..", "a b c d e f", *(draw(9) + " " + shared[i % 3] + "! " + draw(7) for i in range(60))]
    runs = []
    for t in texts:
        found = re.finditer(r"[你好]|[a-zé](?:[^\s你好]*[a-zé])?", t or "")
        spans = [m.span() for m in found]
        runs.append([(a[0], b[1]) for a, b in zip(spans, spans[5:])])
    count = Counter(t[a:b] for t, r in zip(texts, runs) for a, b in r)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = {r.doc_id: r.kept for r in remove_repeats(docs, min_words=6, block_bytes=block_bytes).collect()}
    for i, t in enumerate(texts):
        gone = {k for a, b in runs[i] if count[t[a:b]] > 1 for k in range(a, b)}
        assert got[i] == (None if t is None else "".join(c for k, c in enumerate(t) if k not in gone).encode())


def test_finding_words_takes_little_memory():
    text = "a longish text " * 200_000
    table = pa.table({"text": [text]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    tracemalloc.start()
    try:
        block = Block(sink.getvalue(), "text", 400, min_words=51)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(text)
    finally:
        tracemalloc.stop()
    assert len(block.runs[0]) == 3 * 200_000 - 50


def test_whole_characters_leave_valid_text(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts if t], "text string")
    for r in remove_repeats(docs, min_length=9, whole_characters=True).collect():
        assert len(r.kept.decode()) <= len(r.text)
        assert r.n_removed == sum(s.length for s in r.spans)


@pytest.mark.parametrize("length", [3, 26, 146, 400, 1000])
def test_cover_has_every_distance(length):
    period, offsets = difference_cover(length)
    assert {int(a - b) % period for a in offsets for b in offsets} == set(range(period))
    assert offsets.max() < period <= length


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
