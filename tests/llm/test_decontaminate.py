"""Matches with a benchmark are those that a plain search finds."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordmill.llm import decontaminate
from recordmill.llm.decontaminate import mark_contamination, without_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(window, len(w))
        parts = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i : i + n]) in parts:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(doc), len(hit), sorted(str(x) for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(doc)


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(8)
    vocabulary = ["The", "É", "é", "x1", "dog", "naïve", "\U0001f600", "Z"]
    text = lambda n: "".join(w + s for w, s in zip(rng.choice(vocabulary, n), rng.choice([" ", ", ", "\n", "--"], n)))
    items = [(i, text(int(n))) for i, n in enumerate([0, 1, 4, 5, 6, 9, 30, 30])] + [(10, None), (None, text(7)), (3, text(12))]
    docs = [None, "", "...", "dog", "zebra " * 50]
    for _ in range(40):
        docs.append(text(int(rng.integers(0, 40))) + "q " * int(rng.integers(0, 200)) + (items[rng.integers(6, 8)][1][3:80]))
    return items, docs


@pytest.mark.parametrize("drop_short, set_windows", [(False, 100_000), (True, 100_000), (True, 7)])
def test_matches(spark, monkeypatch, tables, drop_short, set_windows):
    monkeypatch.setattr(decontaminate, "SET_WINDOWS", set_windows)
    items, docs = tables
    items = [x for x in items if not drop_short or len(words(x[1])) > 4]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = spark.createDataFrame(list(enumerate(docs)), "items int, text string").withColumnRenamed("items", "doc_id")
    rows = rows.withColumns({"_sets": F.lit("own"), "_overlap": F.lit("own")})
    got = {r.doc_id: r for r in mark_contamination(rows, benchmark, window=5).collect()}
    for i, t in enumerate(docs):
        r = got[i]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == plain(t, items, 5)
        assert (r._sets, r._overlap) == ("own", "own")


def test_words_are_cut_and_the_rest_stays(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id int, text string")
    docs = spark.createDataFrame([("Say: One, TWO -- three! É end.",), ("one two",), (None,)], "text string")
    left = without_matches(mark_contamination(docs, benchmark, window=3))
    assert {r.text for r in left.collect()} == {"Say: ,  -- ! É end.", "one two", None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert mark_contamination(none, some).count() == 0
    assert [r.contaminated for r in mark_contamination(some, none).collect()] == [False]
