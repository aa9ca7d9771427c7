"""Spelling variants against a search of all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from recordmill.llm import spelling
from recordmill.llm.spelling import neighbours, reduced, spelling_variants

COLUMNS = ("form", "root", "n", "n_near", "form_n")


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list) -> dict:
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    count = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    found, forms = {}, {}
    for w, n in count.items():
        others = sorted((-m, v) for v, m in count.items() if near(w, v))
        forms[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[w] = [forms[w], None, n, len(others), count.get(forms[w])]
    for w in found:
        root = w
        while forms[root]:
            root = forms[root]
        found[w][1] = root
    return found


@pytest.fixture(scope="module")
def texts() -> list:
    rng = np.random.default_rng(12)
    base = ["".join(rng.choice(list("abeÀéÿ÷×z"), 5 + i % 4)) for i in range(12)] + ["aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000]
    made = []
    for _ in range(1200):
        w = base[int(rng.integers(len(base)) * rng.random())]
        for _ in range(rng.integers(3)):  # misspelt on purpose, up to twice
            i = int(rng.integers(len(w)))
            w = w[:i] + str(rng.choice(["", "b", "É" + w[i], "z"])) + w[i + 1 :]
        made.append(w.upper() if w.isascii() and rng.random() < 0.2 else w)
    chain = " ".join(["chainaa"] * 3 + ["chaina"] * 7 + ["chain"] * 15 + ["hain"] * 40 + ["chein"] * 31)
    return [None, "", "12 ..", chain, *(" ".join(made[i : i + 9]) + ". " for i in range(0, len(made), 9))]


@pytest.mark.parametrize("bits", [27, 10])
def test_same_as_all_pairs(spark, monkeypatch, texts, bits):
    monkeypatch.setattr(spelling, "MOST_BITS", bits)
    monkeypatch.setattr(spelling, "COUNTED", 50)
    docs = spark.createDataFrame([(t, "own", 1) for t in texts], "text string, word string, n int").repartition(3)
    want = brute_force(texts)
    got = {r.word: [r[c] for c in COLUMNS] for r in spelling_variants(docs).collect()}
    assert got == want
    assert sum(v[0] is not None for v in want.values()) > 20
    assert any(v[0] != v[1] and v[0] for v in want.values())


def test_neighbours_are_all_single_edits():
    word = "abcabf"
    other = {s: chr(97 + next(i for i in range(6) if (97 + i) % 6 == s)) for s in range(6)}
    made = {word} | {word[:i] + word[i + 1 :] for i in range(6)}
    made |= {word[:i] + c + word[i + k :] for i in range(7) for c in other.values() for k in (0, 1)}
    want = {int(reduced([w])[0]) for w in made}
    at, keys = neighbours([word, "zzzzzz"])
    assert sorted(keys[at == 0].tolist()) == sorted(want)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_no_vocabulary_is_broadcast(spark):
    words = spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long")
    found = spelling.near_words(words)
    variants = spelling_variants(spark.createDataFrame([("letter " * 9 + "leter " * 3,)], "text string"))
    assert {(r.word, r.root) for r in variants.collect()} == {("letter", "letter"), ("leter", "letter")}
    for rows in (found, variants):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
