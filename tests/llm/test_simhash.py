"""Fingerprints follow their definition; links and groups match a search of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from recordmill.llm.components import components
from recordmill.llm.simhash import fingerprint, near_duplicates, near_links


def by_definition(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


TEXTS = [None, "", " \n", "One", "one two", "É é\x1cÀ b  c\td", "a b c d e f g h", "A  b c d e F g h", "x y z " * 30000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert fingerprint(None if text is None else text.encode(), 3) == by_definition(text)


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)])
    texts = list(TEXTS)
    for _ in range(12):
        base = rng.choice(words, 120)
        for _ in range(8):
            base = base.copy()
            base[rng.integers(120)] = rng.choice(words)
            texts.append(" ".join(base))
    rows = [(1000 - i, t, 0) for i, t in enumerate(texts)] + [(1000, TEXTS[0], 0), (None, "one", 0), (None, "alone", 0)]
    marks = {i: by_definition(t) for i, t, _ in rows if i}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    want = groups(marks, links)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits int")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id:
            assert (r.bits % 2**64, r.component_id) == (marks[r.doc_id], want[r.doc_id])
    assert sorted((r.component_id or 0) for r in got if r.doc_id is None) == [0, want[997]]


@pytest.mark.parametrize("part_rows", [125_000, 3])
def test_links_connect_all_near_fingerprints(spark, part_rows):
    rng = np.random.default_rng(6)
    bits = rng.integers(-(2**63), 2**63, 150)
    near = [b ^ np.int64(sum(1 << int(k) for k in set(rng.integers(0, 63, rng.integers(1, 5))))) for b in np.repeat(bits, 4)]
    rows = list(enumerate({int(x) for x in [*bits, *near]}))
    links = [(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) % 2**64).bit_count() <= 3]
    found = [tuple(r) for r in near_links(spark.createDataFrame(rows, "node long, bits long"), 3, part_rows).collect()]
    nodes = [n for n, _ in rows]
    assert groups(nodes, found) == groups(nodes, links)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(159, 200), (7, 7), (201, 200), (300, 301), (301, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert got == groups(nodes, links)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
