"""Licence notices and phrases, against searches of every place."""

import re

import numpy as np
import pytest

from recordmill.llm.licences import PHRASES, TEMPLATES, Automaton, scan_licences, words


def test_longest_matches_are_those_of_a_full_search():
    rng = np.random.default_rng(13)
    draw = lambda n: [bytes([c]) for c in rng.integers(97, 100, n)]
    texts = [draw(n) for n in (1, 7, 20, 33, 0, 20)]
    automaton = Automaton(texts)
    parts = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    read = draw(400) + [b"other"] + draw(50)
    found = {end: (length, state) for end, length, state in automaton.matches(read)}
    for end in range(1, len(read) + 1):
        want = max((k for k in range(1, end + 1) if tuple(read[end - k : end]) in parts), default=0)
        assert found.get(end, (0, 0))[0] == want
        if want:
            places = [automaton.place[e] for e in automaton.ends[found[end][1]]]
            match = read[end - want : end]
            assert sorted(places) == [(t, i + want - 1) for t, text in enumerate(texts) for i in range(len(text)) if text[i : i + want] == match]


def test_phrases_at_every_place(spark):
    rng = np.random.default_rng(3)
    parts = ["GNU", "general", "Public license", "apache", "License,", "cc-by", "CC\nBY", "mit", "é", "ÀB", "license"]
    texts = [None, "", "--", "cc by cc by", *(" ".join(rng.choice(parts, 60)) for _ in range(50))]
    got = scan_licences(spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, score int").repartition(3))
    for r in got.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        want = [(label, i, len(p.split())) for label, p in PHRASES for i in range(len(split)) if split[i : i + len(p.split())] == p.split()]
        assert (r.n_words, sorted(map(tuple, r.mentions))) == (len(split), sorted(want))
        assert r.score == 1 if want else r.score < 1


@pytest.fixture(scope="module")
def notices():
    return {label: text for label, text in TEMPLATES}  # the last, longest one of each label


def test_notices_survive_small_changes(spark, notices):
    reflowed = notices["bsd"].replace(" ", "\n * ").upper()
    renamed = notices["bsd"].replace("the above copyright notice", "the above Example Ltd copyright notice", 1)
    texts = {
        "as it is": ("a b " + notices["mit"] + " c", [("mit", 2, len(words(notices["mit"].encode())))]),
        "reflowed": (reflowed, [("bsd", 0, len(words(reflowed.encode())))]),
        "renamed": (renamed, [("bsd", 0, len(words(renamed.encode())))]),
        "first half": (notices["isc"][: len(notices["isc"]) // 2], []),
        "far apart": (notices["isc"][:120] + " x" * 40 + notices["isc"][120:], []),
        "halves swapped": (notices["mpl-2.0"][90:] + notices["mpl-2.0"][:90], []),
        "twice": ("released under the MIT license. " * 2, [("mit", 0, 5), ("mit", 5, 5)]),
        "another version": ("licensed under the gnu general public license, version 1", []),
        "two": ("Licensed under CC BY-NC 4.0; was licensed under CC BY 4.0", [("cc-by-nc-4.0", 0, 7), ("cc-by-4.0", 8, 6)]),
    }
    docs = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id string, text string")
    for r in scan_licences(docs).collect():
        assert [tuple(n) for n in r.notices] == texts[r.doc_id][1], r.doc_id
        assert r.score >= 0.9 if r.notices else True


def test_phrases_within_notices(spark):
    found = 0
    for r in scan_licences(spark.createDataFrame([(t,) for _, t in TEMPLATES], "text string")).collect():
        split = words(r.text.encode())
        named = [(label, words(p.encode())) for label, p in PHRASES]
        want = [(label, i, len(p)) for label, p in named for i in range(len(split)) if split[i : i + len(p)] == p]
        assert sorted(map(tuple, r.mentions)) == sorted(want), r.text
        found += len(want)
    assert found >= 10


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "text string, n_words int")).count() == 0
