"""Find licence notices in texts, word by word, however they are laid out.

All templates form one generalised suffix automaton.  A text streams through
it, which tells at every word how much of what was just read also stands in a
template.  Long matches with one template, in the template's order and not far
apart, form a chain; a notice is a chain that covers most of its template, so
other names, years and small changes don't hide it.  Short phrases that name a
licence are found in the same pass, at every place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs of a-z, 0-9 and all characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# (label, words that name a licence wherever they stand together)
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# (label, text of a notice without names and years)
TEMPLATES = (
    ("mit", "released under the MIT license"),
    ("mit", "licensed under the MIT license"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    ),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    ),
)

_PLACE = T.StructType([T.StructField("label", T.StringType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])
ADDED = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("mentions", T.ArrayType(_PLACE)),
        T.StructField("notices", T.ArrayType(_PLACE)),
        T.StructField("score", T.DoubleType()),
    ]
)
Labelled = Sequence[tuple[str, str]]


def words(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


class Automaton:
    """All word sequences that stand in one of ``texts``.

    A state stands for sequences that end at the same places; ``longest`` is
    the length of its longest one, and ``shorter`` the state of the longest
    suffix that ends at more places.  ``ends`` lists those places.
    """

    def __init__(self, texts: Sequence[list[bytes]]):
        self.step: list[dict] = [{}]
        self.longest, self.shorter = [0], [-1]
        last, self.ends, self.place = 0, {}, []
        at = []
        for number, text in enumerate(texts):
            # A mark that is no word keeps sequences from running on into the next text.
            for offset, word in enumerate([*text, number]):
                last = self._extended(last, word)
                self.place.append((number, offset))
                at.append(last)
        for end, state in enumerate(at):
            while state > 0:
                self.ends.setdefault(state, []).append(end)
                state = self.shorter[state]

    def _state(self, step: dict, longest: int, shorter: int) -> int:
        self.step.append(step)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.step) - 1

    def _extended(self, last: int, word) -> int:
        """The state of everything read so far and ``word``."""
        new, state = self._state({}, self.longest[last] + 1, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.shorter[state]
        if state < 0:
            return new
        found = self.step[state][word]
        if self.longest[found] > self.longest[state] + 1:
            # Its shorter sequences now end at one more place than the longer ones.
            part = self._state(dict(self.step[found]), self.longest[state] + 1, self.shorter[found])
            self.shorter[found] = part
            while state >= 0 and self.step[state].get(word) == found:
                self.step[state][word] = part
                state = self.shorter[state]
            found = part
        self.shorter[new] = found
        return new

    def matches(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(words read, length, state) of the longest match that ends at each word, if there is any."""
        step, longest, shorter = self.step, self.longest, self.shorter
        state = length = 0
        for read, word in enumerate(text, 1):
            while (found := step[state].get(word)) is None and state:
                state = shorter[state]
                length = longest[state]
            if found is not None:
                state, length = found, length + 1
                yield read, length, state


class Scanner:
    """Finds phrases and notices in the words of a text."""

    def __init__(self, phrases: Labelled, templates: Labelled, least: int, share: float, gap: int):
        texts = [words(t.encode()) for _, t in (*phrases, *templates)]
        self.labels = [label for label, _ in (*phrases, *templates)]
        self.sizes = [len(t) for t in texts]
        self.automaton = Automaton(texts)
        self.phrases, self.least, self.share, self.gap = len(phrases), least, share, gap
        self.naming: dict[int, list[int]] = {}
        self.covering: dict[int, list[tuple[int, int]]] = {}
        # From short to long sequences, since a long one also ends with the phrases that its suffixes end with.
        for state in sorted(self.automaton.ends, key=self.automaton.longest.__getitem__):
            naming = {*self.naming.get(self.automaton.shorter[state], ())}
            for text, offset in map(self.automaton.place.__getitem__, self.automaton.ends[state]):
                if text >= self.phrases:
                    self.covering.setdefault(state, []).append((text, offset + 1))
                elif offset + 1 == self.sizes[text] <= self.automaton.longest[state]:
                    naming.add(text)
            if naming:
                self.naming[state] = sorted(naming)

    def __call__(self, text: list[bytes]) -> tuple[list, list, float]:
        """(mentions, notices, the largest share of a template that a chain covers)."""
        mentions, long = [], []
        before = (0, 0, 0)
        for match in self.automaton.matches(text):
            read, length, state = match
            for phrase in self.naming.get(state, ()):
                if length >= self.sizes[phrase]:
                    mentions.append((self.labels[phrase], read - self.sizes[phrase], self.sizes[phrase]))
            if before[1] >= self.least and (read, length) != (before[0] + 1, before[1] + 1):
                long.append(before)
            before = match
        if before[1] >= self.least:
            long.append(before)
        notices, best = [], float(bool(mentions))
        for template, start, end, covered in self._chains(long):
            share = covered / self.sizes[template]
            best = max(best, share)
            if share >= self.share:
                notices.append((self.labels[template], start, end - start))
        return mentions, sorted(notices, key=lambda n: (n[1], n[0], n[2])), best

    def _chains(self, long: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """(template, start, end, words covered) of the chains of matches, which are in text order."""
        chains: dict[int, tuple] = {}
        for read, length, state in long:
            places: dict[int, list[int]] = {}
            for template, end in self.covering.get(state, ()):
                places.setdefault(template, []).append(end)
            for template, ends in places.items():
                if template in chains:
                    start, stop, reached, covered = chains[template]
                    # Words that the chain has already covered don't count again.
                    new = min(length, read - stop)
                    further = [end for end in ends if end - new >= reached]
                    if further and read - new - stop <= self.gap:
                        chains[template] = (start, read, min(further), covered + new)
                        continue
                    yield template, start, stop, covered
                chains[template] = (read - length, read, min(ends), length)
        for template, (start, stop, _, covered) in chains.items():
            yield template, start, stop, covered


@cache
def _shared_scanner(*settings) -> Scanner:
    """One scanner for all tasks of a Python process."""
    return Scanner(*settings)


def scan_licences(
    docs: DataFrame,
    text_col: str = "text",
    phrases: Labelled = PHRASES,
    templates: Labelled = TEMPLATES,
    least: int = 5,
    share: float = 0.9,
    gap: int = 12,
) -> DataFrame:
    """``docs`` with the licences that each whole text names or carries.

    Adds n_words, mentions (each place where a phrase's words stand together),
    notices (the stretches that cover ``share`` of a template or more), both
    with their label, first word (from 0) and length in words, and score: the
    largest share of a phrase or template that the text covers.  Columns of
    these names are replaced.  Case, punctuation and line ends don't matter.

    Matches of ``least`` words or more count towards a notice, with up to
    ``gap`` other words between them.  Null and empty texts have no words and
    a score of 0.  Repeated rows are scanned each.  An empty table gives no rows.
    """
    kept = docs.drop(*(c for c in ADDED.names if c != text_col))
    settings = tuple(map(tuple, phrases)), tuple(map(tuple, templates)), least, share, gap

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _shared_scanner(*settings)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(text_col).cast(pa.binary()):
                split = words(text.as_py())
                counts.append(len(split))
                found.append(scanner(split))
            mentions, notices, scores = zip(*found) if found else ((), (), ())
            added = [pa.array(counts, pa.int64()), _places(mentions), _places(notices), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *ADDED.names])

    return kept.mapInArrow(scan, T.StructType([*kept.schema, *ADDED]))


def _places(rows: Sequence[list[tuple[str, int, int]]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    labels, starts, lengths = zip(*(p for row in rows for p in row)) if ends[-1] else ((), (), ())
    fields = [pa.array(labels, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, _PLACE.names))


def licence_labels(places: str) -> Column:
    """The distinct labels of a column of places, in order."""
    return F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"])))
