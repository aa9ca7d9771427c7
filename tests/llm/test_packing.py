"""Packed sequences and token matrices give back every document's ids."""

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordmill.llm.packing import balance, pack_documents, sequence_sizes
from recordmill.llm.token_matrix import RoomTree, token_matrix
from recordmill.llm.tokens import WordEncoder, tokenizer_path

TEXTS = [
    None,
    "",
    "  two  spaces\n\nand\tlines ",
    "It's <|endoftext|> don't! 12 345",
    "Café Été ß 你好 \U0001f600​ x",
    "word " * 5000,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i < 7 else 6, t, "a column of its own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").coalesce(1)


def expected(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pieces_join_to_whole_documents_without_padding(docs):
    parts, rows = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, max_tokens=256).collect():
        assert len(r.ids) == 4 * r.length
        parts[r.doc_id].append((r.start, list(np.frombuffer(r.ids, "<u4")), r.doc_tokens))
        rows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS[:6]):
        got = [x for _, ids, _ in sorted(parts[i]) for x in ids]
        assert got == expected(text)
        assert {n for _, _, n in parts[i]} == {len(got)}
    assert sorted(x for _, ids, _ in parts[6] for x in ids) == sorted(2 * expected("same text"))
    for pieces in rows.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end == 256 or end & (end - 1) == 0


def test_costs_of_sequences_are_close():
    lengths = list(np.random.default_rng(1).integers(1, 900, 500).tolist())
    pieces = balance(lengths, 2048, 1 / 12288)
    cost = defaultdict(float)
    for _, _, n, seq, _ in pieces:
        cost[seq] += n + n * n / 12288
    full = [cost[s] for s in range(sum(lengths) // 2048)]
    assert max(full) < 1.05 * min(full)
    assert sum(sequence_sizes(sum(lengths), 2048)) == sum(lengths)


def test_matrix_rows_give_back_documents(docs):
    parts = defaultdict(list)
    for r in token_matrix(docs, width=64, pad_id=9).collect():
        ids, places = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        ends = r.cu_seqlens
        assert len(ids) == len(places) == 64 and ends[0] == 0 and len(ends) == len(r.doc_ids) + 1
        assert (ids[ends[-1] :] == 9).all()
        for doc, start, a, b in zip(r.doc_ids, r.starts, ends, ends[1:]):
            parts[doc].append((start, list(ids[a:b])))
            assert list(places[a:b]) == list(range(b - a))
    for i, text in enumerate(TEXTS[:6]):
        assert [x for _, ids in sorted(parts[i]) for x in ids] == expected(text)


def test_room_tree_finds_the_least_room_that_is_enough():
    rng, tree, held = np.random.default_rng(2), RoomTree(64), []
    for row in range(500):
        room, need = int(rng.integers(1, 65)), int(rng.integers(1, 65))
        tree.put(room, row)
        held.append(room)
        enough = sorted(x for x in held if x >= need)
        found = tree.take(need)
        assert (found[0] if found else None) == (enough[0] if enough else None)
        if found:
            held.remove(found[0])


def test_empty_table_gives_no_rows(docs):
    assert pack_documents(docs.limit(0)).count() == 0
    assert token_matrix(docs.limit(0)).count() == 0


def test_new_words_reach_the_tokenizer_together():
    encode = WordEncoder(tokenizer_path())
    tokenizer, given = encode.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encode.tokenizer = Recorder()
    # Made-up words, some with marks, digits, accents or capitals.
    words = ["".join(p) for p in product("bdfg", "aeiou", "lmnrst", "aeiou")]
    texts = [" ".join(words), "Don't stop: naïve B2B words, " + " ".join(words[::-1]), "", None]
    got = [ids.tolist() for ids in encode(pa.array(texts))]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(given) < len(words) / 10
