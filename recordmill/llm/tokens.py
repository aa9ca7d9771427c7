"""Whole texts to token ids, inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Words after which a process begins a new store; it keeps the one before until the next is full.
WORD_CACHE = 200_000
# New words of plain letters that the tokenizer gets as one text.
WORDS_AT_ONCE = 1000
# Text that is encoded at a time.
TEXT_BYTES = 1 << 20
# Marks at the end of a word are tokens of their own.
END_MARKS = r"([\pL\pN])([!#$%&*,.:;?]+)(\s|$)"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and joins neither words nor words and marks.

    Such a tokenizer gives a text the ids of its space-separated words in
    order.  So the different words of many texts are found first, new ones are
    encoded, and the rest is copying ids.  Words that don't turn up again are
    forgotten in time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Which tokens end a word, if the vocabulary tells.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.ends_word = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each of some different words, from the tokenizer.

        It takes about as long for a short text as for a word.  So words of plain
        letters are joined, and cut apart again after the tokens that end a word.
        """
        found = {}
        plain = [w for w in words if w.isascii() and w.isalpha()] if len(self.ends_word) else []
        if plain:
            texts = [" ".join(plain[i : i + WORDS_AT_ONCE]) for i in range(0, len(plain), WORDS_AT_ONCE)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(plain):
                joined = ids.tobytes()
                found = dict(zip(plain, (joined[a:b] for a, b in pairwise([0, *ends.tolist()]))))
        rest = [w for w in words if w not in found]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        found.update((w, array("I", e.ids).tobytes()) for w, e in zip(rest, encoded))
        return found

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each of some different words."""
        if len(self.recent) > WORD_CACHE:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = self.encode([words[i] for i in missing if words[i] not in self.older])
        for i in missing:
            word = words[i]
            found[i] = self.recent[word] = new[word] if word in new else self.older[word]
        return found

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), END_MARKS, r"\1 \2 ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.ascii_lower(texts)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        ids = self.words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        word = coded.indices.to_numpy()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, length = np.cumsum(lengths) - lengths, lengths[word]
        ends = np.cumsum(length)
        # Where each token of the texts stands among those of the different words.
        places = np.repeat(starts[word] - ends + length, length) + np.arange(length.sum())
        tokens = np.frombuffer(b"".join(ids), np.uint32)[places]
        return np.split(tokens, np.append(0, ends)[split.offsets.to_numpy()][1:-1]) if len(texts) else []


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that words stay known."""
    return WordEncoder(path)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about TEXT_BYTES together, or a single longer one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, TEXT_BYTES + (ends[start - 1] if start else 0), "right")))
        yield batch.slice(start, end - start)
        start = end


def encoded_documents(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, block_tokens: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Blocks of (document ids, token ids with ``end_id`` last), each of about ``block_tokens``."""
    encode = shared_encoder(path)
    keys, ids, held = [], [], 0
    for batch in batches:
        for rows in _pieces(batch):
            new = [np.append(tokens, np.uint32(end_id)) for tokens in encode(rows.column(1))]
            keys.append(rows.column(0))
            ids += new
            held += sum(map(len, new))
            if held >= block_tokens:
                yield pa.concat_arrays(keys), ids
                keys, ids, held = [], [], 0
    if keys:
        yield pa.concat_arrays(keys), ids
    pa.default_memory_pool().release_unused()  # the process stays for tasks of other stages
