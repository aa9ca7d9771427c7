"""Group the spelling variants of a corpus: each word with the more common word it was probably meant to be.

Two words are near if one edit (a character put in, left out or replaced) turns
one into the other.  To find near words without comparing all, letters are
hashed to a few symbols, which shortens the list of possible edits: a reduced
word has only some ten neighbours for each of its letters.  All these
neighbours are generated and joined with the reduced vocabulary, and the pairs
found are checked on the words as written.

Most neighbours are no word's reduced form.  A bitmap of the reduced
vocabulary, of bounded size, keeps them from being shuffled; where it is too
small to tell, more of them travel and the result stays the same.

All joins are merge joins: Spark takes a compressed vocabulary for small enough
to broadcast, but unpacked it would fill the driver's memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmill.tables import fresh_dir

# Runs of the letters a-z and U+00C0 to U+00FF in lower-cased UTF-8.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
SYMBOLS = 6
# Different words that a task counts before it passes the counts on.
COUNTED = 250_000
# The bitmap takes 2 MB for a million words, and 16 MB at most.
MOST_BITS = 27
_BASE = 0x9E3779B97F4A7C15


def _counted(shortest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def held() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) >= shortest]
            words, numbers = zip(*kept) if kept else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or b"").lower()))
                if len(counts) > COUNTED:
                    yield held()
                    counts.clear()
        yield held()

    return count


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = 5) -> DataFrame:
    """(word, n) of all words of ``shortest`` characters or more in whole texts, A-Z lower-cased."""
    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(_counted(shortest), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.char_length("word") >= shortest)


def _sums(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length: the symbols, their place values, and the running sums of both multiplied."""
    points = np.array(words).view(np.uint32).reshape(len(words), -1)
    symbols = points.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    power = np.cumprod(np.append(np.uint64(1), np.full(points.shape[1], _BASE, np.uint64)))
    sums = np.zeros((len(words), points.shape[1] + 1), np.uint64)
    np.cumsum(symbols * power[:-1], axis=1, out=sums[:, 1:])
    return symbols, power, sums


def reduced(words: list[str]) -> np.ndarray:
    """A 64-bit number for the reduced form of each of some words of one length."""
    return _sums(words)[2][:, -1]


def neighbours(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All reduced forms at most one edit from that of each word, each once: positions in ``words``, and numbers."""
    symbols, power, sums = _sums(words)
    length = symbols.shape[1]
    before, after, whole = sums[:, :-1], sums[:, 1:], sums[:, -1:]
    back = np.uint64(pow(_BASE, -1, 2**64))
    found = [whole, before + (whole - after) * back]
    for s in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        found.append(whole + (s - symbols) * power[:length])
        found.append(sums + s * power + (whole - sums) * np.uint64(_BASE))
    keys = np.sort(np.concatenate(found, axis=1), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new]


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """The place of each number in a bitmap of two to the ``bits``."""
    return (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)


def _same_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows in pieces whose words have one length and some million neighbours at most."""
    words = batch.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, (1 << 20) // (int(length) * 2 * SYMBOLS))
        for i in range(0, len(at), step):
            piece = batch.take(pa.array(at[i : i + step]))
            yield piece, piece.column("word").to_pylist()


def _with_reduced(bits: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in _same_length(batch):
                keys = reduced(words)
                added = [pa.array(keys.view(np.int64)), pa.array(_slots(keys, bits).astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=["word", "n", "key", "slot"])

    return add


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for each two of the distinct ``words`` (word, n) that are one edit apart, both ways."""
    spark = words.sparkSession
    path = fresh_dir(spark, "near-words")
    bits = min(MOST_BITS, max(10, (16 * words.count()).bit_length()))
    words.select("word", "n").mapInArrow(_with_reduced(bits), "word string, n long, key long, slot long").write.parquet(f"{path}/reduced")
    vocabulary = spark.read.parquet(f"{path}/reduced")
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS INT))")
    used = vocabulary.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[used.column("at").to_numpy()] = used.column("bits").to_numpy()
    shared = spark.sparkContext.broadcast(bitmap.view(np.uint64))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in _same_length(batch):
                at, keys = neighbours(words)
                slot = _slots(keys, bits)
                used = shared.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
                yield pa.RecordBatch.from_arrays([rows.column("word").take(pa.array(at[used])), pa.array(keys[used].view(np.int64))], names=["word", "key"])

    asked = vocabulary.select("word").mapInArrow(generate, "word string, key long")
    known = vocabulary.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return asked.join(known.hint("merge"), "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _followed(forms: DataFrame, path: str) -> DataFrame:
    """(word, root): the last word reached from each word of ``forms`` (word, form).

    Each turn doubles how far a word has been followed, and a form is at least
    twice as common as its word, so a handful of turns will do.
    """
    spark = forms.sparkSession
    roots, turn = forms.toDF("word", "root"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")).write.parquet(
            f"{path}/roots-{turn}"
        )
        found = spark.read.parquet(f"{path}/roots-{turn}")
        roots, turn = found.select("word", "root"), turn + 1
        if found.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word that occurs ``least`` times or more in ``docs``.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF with
    ``shortest`` characters or more; only A-Z are lower-cased.  ``n`` counts its
    places and ``n_near`` the words one edit away.  Its form is the most common
    of these (of equally common ones, the first in code-point order) if that is
    at least ``times`` as common, else null; ``form_n`` is the form's count.
    ``root`` is where the forms lead from word to word: the word itself if it
    has none.

    Null and empty texts have no words, and rows that repeat count each.  All
    columns but the text are ignored.  An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as common as its word")
    spark = docs.sparkSession
    path = fresh_dir(spark, "spelling")
    word_counts(docs, text_col, shortest).where(F.col("n") >= least).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    first: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    common = -F.col("first.less") >= times * F.col("n")
    words.join(near.hint("merge"), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("first.near")).alias("form"),
        F.when(common, -F.col("first.less")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = _followed(forms.where("form is not null").select("word", "form"), path)
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
