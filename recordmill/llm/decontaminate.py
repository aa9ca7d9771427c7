"""Find benchmark passages in training documents, with Spark columns only.

The benchmark's word windows form a hash set that is sent to every task: an
array of buckets, found by the hash of a window.  Each document looks up its
own windows there, and those in a filled bucket are compared word by word.
So documents are read once and never shuffled, however common a passage is.
A benchmark too large for one set is dealt into several, each of a bounded
size, and the documents are passed over once for each.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmill.tables import fresh_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Windows in one hash set, and buckets for each of them.
SET_WINDOWS = 100_000
BUCKETS_EACH = 8


def words(text: Column) -> Column:
    """The runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.coalesce(F.split(lower, SEPARATORS), F.array().cast("array<string>")), "")


def _hashed(array: Column) -> Column:
    return F.transform(array, lambda w: F.xxhash64(w))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once a row."""
    return F.transform(F.array(value), use)[0]


def _window_sets(items: DataFrame, id_col: str, text_col: str, window: int) -> tuple[list[Column], list[int], int]:
    """The benchmark's windows as hash sets; the window lengths; the number of buckets in a set."""
    spark = items.sparkSession
    path = fresh_dir(spark, "windows")
    n = F.size("words")
    length = F.least(n, F.lit(window))
    (
        items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
        .where(n > 0)
        .select("item", F.explode(F.transform(F.sequence(F.lit(1), n - length + 1), lambda i: F.slice("words", i, length))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("hash", F.xxhash64(_hashed(F.col("words"))))
        .write.parquet(path := f"{path}/set")
    )
    windows = spark.read.parquet(path)
    lengths = sorted(r[0] for r in windows.select(F.size("words")).distinct().collect())
    count = windows.count()
    n_sets = -(-count // SET_WINDOWS)
    buckets = BUCKETS_EACH * min(count, SET_WINDOWS)
    filled = (
        windows.withColumn("part", F.pmod(F.xxhash64("hash"), F.lit(max(1, n_sets))))
        .groupBy("part", F.pmod("hash", F.lit(max(1, buckets))).alias("bucket"))
        .agg(F.collect_list(F.struct("words", "items")).alias("windows"))
    )
    sets = []
    for part in range(n_sets):
        every = spark.range(buckets).join(filled.where(F.col("part") == part), F.col("id") == F.col("bucket"), "left")
        in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("windows", F.array().cast(filled.schema["windows"].dataType)).alias("windows"))))
        sets.append(every.agg(in_order.getField("windows")).scalar())
    return sets, lengths, buckets


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    share: int = 20,
) -> DataFrame:
    """``docs`` with what they have in common with ``benchmark``.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  Adds n_words; matches (start word from 0, length and items of
    each window found); n_hit, the words inside any match; items, the ids of
    the items found, as text in order; and contaminated, true if at least one
    word in ``share`` is hit.  Columns of these names are replaced.

    Null texts have no words, and items without words match nothing.  Items
    with the same id count once; those with a null id hit words but are not
    named.  Repeated rows stay.  An empty table gives no rows.
    """
    sets, lengths, buckets = _window_sets(benchmark, item_id_col, item_text_col, window)
    longest = max(map(len, docs.columns), default=0)
    held, both = "_sets".ljust(longest + 1, "_"), "_overlap".ljust(longest + 1, "_")  # no caller's columns
    match_type = "array<struct<start:int,length:int,items:array<string>>>"
    none = F.array().cast(match_type)

    def found(doc: Column, hashes: Column, windows: Column, length: int) -> Column:
        """Places where a window of this length stands in a set."""

        def same(i: Column) -> Column:
            bucket = F.pmod(F.xxhash64(F.slice(hashes, i, length)), F.lit(buckets)).cast("int")
            return F.filter(F.get(windows, bucket), lambda w: w["words"] == F.slice(doc, i, length))

        def match(i: Column) -> Column:
            return F.struct((i - 1).alias("start"), F.lit(length).alias("length"), same(i)[0]["items"].alias("items"))

        starts = F.when(F.size(doc) >= length, F.sequence(F.lit(1), F.size(doc) - length + 1))
        return F.coalesce(F.transform(F.filter(starts, lambda i: F.size(same(i)) > 0), match).cast(match_type), none)

    def looked_up(docs: DataFrame, windows: Column | None) -> DataFrame:
        """``docs`` with n_words, and the matches with one set added to those they have."""

        def matches(doc: Column) -> Column:
            if windows is None:
                return none
            in_set = lambda hashes: lambda s: F.concat(*(found(doc, hashes, s, n) for n in lengths))
            # One expression reads the set, so that it is not copied into each row.
            return _with(_hashed(doc), lambda hashes: _with(F.col(held), in_set(hashes)))

        overlap = _with(words(F.col(text_col)), lambda doc: F.struct(F.size(doc).cast("long").alias("n"), matches(doc).alias("new")))
        return (
            docs.withColumn(held, none if windows is None else windows)
            .withColumn(both, overlap)
            .withColumns({"n_words": F.col(f"{both}.n"), "matches": F.concat("matches", f"{both}.new")})
            .drop(held, both)
        )

    marked = docs.withColumn("matches", none)
    path = fresh_dir(docs.sparkSession, "matches")
    for i, windows in enumerate(sets or [None]):
        if i:  # a task holds one set at a time
            marked.write.parquet(f"{path}/{i}")
            marked = docs.sparkSession.read.parquet(f"{path}/{i}")
        marked = looked_up(marked, windows)
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))))
    return marked.withColumns(
        {"n_hit": F.size(hit).cast("long"), "items": F.array_sort(F.array_distinct(F.flatten("matches.items")))}
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def without_matches(marked: DataFrame, text_col: str = "text") -> DataFrame:
    """Marked documents with the words inside matches cut out of their texts; all else stays as it was."""
    hit = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    between = F.split(F.col(text_col), WORDS)
    own = F.array_remove(F.split(F.col(text_col), SEPARATORS.replace(r"\x60", r"\x40\x5B-\x60")), "")
    left = F.transform(own, lambda w, i: F.when(F.array_contains(hit, i), "").otherwise(w))
    rebuilt = F.array_join(F.zip_with(between, left, lambda gap, w: F.concat(gap, F.coalesce(w, F.lit("")))), "")
    return marked.withColumn(text_col, F.when(F.size("matches") > 0, rebuilt).otherwise(F.col(text_col)))
