"""The corpus jobs: each applies one operator to whole tables.

A job takes (spark, tables_dir), the folder of Parquet tables, and returns
small columns (counts, places, digests) from which a run can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.decontaminate import mark_contamination
from recordmill.llm.embeddings import near_vectors
from recordmill.llm.language import fit_language, predict_language
from recordmill.llm.licences import licence_labels, scan_licences
from recordmill.llm.packing import pack_documents
from recordmill.llm.quality import fit_quality, score_quality
from recordmill.llm.repeats import remove_repeats
from recordmill.llm.shards import assign_shards
from recordmill.llm.simhash import near_duplicates
from recordmill.llm.token_matrix import token_matrix
from recordmill.llm.warc import read_warc, write_warc
from recordmill.llm.whitening import fit_whitening, whiten
from recordmill.tables import read_table


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text; fold 0 for null."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as padded rows of token ids, with segment ends and positions."""
    return token_matrix(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes with all passages of 400 bytes that occur twice, and a digest of the rest."""
    left = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), min_length=400)
    digest = F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), digest.alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the first document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in 13-word passages of benchmark items, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, tables_dir, "benchmark"), window=13, share=20)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated"
    )


# Documents scored lower are of poor quality.
GOOD = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of each document, learned from labels outside fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    predicted = (F.col("score") >= GOOD).cast("int").alias("predicted")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", predicted)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from those outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language(docs.where(fold("doc_id", 4) != 2).select("text", "lang"))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes, split by length and script.

    Both follow from the text, so that copies stay together whatever their source.
    """
    docs = read_table(spark, tables_dir, "documents")
    by = {"length": F.octet_length("text"), "bytes a character": F.try_divide(F.octet_length("text"), F.char_length("text"))}
    placed = assign_shards(docs, by, shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, with the digests of what was read."""
    records = read_warc(write_warc(read_table(spark, tables_dir, "pages"), least=100))
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each embedding, how many others have a cosine of 0.95 or more with it, and the first of its group."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the eight leading components of all embeddings, scaled to unit variance.

    A deviation that doesn't fit 64 bits is null.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    placed = whiten(vectors, fit_whitening(vectors)).select("*", F.explode("components").alias("found"))
    deviation = F.col("deviation").try_cast("long").alias("deviation")
    return placed.select("vec_id", "found.component", "n", deviation, "found.whitened", "found.explained", "identity_error")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or carries a notice of."""
    found = scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    starts = F.transform("mentions", lambda m: m["start"])
    base, carried = licence_labels("mentions"), licence_labels("notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, carried)), ",").alias("labels"),
        "score",
    )
