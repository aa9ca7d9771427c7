"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the same columns; the last returns the packed pieces.  ``run`` writes the
result of each stage as Parquet, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.decontaminate import mark_contamination
from recordmill.llm.jobs import GOOD
from recordmill.llm.packing import pack_documents
from recordmill.llm.quality import fit_quality, score_quality
from recordmill.llm.repeats import remove_repeats
from recordmill.llm.simhash import near_duplicates
from recordmill.tables import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that trees fitted to the labels don't reject; a null text is scored as an empty one."""
    trees = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, trees, score_col="_score").where(F.col("_score") >= GOOD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Rows with the same id stay or go together; those with a null id stay.
    """
    groups = near_duplicates(docs, shingle=3, distance=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages of over 50 words that occur more than once; null texts stay null."""
    left = remove_repeats(docs, min_words=51, whole_characters=True)
    text = F.col("kept").cast("string")
    return left.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words stand in benchmark passages."""
    marked = mark_contamination(docs, read_table(spark, tables_dir, "benchmark"), window=13, share=20)
    return marked.where(~F.col("contaminated")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens."""
    return pack_documents(docs, max_tokens=2048)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of what all stages keep of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    path = fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
