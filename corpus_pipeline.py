"""Prepares a corpus for training: clean, remove repeats within and between documents, pack into sequences.

``STAGES`` lists the steps.  Each takes (spark, documents, folder of tables) and works on all that the one
before it kept.  :func:`run` stores every step's result in the shared scratch folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.jaccard_join import similar_documents
from fleetlens.llm.line_dedup import remove_repeated_blocks
from fleetlens.llm.packing import packed_documents
from fleetlens.llm.quality_rules import judged
from fleetlens.llm.substring_dedup import remove_repeated_passages
from fleetlens.llm.texts import read_table
from fleetlens.session import scratch_path


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, and all columns of the document in one, where no operator's result can clash with them."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))


def _together(rows: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The columns of the documents, with a new text and its length; documents without a word left go."""
    new = {"text": F.col(text).alias("text"), "n_chars": F.char_length(text).cast("long").alias("n_chars")}
    return rows.where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(*[new.get(c, F.col("_document")[c].alias(c)) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes failed lines out and rejects documents that are too short, repeat themselves or lose too much."""
    return _together(judged(_apart(docs)).where("kept"), docs.columns, "clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out blocks of lines that a document with a smaller id holds."""
    return _together(remove_repeated_blocks(_apart(docs)), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group that shares four fifths of its five-word shingles.

    Of rows with the same id and text one stays.  Rows without an id are compared by their text alone.
    """
    others = similar_documents(spark, docs, percent=80, k=5).where("doc_id != component_id").select("doc_id").distinct()
    columns = docs.columns
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.withColumn("_digest", F.sha2("text", 256)).dropDuplicates(["doc_id", "_digest"])
    return docs.join(others, "doc_id", "left_anti").select(*columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out long passages that a document with a smaller id holds."""
    return _together(remove_repeated_passages(_apart(docs)), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document in training sequences."""
    return packed_documents(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("substring dedup", substring_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; returns where each piece of them is packed."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
