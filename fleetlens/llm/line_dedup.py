"""Removes blocks of lines that an earlier document already holds.

A block is two lines or more with words, and any blank lines between them.  Every line begins a chunk, which
ends with the next line that has words, so each repeated block is a run of repeated chunks from its first
line to its last, whatever surrounds it.  Chunks whose rolling hash stands in more than one document are
compared byte by byte; they stay in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import flat, hash_marks, is_marked, read_table, sliced, span_hashes


def line_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", marks: np.ndarray | None = None) -> DataFrame:
    """Every line with a word and the next such line: document, first line, number of lines, text and its digest.

    Blank lines between the two belong to the chunk.  Line breaks are ``\\n``.  With the ``marks`` of
    some digests only their chunks are returned, and perhaps some others; without, the texts are null.
    """
    names = ["_id", "_version", "first", "lines", "chunk", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text_column):
            raw, offsets = flat(batch.column(2))
            # Every row has one line more than line breaks.
            breaks = np.flatnonzero(raw == 10)
            starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
            ends = np.sort(np.concatenate((offsets[1:], breaks)), kind="stable")
            counts = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
            rows = np.repeat(np.arange(len(batch)), counts)
            words = np.concatenate(([0], np.cumsum((raw != 32) & ((raw < 9) | (raw > 13)))))
            full = np.flatnonzero(words[ends] > words[starts])
            following = rows[full[1:]] == rows[full[:-1]]
            first, last = full[:-1][following], full[1:][following]
            digests = span_hashes(raw, starts[first], ends[last])
            chunks = pa.nulls(len(first), pa.binary())
            if marks is not None:
                keep = is_marked(marks, digests)
                first, last, digests, data = first[keep], last[keep], digests[keep], raw.tobytes()
                chunks = pa.array([data[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())], pa.binary())
            own = pa.array(rows[first])
            number = first - (np.cumsum(counts) - counts)[rows[first]]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(number.astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
                                              chunks, pa.array(digests.view(np.int64))], names)

    rows = docs.select(F.coalesce(F.col(id_column), F.lit(-(1 << 63))).cast("long").alias("_id"), F.hash(text_column).alias("_version"), text_column)
    return rows.mapInArrow(run, "_id long, _version int, first int, lines int, chunk binary, digest long")


def remove_repeated_blocks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the repeated blocks of lines, and ``removed_lines``, the numbers of the lines taken out.

    Single repeated lines, blank lines around a block and repeats within one document stay.  Null texts stay null.  Documents with
    a null id share one id, the smallest; rows that repeat an id are not compared with one another.  If two
    different chunks ever had one digest, both would stay.  An existing column ``removed_lines`` is replaced.
    """
    # Texts are read out and shuffled only for digests that stand in several documents.
    several = (line_chunks(docs, id_column, text_column).groupBy("digest").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
               .where("_first < _last"))
    chunks = line_chunks(docs, id_column, text_column, hash_marks(several, F.col("digest")))
    # Grouping by the text itself is the byte comparison: a digest with one text stands for equal chunks.
    texts = chunks.groupBy("digest", "chunk").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    same = (texts.groupBy("digest").agg(F.count(F.lit(1)).alias("_texts"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
            .where("_texts = 1 and _first < _last").select("digest", "_first"))
    again = chunks.drop("chunk").join(same, "digest").where("_id > _first")
    gone = (again.select("_id", "_version", F.explode(F.sequence("first", F.col("first") + F.col("lines") - 1)).alias("_line"))
            .groupBy("_id", "_version").agg(F.sort_array(F.collect_set("_line")).alias("_gone")))
    columns = [c for c in docs.columns if c != "removed_lines"]
    keyed = docs.select(F.struct(*columns).alias("_row"), F.coalesce(F.col(id_column), F.lit(-(1 << 63))).cast("long").alias("_id"), F.hash(text_column).alias("_version"))
    text = F.col("_row")[text_column]
    left = keyed.join(gone, ["_id", "_version"], "left").withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(text, "\n")))
    # A set difference of line numbers looks each one up once, however many lines go.
    rest = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    kept = F.when(F.col("_gone").isNull(), text).otherwise(F.array_join(F.transform(rest, lambda i: F.get("_lines", i)), "\n")).alias(text_column)
    none = F.array().cast("array<int>")
    return left.select(*[kept if c == text_column else F.col("_row")[c].alias(c) for c in columns], F.coalesce("_gone", none).alias("removed_lines"))


def repeated_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that a document with a smaller id holds too."""
    return remove_repeated_blocks(read_table(spark, folder, "documents").select("doc_id", "text"))
