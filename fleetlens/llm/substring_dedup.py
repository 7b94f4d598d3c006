"""Removes passages that another document already holds, by content-defined chunks.

A gear hash rolls over the bytes of each text.  A chunk begins at the word whose hash is the lowest among
its neighbours, so the cuts follow the content: after an insertion the next chunks are the same again.
From every chunk on, the fewest whole chunks that are long enough for a passage are compared with those of all documents by one digest
over their bytes.  What repeats goes; it stays in the document with the smallest id.  Each passage that goes
thus stands whole in one earlier document, and phrases of several documents never add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import flat, read_table, sliced, span_hashes, word_spans

NEIGHBOURS = 3
MIN_WORDS = 28
_GEAR = np.random.default_rng(77).integers(0, 1 << 16, 256, np.uint16)


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """At each byte the 16-bit gear hash of the 16 bytes up to it, each weighted by a shift of its age."""
    rolled = _GEAR[raw]
    for step in (1, 2, 4, 8):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint16(step))
    return rolled


def chunk_starts(raw: np.ndarray, offsets: np.ndarray, starts: np.ndarray, rows: np.ndarray, neighbours: int) -> np.ndarray:
    """Which words begin a chunk: the first of each row, and those with the lowest hash nearby."""
    # The hash ends with the word's first letter and looks back over the words before it; a word too close
    # to the start of its text for that begins no chunk, and words of other texts are no neighbours.
    own = np.where(starts - offsets[rows] >= 15, gear_hashes(raw)[starts], 1 << 16).astype(np.int64)
    lowest = own < 1 << 16
    for k in range(1, neighbours + 1):
        near = rows[k:] == rows[:-k]
        lowest[k:] &= ~near | (own[k:] < own[:-k])
        lowest[:-k] &= ~near | (own[:-k] <= own[k:])
    return np.flatnonzero(lowest | np.concatenate(([True], rows[1:] != rows[:-1])))


def _ids(docs: DataFrame, id_column: str, text_column: str) -> list[Column]:
    return [F.coalesce(F.col(id_column), F.lit(-(1 << 63))).cast("long").alias("_id"), F.hash(text_column).alias("_version")]


def passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             min_words: int = MIN_WORDS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """From each chunk of every text on, the fewest whole chunks with at least ``min_words`` words: document, byte span and digest."""
    names = ["_id", "_version", "start", "stop", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text_column):
            raw, offsets = flat(batch.column(2))
            starts, ends, rows = word_spans(raw, offsets)
            if not len(starts):
                continue
            first = chunk_starts(raw, offsets, starts, rows, neighbours)
            last = np.append(first[1:], len(starts)) - 1
            end = np.searchsorted(last, first + min_words - 1)
            whole = end < len(last)
            whole[whole] = rows[first[whole]] == rows[first[end[whole]]]
            first, last = first[whole], last[end[whole]]
            row = rows[first]
            columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                       pa.array((starts[first] - offsets[row]).astype(np.int32)), pa.array((ends[last] - offsets[row]).astype(np.int32)),
                       pa.array(span_hashes(raw, starts[first], ends[last]).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(*_ids(docs, id_column, text_column), text_column).mapInArrow(run, "_id long, _version int, start int, stop int, digest long")


def cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the given byte spans, and these spans, joined where they overlap or only white space parts them."""
    raw, gone = text.encode(), []
    for start, stop in sorted(spans):
        if gone and not raw[gone[-1][1]:start].strip(b" \t\n\r\x0b\x0c"):
            gone[-1] = gone[-1][0], max(gone[-1][1], stop)
        else:
            gone.append((start, stop))
    kept, at = [], 0
    for a, b in gone:
        kept.append(raw[at:a])
        at = b
    return b"".join([*kept, raw[at:]]).decode(), gone


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             min_words: int = MIN_WORDS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``removed``, the byte spans cut from the old text.

    A passage is a run of whole chunks with at least ``min_words`` words that also stands, byte for byte, in a document with a
    smaller id.  The chunks at a passage's ends belong partly to the text around it and stay, so a
    repeated passage needs about twenty words more than ``min_words`` to be found for certain.  Null texts
    stay null, texts without words stay as they are.  Documents with a null id share one id, the smallest;
    rows that repeat an id are not compared with one another.  An existing column ``removed`` is replaced.
    """
    every = passages(docs, id_column, text_column, min_words, neighbours)
    shared = (every.groupBy("digest").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
              .where("_first < _last").select("digest", "_first"))
    again = every.join(shared, "digest").where("_id > _first")
    # Rows that repeat an id and its text bring the same spans again.
    spans = again.groupBy("_id", "_version").agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))

    @F.arrow_udf("struct<text: string, removed: array<struct<start: int, stop: int>>>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            kept, gone = cut(text or "", [(s["start"], s["stop"]) for s in own or ()])
            out.append({"text": kept, "removed": [{"start": a, "stop": b} for a, b in gone]})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))

    # A filter on the new text would otherwise cut it a second time, in further Python processes.
    without = without.asNondeterministic()
    columns = [c for c in docs.columns if c != "removed"]
    keyed = docs.select(F.struct(*columns).alias("_row"), *_ids(docs, id_column, text_column))
    hit, text = F.col("_spans").isNotNull(), F.col("_row")[text_column]
    found = keyed.join(spans, ["_id", "_version"], "left").withColumn("_new", without(F.when(hit, text), F.col("_spans")))
    kept = F.when(hit, F.col("_new.text")).otherwise(text).alias(text_column)
    return found.select(*[kept if c == text_column else F.col("_row")[c].alias(c) for c in columns], F.col("_new.removed").alias("removed"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages cut out that a document with a smaller id holds too."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
