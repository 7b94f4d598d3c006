"""Draws documents that read like a target: importance resampling by hashed n-gram features.

The runs of one to three words of all texts are counted in a fixed number of hash buckets, once for the
corpus and once for the target.  The logarithm of the ratio of both shares is a bucket's gain, and the gains of
a document's features add up to its weight.  With a random term from a hash of its id, the highest
scores are a draw without replacement in proportion to the weights.

Words and n-grams are handled as dictionary indices of Arrow arrays: a word's successor stands one index
further, so shifted indices form the n-grams, and each distinct one gets its checksum once.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import flat, lower_ascii, read_table, sliced
from fleetlens.session import scratch_path

BUCKETS = 10_000
LONGEST_RUN = 3
PERCENT = 5
MIN_WORDS = 20
SEED = 42
#: What stands between words, once A-Z are in lower case.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SLICE_BYTES = 8 << 20
_STEP_BYTES = 32


@functools.cache
def _zero_steps() -> np.ndarray:
    """For each power of two of zero bytes and each byte of a CRC-32 register, what that byte becomes behind the zeros."""
    one = np.zeros((4, 256), np.uint32)
    for place in range(4):
        for value in range(256):
            register = value << (8 * place)
            for _ in range(8):
                register = register >> 1 ^ (0xEDB88320 if register & 1 else 0)
            one[place, value] = register
    steps = [one]
    for _ in range(_STEP_BYTES - 1):
        steps.append(_through(steps[-1], steps[-1].ravel()).reshape(4, 256))
    return np.stack(steps)


def _through(step: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return (step[0][registers & 255] ^ step[1][registers >> 8 & 255] ^ step[2][registers >> 16 & 255] ^ step[3][registers >> 24])


def joined_crc(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings put together, from that of each and the size of the right one."""
    shifted = left.copy()
    for power in range(int(right_sizes.max(initial=0)).bit_length()):
        moved = np.flatnonzero(right_sizes >> power & 1)
        shifted[moved] = _through(_zero_steps()[power], shifted[moved])
    return shifted ^ right


def feature_buckets(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Number of words of each row, and for runs of one, two and three words the bucket and the row of each."""
    # Arrow's own lower case misreads part of a column whose texts do not start at the first byte of its buffer.
    raw, ends = flat(column)
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(ends), pa.py_buffer(lower_ascii(raw)))
    words = pc.split_pattern_regex(texts, GAPS)
    rows, words = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
    full = pc.greater(pc.binary_length(words), 0)
    rows, words = rows[full.to_numpy(zero_copy_only=False)].astype(np.int64), words.filter(full).dictionary_encode()
    distinct = words.dictionary.cast(pa.large_binary())
    own = words.indices.to_numpy().astype(np.int64)
    sizes = pc.binary_length(distinct).to_numpy().astype(np.int64)
    crc = np.fromiter(map(zlib.crc32, distinct.to_pylist()), np.uint32, len(distinct))
    # A blank and the word behind it are what the next word adds to a run.
    blank = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    more, more_sizes = joined_crc(blank, crc, sizes), sizes + 1
    runs, run_crc, found = own, crc, [(crc[own] % buckets, rows)]
    for length in range(2, LONGEST_RUN + 1):
        together = rows[length - 1:] == rows[:len(rows) - length + 1]
        # Runs and rows keep one entry per starting word; those cut off by the end of their row stay unused.
        left, right = runs[:len(together)][together], own[length - 1:][together]
        pairs = pa.array(left * max(len(crc), 1) + right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        left, right = keys // max(len(crc), 1), keys % max(len(crc), 1)
        run_crc = joined_crc(run_crc[left], more[right], more_sizes[right])
        indices = pairs.indices.to_numpy().astype(np.int64)
        found.append((run_crc[indices] % buckets, rows[:len(together)][together]))
        runs = np.zeros(len(together), np.int64)
        runs[together] = indices
    return np.bincount(rows, minlength=len(column)), found


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in sliced(batches, text_column, _SLICE_BYTES):
            for hashed, _ in feature_buckets(batch.column(0), buckets)[1]:
                counts += np.bincount(hashed, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    sums = texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, with one feature more in each bucket."""
    buckets = len(corpus)
    ratio = (target + 1).astype(np.float64) * float(corpus.sum() + buckets) / ((corpus + 1).astype(np.float64) * float(target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, of every row."""
    table = pa.array(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text_column, _SLICE_BYTES):
            words, found = feature_buckets(batch.column(1), len(table))
            features, weights = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for hashed, rows in found:
                heads = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))[:len(rows)])
                if len(heads):
                    weights[rows[heads]] += np.add.reduceat(table.take(pa.array(hashed)).to_numpy(), heads)
                features += np.bincount(rows, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words.astype(np.int64), features, weights))],
                                             [id_column, "n_words", "n_features", "weight"])

    return docs.select(F.col(id_column).cast("long").alias(id_column), text_column).mapInArrow(run, f"`{id_column}` long, n_words long, n_features long, weight long")


def ranked(spark: SparkSession, rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank`` from 1 in the given order, numbered range by range so that no task sorts them all."""
    path = scratch_path(spark, "ordered")
    # The lower 33 bits of the generated id are the place within the range, the upper ones its number.
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    sizes = ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect()
    before, offsets = 0, []
    for part, n in sizes:
        offsets.append((part, before))
        before += n
    starts = spark.createDataFrame(offsets, "_range long, _before long")
    return (ordered.join(F.broadcast(starts), "_range").withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_range", "_before", "_at"))


def resampled(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
              seed: int = SEED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, ``n_features``, ``weight``, ``score`` and, for those drawn, ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn; equal scores go to the smaller id.  A text that is null or without
    words has no features and the weight 0.  A null id is hashed as an empty one and comes last among equals; rows that repeat an id are drawn
    each on their own.  Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    path = scratch_path(spark, "weighted")
    (weighted(docs, gains, id_column, text_column).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).write.parquet(path))
    rows = spark.read.parquet(path)
    enough = F.col("n_words") >= min_words
    drawn = rows.where(enough).count() * percent // 100
    placed = ranked(spark, rows.where(enough), [F.desc("score"), F.asc_nulls_last(id_column)])
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    columns = [id_column, "n_features", "weight", "score"]
    return placed.select(*columns, rank).unionByName(rows.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the twentieth of the documents that reads most like the benchmark's texts."""
    return resampled(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
