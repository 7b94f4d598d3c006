"""Groups documents whose 64-bit SimHash fingerprints differ in few bits.

Two fingerprints that differ in at most two bits share at least six of their eight bytes, each in its
place.  An inverted index lists the fingerprints by the bytes at their places, four at a time, so that every such pair stands in one list
together.  For each pair of a list the shared bytes are counted; only pairs that reach the
minimum are compared bit by bit.

The pairs of a long list are too many.  There every fingerprint is filed under itself and under
each value one bit away from it instead: two that differ in at most two bits meet under one of these, and any two that meet
differ in no more, so each only needs a link to the first one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.texts import flat, lower_ascii, read_table, sliced, word_spans
from fleetlens.session import scratch_path

SHINGLE_WORDS = 3
SEED = 42
PLACES = 8
MOST_BITS = 2
#: Bytes that are filed together.  Any six places hold at least two of these quarters whole.
QUARTERS = [(0, 1), (2, 3), (4, 5), (6, 7)]
LONG_LIST = 64


def simhashes(column: pa.Array, k: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of every text: each bit is the majority of that bit in the hashes of all its shingles.

    Words are lower-cased in A-Z only.  A text with fewer than ``k`` words has its whole sequence as one shingle, one without words the fingerprint zero.
    """
    raw, offsets = flat(column)
    raw = lower_ascii(raw)
    starts, ends, rows = word_spans(raw, offsets)
    prints = np.zeros(len(column), np.uint64)
    if not len(starts):
        return prints
    # All words in a row with one blank after each: a shingle is a slice of these bytes.
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    begins = stops - sizes
    spaced = np.append(raw, np.uint8(32))[np.arange(stops[-1]) + np.repeat(starts - begins, sizes)]
    spaced[stops - 1] = 32
    text = spaced.tobytes()
    counts = np.bincount(rows, minlength=len(column))
    place = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    left = counts[rows] - place
    first = np.flatnonzero((left >= k) | (place == 0))
    last = first + np.minimum(left[first], k) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begins[first].tolist(), (stops[last] - 1).tolist())), np.uint64, len(first))
    owner = rows[first]
    heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    n = np.diff(np.append(heads, len(owner)))
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), heads)
        prints[owner[heads]] |= (2 * ones.astype(np.int64) > n).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprinted(docs: DataFrame, k: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``simhash``, its fingerprint as a long, of every row; other columns are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text_column):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(simhashes(batch.column(1), k).view(np.int64))], [id_column, "simhash"])

    return docs.select(F.col(id_column).cast("long").alias(id_column), text_column).mapInArrow(run, f"`{id_column}` long, simhash long")


def _byte(value: Column, place: int) -> Column:
    return F.shiftrightunsigned(value, 8 * place).bitwiseAND(F.lit(255))


def _postings(prints: DataFrame) -> DataFrame:
    """Every fingerprint under each two quarters of its bytes: ``places`` names them, ``shared`` holds their bytes."""
    entries = []
    for n, pair in enumerate(combinations(QUARTERS, 2)):
        kept = sum(255 << (8 * place) for quarter in pair for place in quarter)
        kept -= (kept >> 63) << 64
        entries.append(F.struct(F.lit(n).alias("places"), F.col("simhash").bitwiseAND(F.lit(kept)).alias("shared")))
    return prints.select("simhash", F.inline(F.array(*entries)))


def near_fingerprints(spark: SparkSession, prints: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a`` < ``b`` that join all distinct values of ``simhash`` with at most two differing bits.

    Lists of up to ``long_list`` fingerprints give all their links.  From longer ones, each fingerprint
    has at least one path over such links to every other that is as near.
    """
    stored = scratch_path(spark, "postings")
    _postings(prints.select("simhash").distinct()).write.parquet(stored)
    postings = spark.read.parquet(stored)
    sizes = postings.groupBy("places", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    short = postings.join(sizes.where(F.col("n") <= long_list).select("places", "shared"), ["places", "shared"])
    x, y = F.col("x.simhash"), F.col("y.simhash")
    tally = sum(((_byte(x, i) == _byte(y, i)).cast("int") for i in range(PLACES)), F.lit(0))
    met = ((F.col("x.places") == F.col("y.places")) & (F.col("x.shared") == F.col("y.shared")) & (x < y)
           & (tally >= PLACES - MOST_BITS) & (F.bit_count(x.bitwiseXOR(y)) <= MOST_BITS))
    links = short.alias("x").join(short.alias("y"), met).select(x.alias("a"), y.alias("b"))

    crowded = postings.join(sizes.where(F.col("n") > long_list).select("places", "shared"), ["places", "shared"]).select("simhash").distinct()
    flips = [F.col("simhash").bitwiseXOR(F.lit((1 << bit) - ((bit == 63) << 64))) for bit in range(64)]
    around = crowded.select("simhash", F.explode(F.array("simhash", *flips)).alias("code"))
    first = around.groupBy("code").agg(F.min("simhash").alias("a"), F.max("simhash").alias("last")).where("a < last").select("code", "a")
    stars = around.join(first, "code").where("a < simhash").select("a", F.col("simhash").alias("b"))
    return links.unionByName(stars).distinct()


def near_copies(spark: SparkSession, docs: DataFrame, k: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id it reaches over near fingerprints.

    Texts that are null or without words have the fingerprint zero and are linked like others.  Rows with one id count
    as one document; a row with a null id is linked with nothing and has a null component.
    """
    path = scratch_path(spark, "simhashes")
    fingerprinted(docs, k, id_column, text_column).withColumnRenamed(id_column, "_id").write.parquet(path)
    prints = spark.read.parquet(path)
    classes = prints.where("_id is not null").groupBy("simhash").agg(F.min("_id").alias("rep"))
    links = near_fingerprints(spark, classes)
    rep = lambda side: classes.select(F.col("simhash").alias(side), F.col("rep").alias(f"rep_{side}"))
    links = links.join(rep("a"), "a").join(rep("b"), "b").select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"))
    # An id with several texts joins their classes.
    several = prints.groupBy("_id").agg(F.min("simhash").alias("_low"), F.max("simhash").alias("_high")).where("_low < _high").select("_id")
    own = prints.join(several, "_id").select("_id", "simhash").distinct().join(classes, "simhash").select("_id", "rep")
    links = links.unionByName(own.join(own.groupBy("_id").agg(F.min("rep").alias("a")), "_id").where("a < rep").select("a", F.col("rep").alias("b")))
    groups = connected_components(spark, links)
    components = classes.join(groups, F.col("rep") == F.col("node"), "left").select("simhash", F.coalesce("component", "rep").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return prints.join(components, "simhash", "left").select(
        F.col("_id").alias(id_column), digits, F.when(F.col("_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document, by at most two differing bits."""
    return near_copies(spark, read_table(spark, folder, "documents"))
