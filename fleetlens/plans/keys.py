"""Finds every minimal set of columns that identifies the rows of a table.

Two rows that agree in some columns prove that no subset of these is a key.  The keys are the smallest sets that hold,
for every pair of rows, a column in which they differ.  So a few telling pairs are enough: the smallest sets that
tell all pairs seen so far apart are tested at once, each set that fails brings new pairs, and when none fails, these
are all the keys.  No set is tested that a pair already rules out or that contains a key.

Rows that agree in a set have the same hash of it.  So a set that is far from a key already fails among the rows whose
hash falls into a small part of all values.  Sets that pass there are tested in larger parts and at last on all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path
from fleetlens.sources.tables import Tables

KEYED_TABLES = ["backup_media", "database_files", "directory_export", "job_history", "server_principals", "session_snapshots"]
#: Rows whose pairs are all compared before the first test.
SAMPLE_ROWS = 1500
#: Pairs of rows that a failed test brings.
WITNESSES = 24
#: Column sets tested in one pass over the table.
SETS_PER_PASS = 64
#: Rows, about, among which each set is tested first.
FIRST_ROWS = 50_000


def smallest_hitting_sets(differences: Iterable[int]) -> list[int]:
    """The minimal sets that share a member with each of the given sets; sets are bit masks."""
    found = [0]
    for difference in differences:
        hit = [s for s in found if s & difference]
        members = [1 << b for b in range(difference.bit_length()) if difference >> b & 1]
        wider = {s | m for s in found if not s & difference for m in members}
        found = hit + [s for s in wider if not any(h & ~s == 0 for h in hit)]
    return found


def widest(masks: Iterable[int]) -> list[int]:
    """The sets that no other one contains."""
    kept: list[int] = []
    for mask in sorted(set(masks), key=int.bit_count, reverse=True):
        if not any(mask & ~k == 0 for k in kept):
            kept.append(mask)
    return kept


def _sampled_agreements(rows: DataFrame, columns: list[str], sample_rows: int) -> set[int]:
    """The columns in which two rows agree, for all pairs of a sample of fixed size."""
    hashed = rows.select(F.xxhash64("_id").alias("_at"), *[F.xxhash64(c).alias(f"c{i}") for i, c in enumerate(columns)])
    sample = np.array([tuple(r)[1:] for r in hashed.orderBy("_at").limit(sample_rows).collect()], np.int64).reshape(-1, len(columns))
    weights = np.left_shift(np.int64(1), np.arange(len(columns)))
    masks: set[int] = set()
    for i in range(1, len(sample)):
        masks.update(np.unique((sample[i] == sample[:i]) @ weights).tolist())
    return masks


def _failed(rows: DataFrame, columns: list[str], sets: list[int], parts: int = 1) -> tuple[set[int], set[int]]:
    """Those of the column sets that two rows agree in, and all columns in which some such rows agree.

    With ``parts``, a set is tested only among the rows whose hash of it falls into the first of so many parts.
    """
    # Each value is hashed once, with its column's number; a set's hash combines those of its columns.
    hashed = rows.select("_id", *[F.xxhash64(F.lit(seed), c).alias(f"h{seed}") for side in (0, len(columns)) for seed, c in enumerate(columns, side)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *values = (c.to_numpy() for c in batch.columns)
            for mask in sets:
                own = [i for i in range(len(columns)) if mask >> i & 1]
                h, g = (np.bitwise_xor.reduce([values[i + side] for i in own]) for side in (0, len(columns)))
                at = np.flatnonzero(h % parts == 0) if parts > 1 else slice(None)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[at], np.full(len(ids), mask)[at], h[at], g[at])], ["_id", "mask", "h", "g"])

    keyed = hashed.mapInArrow(run, "_id long, mask long, h long, g long")
    twice = keyed.groupBy("mask", "h", "g").agg(F.min("_id").alias("a"), F.max("_id").alias("b")).where("a < b")
    pair = F.struct("a", "b")
    picked = twice.groupBy("mask").agg(F.array(*[F.min_by(pair, F.xxhash64("h", F.lit(k))) for k in range(WITNESSES)]).alias("pairs"))
    pairs = picked.select("mask", F.inline("pairs"))
    x, y = ([F.col("_id").alias(side), *[F.col(c).alias(f"{side}{i}") for i, c in enumerate(columns)]] for side in "ab")
    agree = sum((F.when(F.col(f"a{i}") == F.col(f"b{i}"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(len(columns))), F.lit(0).cast("long"))
    seen = pairs.join(rows.select(*x), "a").join(rows.select(*y), "b").select("mask", agree.alias("agree")).distinct().collect()
    return {r["mask"] for r in seen}, {r.agree for r in seen}


def minimal_keys(spark: SparkSession, df: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[str]]:
    """The columns of every minimal key of a table, each list in binary order of the names.

    Rows that are equal in all columns count once.  A column with a NULL is in no key.  A table with one row has each other
    column as a key, one without rows has none.  What reaches the driver depends on the number of columns and keys only.
    """
    path = scratch_path(spark, "distinct-rows")
    df.distinct().withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    n, *filled = rows.agg(F.count(F.lit(1)), *[F.count(F.col(c)) for c in df.columns]).first()
    columns = sorted((c for c, k in zip(df.columns, filled) if k == n), key=str.encode)
    if not n or not columns:
        return []
    every = (1 << len(columns)) - 1
    # Even rows that agree nowhere need a column to be told apart by.
    agreements = widest({0, *_sampled_agreements(rows, columns, sample_rows)})
    # The sets that passed in one of so many parts; the last stage has all rows.
    passed: dict[int, set[int]] = {}
    parts = max(1, n // FIRST_ROWS)
    while parts > 1:
        passed[parts] = set()
        parts //= 8
    passed[1] = set()
    while True:
        sets = smallest_hitting_sets(every & ~mask for mask in agreements)
        stage = next((k for k in passed if not passed[k].issuperset(sets)), None)
        if stage is None:
            return [[c for i, c in enumerate(columns) if mask >> i & 1] for mask in sets]
        fresh = sorted(set(sets) - passed[stage])
        new: set[int] = set()
        for start in range(0, len(fresh), SETS_PER_PASS):
            failed, seen = _failed(rows, columns, fresh[start:start + SETS_PER_PASS], stage)
            passed[stage] |= set(fresh[start:start + SETS_PER_PASS]) - failed
            new |= seen
        agreements = widest([*agreements, *new])


def key_discovery(spark: SparkSession, tables: dict[str, DataFrame], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per table and minimal key, as :func:`minimal_keys` finds them."""
    found = [(name, ",".join(key), len(key)) for name, df in tables.items() for key in minimal_keys(spark, df, sample_rows)]
    return spark.createDataFrame(found, "table_name string, key_columns string, key_size int")


# Jobs over a folder of the fleet's tables.

def key_discovery_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return key_discovery(spark, {name: getattr(t, name) for name in KEYED_TABLES})
