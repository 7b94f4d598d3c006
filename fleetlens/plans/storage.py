"""File layout of stored tables: fragmentation statistics and compaction.

A table stored as many small files costs a task and a footer read per file.
The statistics come from Spark's hidden ``_metadata`` column of the file
source, grouped per file and then per table, so listing a table of a million
files is spread over the executors like any scan.  Compaction rewrites a
table into about ``size / target`` files with ``coalesce``, which merges
input partitions without a shuffle, into a new location; the source is never
touched.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import SCHEMAS, read_table

TARGET_FILE_BYTES = 128 * 1024 * 1024
# A file smaller than this share of the target counts as a fragment.
SMALL_FILE_SHARE = 0.25
PAGE_BYTES = 8192


def file_sizes(df: DataFrame) -> DataFrame:
    """One row per data file of a file-source DataFrame: path, bytes and rows."""
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_bytes")).groupBy("file_path").agg(
        F.first("file_bytes").alias("file_bytes"), F.count(F.lit(1)).alias("rows"))


def table_layout_stats(tables: Mapping[str, DataFrame], target_file_bytes: int = TARGET_FILE_BYTES,
                       database: str = "warehouse") -> DataFrame:
    """Per stored table: files, rows, bytes, file size spread and a fragmentation percentage.

    The first columns are those of the storage snapshots, so the rows can go
    through the fragmentation snapshot and the rebuild worklist: a stored
    table is a heap, its pages are 8 KB of its files, and records in small
    files beside others count as forwarded.  An empty table has no records.

    The rest follows physical index statistics: ``fragment_count`` is the
    number of files, ``avg_fragment_bytes`` their mean size, and
    ``fragmentation_percent`` the share of files smaller than a quarter of
    the target; ``ideal_files`` is the count a compaction would leave.
    """
    small = target_file_bytes * SMALL_FILE_SHARE
    parts = []
    for name, df in tables.items():
        files = file_sizes(df)
        parts.append(files.agg(
            F.count(F.lit(1)).alias("fragment_count"), F.sum("rows").alias("rows"),
            F.sum("file_bytes").alias("total_bytes"), F.min("file_bytes").alias("min_fragment_bytes"),
            F.max("file_bytes").alias("max_fragment_bytes"),
            F.avg("file_bytes").alias("avg_fragment_bytes"),
            F.count(F.when(F.col("file_bytes") < small, 1)).alias("small_fragments"),
            F.sum(F.when(F.col("file_bytes") < small, F.col("rows"))).alias("_loose"),
        ).select(F.lit(database).alias("database_name"), F.crc32(F.lit(name)).alias("object_id"), F.lit("tables").alias("schema_name"),
                 F.lit(name).alias("object_name"), F.lit("USER_TABLE").alias("object_type_desc"), F.lit("HEAP").alias("index_type_desc"),
                 F.ceil(F.coalesce("total_bytes", F.lit(0)) / PAGE_BYTES).cast("long").alias("page_count"),
                 F.coalesce("rows", F.lit(0)).alias("record_count"),
                 F.when(F.col("fragment_count") > 1, F.coalesce("_loose", F.lit(0))).otherwise(0).alias("forwarded_record_count"),
                 F.lit(name).alias("table_name"), "fragment_count", "rows", "total_bytes", "min_fragment_bytes",
                 "max_fragment_bytes", "avg_fragment_bytes", "small_fragments",
                 F.coalesce(F.try_divide(F.col("small_fragments") * 100.0, "fragment_count"), F.lit(0.0)).alias("fragmentation_percent"),
                 F.greatest(F.lit(1), F.ceil(F.coalesce("total_bytes", F.lit(0)) / F.lit(target_file_bytes))).cast("long")
                 .alias("ideal_files")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_table(df: DataFrame, out_path: str | None, target_file_bytes: int = TARGET_FILE_BYTES) -> tuple[int, int,
                                                                                                          int, int]:
    """Rewrite one table into about ``bytes / target`` files at ``out_path``; None is a dry run.

    Returns ``(rows_before, rows_after, files_before, files_after)``; the
    counts after are read back from the written copy.
    """
    stats = file_sizes(df).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                               F.sum("file_bytes").alias("bytes")).first()
    files_before, rows_before = int(stats["files"]), int(stats["rows"] or 0)
    if out_path is None:
        return rows_before, rows_before, files_before, files_before
    wanted = max(1, math.ceil((stats["bytes"] or 0) / target_file_bytes))
    data = df.select(*df.columns)
    if data.rdd.getNumPartitions() > wanted:
        data = data.coalesce(wanted)
    data.write.mode("errorifexists").parquet(out_path)
    written = df.sparkSession.read.schema(df.schema).parquet(out_path)
    after = file_sizes(written).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")).first()
    return rows_before, int(after["rows"] or 0), files_before, int(after["files"])


def compact_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str | None,
                   target_file_bytes: int = TARGET_FILE_BYTES, dry_run: bool = True) -> DataFrame:
    """Compact each table into ``out_root/<table>`` (not on a dry run) and report files and rows."""
    rows = []
    for name, df in tables.items():
        target = None if dry_run or out_root is None else f"{out_root.rstrip('/')}/{name}"
        rows.append((name, *compact_table(df, target, target_file_bytes)))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, "
                                       "files_before bigint, files_after bigint")


def folder_tables(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The named tables of a folder, read with their declared schemas."""
    return {name: read_table(spark, root, name) for name in names}


# Jobs over a folder of the fleet's tables.

def table_layout_stats_job(spark, root: str) -> DataFrame:
    return table_layout_stats(folder_tables(spark, root, sorted(SCHEMAS)))
