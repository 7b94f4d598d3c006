"""Keeps stored tables compact: measures their files, queues fragmented tables and rewrites the worst first.

A table is a folder of versions and a small manifest that names the current one.  A rewrite adds a version next to the old and
then a line to the manifest, which is the switch: readers see the old files or the new ones, never a mix.
The queue is kept the same way.  It is stored before the first rewrite, and a table leaves it only after its switch, so a stop
at any point costs at most one rewrite that is done again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.heaps import forwarded_percent
from fleetlens.plans.storage import TARGET_FILE_BYTES, compact_table, file_sizes
from fleetlens.sources.tables import is_missing

TABLES_PER_RUN = 2
QUEUE_SCHEMA = ("table_name string, fragmented_percent decimal(10,2), run_no int, rows_before bigint, rows_after bigint, "
                "files_before bigint, files_after bigint")
MANIFEST_SCHEMA = "version long, folder string"


class VersionedTable:
    """A table under ``path`` whose manifest names the folder of its current version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> tuple[int, str] | None:
        """Number and folder of the current version, or None before the first one."""
        try:
            row = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest").agg(F.max(F.struct("version", "folder")).alias("last")).first()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
        return tuple(row["last"]) if row["last"] else None

    def read(self) -> DataFrame:
        """The rows of the current version."""
        return self.spark.read.parquet(self.current()[1])

    def new_folder(self) -> str:
        """An unused folder for the files of a next version."""
        return f"{self.path}/files-{uuid.uuid4().hex[:12]}"

    def switch(self, folder: str) -> None:
        """Makes the finished files in ``folder`` the current version; the ones before stay for those who still read them."""
        version = (self.current() or (0, ""))[0] + 1
        self.spark.createDataFrame([(version, folder)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def write(self, rows: DataFrame) -> None:
        """Stores ``rows`` as the next version."""
        folder = self.new_folder()
        rows.write.parquet(folder)
        self.switch(folder)


def fragmentation(table: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES) -> tuple:
    """Share of a stored table's rows in files below the target, in percent, its rows and its files.

    A table of one file, or without rows, is not fragmented.
    """
    loose = F.coalesce(F.sum(F.when(F.col("file_bytes") < target_file_bytes, F.col("rows"))), F.lit(0))
    counted = file_sizes(table).agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), loose.alias("loose"))
    percent = F.when((F.col("files") > 1) & (F.col("rows") > 0), forwarded_percent("loose", "rows")).otherwise(0).cast("decimal(10,2)")
    return tuple(counted.select(percent, "rows", "files").first())


def maintain_tables(spark: SparkSession, tables: Mapping[str, VersionedTable], queue: VersionedTable, k: int = TABLES_PER_RUN,
                    target_file_bytes: int = TARGET_FILE_BYTES, dry_run: bool = False) -> DataFrame:
    """One run: rewrites the ``k`` queued tables with the highest share of rows in small files, ties by name.

    Returns the queue after the run, one row per table.  ``run_no`` is the run that rewrote a table; fragmented tables without one are
    still to do.  When none is left the queue is retired, and the next run measures all tables again.  A dry run measures
    or reads the queue and writes nothing.
    """
    state = [tuple(r) for r in queue.read().collect()] if queue.current() else []
    if not pending(state):
        state = []
        for name in sorted(tables):
            percent, rows, files = fragmentation(tables[name].read(), target_file_bytes)
            state.append((name, percent, None, rows, rows, files, files))
        if not dry_run:
            queue.write(spark.createDataFrame(state, QUEUE_SCHEMA).coalesce(1))
    if dry_run:
        return spark.createDataFrame(state, QUEUE_SCHEMA)
    run_no = 1 + max((row[2] or 0 for row in state), default=0)
    for name, percent, *_ in pending(state)[:k]:
        folder = tables[name].new_folder()
        counts = compact_table(tables[name].read(), folder, target_file_bytes)
        if counts[0] != counts[1]:
            raise RuntimeError(f"the rewrite of {name} has {counts[1]} rows, not {counts[0]}")
        tables[name].switch(folder)
        state = [(name, percent, run_no, *counts) if row[0] == name else row for row in state]
        queue.write(spark.createDataFrame(state, QUEUE_SCHEMA).coalesce(1))
    return spark.createDataFrame(state, QUEUE_SCHEMA)


def pending(state: list[tuple]) -> list[tuple]:
    """The queued tables that no run has rewritten yet, the most fragmented first."""
    return sorted((row for row in state if row[1] > 0 and row[2] is None), key=lambda row: (-row[1], row[0].encode()))


def maintain_until_done(spark: SparkSession, tables: Mapping[str, VersionedTable], queue: VersionedTable, k: int = TABLES_PER_RUN,
                        target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Runs :func:`maintain_tables` until no table is queued and returns what was done to each one."""
    while True:
        done = maintain_tables(spark, tables, queue, k, target_file_bytes)
        if not pending([tuple(r) for r in done.collect()]):
            return done
