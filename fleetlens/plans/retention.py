"""Retention: purge rows older than a cutoff, table by table or by a cascading key.

Parquet tables cannot delete in place, so a purge computes the surviving
rows and, when asked, writes them to a new location; the source stays
readable.  One cutoff is computed once per call and applied to every table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.functions.exprs import ntz
from fleetlens.sources.tables import SCHEMAS, Tables, is_missing, table_path

DEFAULT_AS_OF = "2026-10-01 00:00:00"
DEFAULT_WEEKS = 4

# The tables swept by default and the time column each one is judged by.
DEFAULT_POLICY = [
    ("perf_counters", "collection_date"),
    ("session_snapshots", "collection_time"),
    ("error_log", "logged_at"),
    ("command_log", "start_time"),
    ("index_usage_history", "collected_at"),
]


def retention_cutoff(as_of: str = DEFAULT_AS_OF, weeks: int | None = None) -> str:
    """``as_of`` minus ``weeks`` weeks (4 when None), keeping the time of day."""
    weeks = DEFAULT_WEEKS if weeks is None else weeks
    if weeks < 0:
        raise ValueError("weeks must not be negative")
    cut = dt.datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S") - dt.timedelta(days=7 * weeks)
    return cut.strftime("%Y-%m-%d %H:%M:%S")


def retention_purge(df: DataFrame, time_col: str, as_of: str = DEFAULT_AS_OF, weeks: int | None = None) -> DataFrame:
    """The rows that survive: time at or after the cutoff, or NULL time."""
    t = F.col(time_col)
    return df.where((t >= ntz(retention_cutoff(as_of, weeks))) | t.isNull())


def folder_resolver(spark: SparkSession, root: str) -> Callable[[str], DataFrame | None]:
    """Finds a policy table in a folder of parquet tables; None when it is absent."""
    def resolve(name: str) -> DataFrame | None:
        try:
            if name in SCHEMAS:
                return Tables(spark, root).__getattr__(name)
            return spark.read.parquet(table_path(root, name))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
    return resolve


def catalog_resolver(spark: SparkSession) -> Callable[[str], DataFrame | None]:
    """Finds a policy table in the session catalog; None when it is absent."""
    def resolve(name: str) -> DataFrame | None:
        return spark.table(name) if spark.catalog.tableExists(name) else None
    return resolve




def retention_sweep(spark: SparkSession, resolve: Callable[[str], DataFrame | None],
                    policy: Sequence[tuple[str, str]] = DEFAULT_POLICY, as_of: str = DEFAULT_AS_OF,
                    weeks: int | None = None, out_root: str | None = None) -> DataFrame:
    """Apply one cutoff to every ``(table, time column)`` of a policy.

    Absent tables are reported with ``present = false`` and NULL counts.
    With ``out_root``, each present table's survivors are written to
    ``out_root/<table>``.
    """
    cutoff = ntz(retention_cutoff(as_of, weeks))
    parts = []
    for name, time_col in policy:
        df = resolve(name)
        if df is None:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                *[F.lit(None).cast("long").alias(c) for c in ("rows_before", "rows_deleted", "rows_kept")]))
            continue
        old = F.col(time_col) < cutoff
        counts = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(old).alias("rows_deleted"))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), "rows_before",
                                   "rows_deleted", (F.col("rows_before") - F.col("rows_deleted")).alias("rows_kept")))
        if out_root is not None:
            df.where(~old | F.col(time_col).isNull()).write.mode("overwrite").parquet(
                f"{out_root.rstrip('/')}/{name}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purge_backup_history(sets: DataFrame, media: DataFrame, oldest_date: str = "2026-09-15 00:00:00",
                         out_root: str | None = None) -> DataFrame:
    """Remove backup sets finished before ``oldest_date`` and media no surviving set uses.

    Sets with a NULL finish survive.  Media shared by an old and a new set is
    kept; media of no set at all is removed.  Reports one row per table.
    """
    old = F.col("backup_finish_date") < ntz(oldest_date)
    kept_sets = sets.where(~old | F.col("backup_finish_date").isNull())
    kept_media = media.join(kept_sets.select("media_set_id").distinct(), "media_set_id", "left_semi")
    if out_root is not None:
        kept_sets.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/backup_sets")
        kept_media.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/backup_media")
        spark = sets.sparkSession
        kept_sets = spark.read.parquet(f"{out_root.rstrip('/')}/backup_sets")
        kept_media = spark.read.parquet(f"{out_root.rstrip('/')}/backup_media")

    def report(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
        # One aggregate over both sides, each partition counting its own rows first.
        flags = (before.select(F.lit(1).alias("_b"), F.lit(0).alias("_k"))
                 .unionByName(after.select(F.lit(0).alias("_b"), F.lit(1).alias("_k"))))
        counts = flags.agg(F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("rows_before"),
                           F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("rows_kept"))
        return counts.select(F.lit(name).alias("table_name"), "rows_before",
                             (F.col("rows_before") - F.col("rows_kept")).alias("rows_deleted"), "rows_kept")

    return report("backup_sets", sets, kept_sets).unionByName(report("backup_media", media, kept_media))


def purge_job_history(history: DataFrame, targets: Sequence[tuple[str, int | None]] | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Remove run history of all jobs (``targets`` None), or of given ``(job_id, step_id)`` pairs.

    A NULL ``step_id`` matches every step of its job.  Returns the survivors,
    written to ``out_path`` when given.
    """
    if targets is None:
        survivors = history.where(F.lit(False))
    else:
        spark = history.sparkSession
        t = spark.createDataFrame(list(targets), "t_job string, t_step int")
        cond = (history["job_id"] == t["t_job"]) & (t["t_step"].isNull() | (history["step_id"] == t["t_step"]))
        survivors = history.join(t, cond, "left_anti")
    if out_path is not None:
        survivors.write.mode("overwrite").parquet(out_path)
        survivors = history.sparkSession.read.schema(history.schema).parquet(out_path)
    return survivors


def busiest_jobs(history: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` job ids with the most history rows (ties to the smaller id)."""
    top = history.groupBy("job_id").count().orderBy(F.col("count").desc(), F.col("job_id")).limit(n)
    return [r["job_id"] for r in top.collect()]


# Jobs over a folder of the fleet's tables, with the default parameters.

def retention_purge_job(spark, root: str) -> DataFrame:
    return retention_purge(Tables(spark, root).perf_counters, "collection_date")


def retention_sweep_job(spark, root: str) -> DataFrame:
    from fleetlens.session import scratch_path
    return retention_sweep(spark, folder_resolver(spark, root), out_root=scratch_path(spark, "retention_sweep"))


def purge_backup_history_job(spark, root: str) -> DataFrame:
    from fleetlens.session import scratch_path
    t = Tables(spark, root)
    return purge_backup_history(t.backup_sets, t.backup_media, out_root=scratch_path(spark, "purge_backup_history"))


def purge_job_history_job(spark, root: str) -> DataFrame:
    from fleetlens.session import scratch_path
    history = Tables(spark, root).job_history
    top = busiest_jobs(history)
    targets = [(job, None if i == 0 else 0) for i, job in enumerate(top)]
    out = purge_job_history(history, targets, scratch_path(spark, "purge_job_history"))
    return out.select("instance_id", "job_id", "step_id", "run_status", "run_date", "run_time")
