"""Backup analytics: chain continuity, recency, daily volume and duration percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_day, micros_between, ntz
from fleetlens.operators.sequence import Match, asof_multi, previous_row, running_sum
from fleetlens.sources.tables import Tables

MICROS_PER_HOUR = 3.6e9


def backup_lsn_gaps(sets: DataFrame) -> DataFrame:
    """Log backups whose first LSN differs from the last LSN of the log before them.

    Copy-only logs are not part of the chain and are left out.  The previous
    log is found per database in (start, id) order, bucketed by day so a
    database with a long history is spread over many tasks.
    """
    logs = sets.where((F.col("type") == "L") & ~F.col("is_copy_only")).select(
        "database_name", "backup_set_id", "backup_start_date", "first_lsn", "last_lsn")
    prev = previous_row(logs, ["database_name"], ["backup_start_date", "backup_set_id"],
                        ["backup_set_id", "last_lsn"], epoch_day("backup_start_date"))
    return (prev.where(F.col("prev_backup_set_id").isNotNull() & ~F.col("first_lsn").eqNullSafe(F.col("prev_last_lsn")))
            .select("database_name", "backup_set_id", "backup_start_date", "first_lsn", "prev_backup_set_id",
                    "prev_last_lsn"))


def restore_windows(sets: DataFrame) -> DataFrame:
    """Per database and unbroken run of log backups, the times a point-in-time restore can reach.

    Logs (copy-only ones left out) are taken in (start, id) order and split
    into segments at every break found by :func:`backup_lsn_gaps`.  A full
    backup can start a restore in a segment when the segment's LSN range holds
    the full's last LSN and its last log starts no earlier than the full's
    finish.  The window of a segment opens at the finish of its earliest such
    full (``base_full_id``) and reaches the start of its last log; a segment
    without one (``window_start`` NULL) holds logs no restore can use.
    Segment numbers count from 1 per database.

    Segments are numbered by a bucketed running sum, and a bucketed as-of join
    finds the segment that is under way when a full finishes and the next one,
    so no task holds a whole database.
    """
    order = ["backup_start_date", "backup_set_id"]
    logs = sets.where((F.col("type") == "L") & ~F.col("is_copy_only")).select(
        "database_name", "backup_set_id", "backup_start_date", "first_lsn", "last_lsn")
    prev = previous_row(logs, ["database_name"], order, ["backup_set_id", "last_lsn"], epoch_day("backup_start_date"))
    starts = (F.col("prev_backup_set_id").isNull() | ~F.col("first_lsn").eqNullSafe(F.col("prev_last_lsn")))
    marked = prev.withColumn("_starts", starts.cast("int")).drop("prev_backup_set_id", "prev_last_lsn")
    numbered_logs = running_sum(marked, ["database_name"], order, ["_starts"], epoch_day("backup_start_date"),
                                prefix="seg_").withColumn("segment_no", F.col("seg__starts").cast("int"))
    segments = numbered_logs.groupBy("database_name", "segment_no").agg(
        F.count(F.lit(1)).alias("logs"),
        F.min(F.struct(*order, "first_lsn")).alias("_first"), F.max(F.struct(*order, "last_lsn")).alias("_last"))
    fulls = sets.where((F.col("type") == "D") & F.col("backup_finish_date").isNotNull()).select(
        "database_name", F.col("backup_set_id").alias("full_id"), "backup_finish_date",
        F.col("last_lsn").alias("full_last_lsn"))
    spans = segments.select(
        "database_name", "segment_no", F.col("_first.backup_start_date").alias("start"), F.col("_first.backup_set_id").alias("log_id"),
        F.col("_first.first_lsn").alias("first_lsn"), F.col("_last.last_lsn").alias("last_lsn"), F.col("_last.backup_start_date").alias("end"))
    based = asof_multi(
        fulls, spans, keys=["database_name"],
        left_order=["backup_finish_date", F.lit(-(2 ** 63)).cast("long")], right_order=["start", "log_id"],
        right_values=["segment_no", "first_lsn", "last_lsn", "end"], left_bucket=epoch_day("backup_finish_date"),
        right_bucket=epoch_day("start"), matches=[Match("_open", "backward"), Match("_next", "forward", strict=False)])
    usable = based.select("backup_finish_date", "full_id", "full_last_lsn", "database_name", F.explode(F.array("_open", "_next")).alias("s")).where(
        (F.col("s.first_lsn") <= F.col("full_last_lsn")) & (F.col("full_last_lsn") < F.col("s.last_lsn"))
        & (F.col("s.end") >= F.col("backup_finish_date")))
    bases = usable.groupBy("database_name", F.col("s.segment_no").alias("segment_no")).agg(
        F.min(F.struct("backup_finish_date", "full_id")).alias("_base"))
    return segments.join(bases, ["database_name", "segment_no"], "left").select(
        "database_name", "segment_no", "logs",
        F.col("_first.backup_set_id").alias("first_log_id"), F.col("_last.backup_set_id").alias("last_log_id"),
        F.col("_first.first_lsn").alias("first_lsn"), F.col("_last.last_lsn").alias("last_lsn"),
        F.col("_first.backup_start_date").alias("segment_start"), F.col("_last.backup_start_date").alias("segment_end"),
        F.col("_base.full_id").alias("base_full_id"), F.col("_base.backup_finish_date").alias("window_start"))


def backup_recency(sets: DataFrame, as_of: str = "2026-10-01 00:00:00") -> DataFrame:
    """Per database, the latest finished full, differential and log backup by ``as_of`` and hours since."""
    cut = ntz(as_of)
    done = F.col("backup_finish_date").isNotNull() & (F.col("backup_finish_date") <= cut)

    def last(kind: str):
        return F.max(F.when(done & (F.col("type") == kind), F.col("backup_finish_date")))

    g = sets.groupBy("database_name").agg(last("D").alias("last_full"), last("I").alias("last_diff"),
                                          last("L").alias("last_log"))
    hours = [(micros_between(c, cut) / MICROS_PER_HOUR).alias(f"hours_since_{c[5:]}")
             for c in ("last_full", "last_diff", "last_log")]
    return g.select("database_name", "last_full", "last_diff", "last_log", *hours)


def backup_volume_daily(sets: DataFrame) -> DataFrame:
    """Daily count and bytes of backups per server and type (all type letters kept)."""
    return (sets.groupBy("server_name", F.to_date("backup_start_date").alias("day"), "type")
            .agg(F.count(F.lit(1)).alias("backups"), F.sum("backup_size").cast("long").alias("total_bytes"),
                 F.max("backup_size").alias("max_bytes"), F.count_if(F.col("is_copy_only")).alias("copy_only")))


def backup_duration_percentiles(sets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile backup duration per database and type.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a database with many backups is never sorted in one task;
    with the default accuracy a returned value's rank is within 1/10,000 of
    the group size from the exact rank.
    """
    finished = sets.where(F.col("backup_finish_date").isNotNull())
    dur = micros_between("backup_start_date", "backup_finish_date") / 1e6
    g = finished.groupBy("database_name", "type").agg(
        F.count(F.lit(1)).alias("backups"), F.percentile_approx(dur, [0.5, 0.95], accuracy).alias("_p"))
    return g.select("database_name", "type", "backups", F.col("_p")[0].alias("p50_sec"),
                    F.col("_p")[1].alias("p95_sec"))


# Jobs over a folder of the fleet's tables, with the default parameters.

def backup_lsn_gaps_job(spark, root: str) -> DataFrame:
    return backup_lsn_gaps(Tables(spark, root).backup_sets)


def restore_windows_job(spark, root: str) -> DataFrame:
    return restore_windows(Tables(spark, root).backup_sets)


def backup_recency_job(spark, root: str) -> DataFrame:
    return backup_recency(Tables(spark, root).backup_sets)


def backup_volume_daily_job(spark, root: str) -> DataFrame:
    return backup_volume_daily(Tables(spark, root).backup_sets)


def backup_duration_percentiles_job(spark, root: str) -> DataFrame:
    return backup_duration_percentiles(Tables(spark, root).backup_sets)
