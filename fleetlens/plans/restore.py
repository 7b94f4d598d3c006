"""Point-in-time restore planning over the backup history of a whole fleet.

Given restore requests ``(database_name, recovery_point)``, the plan picks for
each request the newest full backup started strictly before the point, the
newest differential between that full and the point, and the log backups from
the base up to and including the first log that starts after the point.  It
then renders the ordered restore script.  Statements are data; nothing runs.

Chains are chosen by start time alone, as the maintenance tooling does:
nothing checks that logs are contiguous or that a differential belongs to its
full, so ``COVERED`` does not prove that a restore will succeed (see
``backups.backup_lsn_gaps`` for the continuity check).

Every as-of step is an :func:`~fleetlens.operators.sequence.asof_join`
bucketed by day, so a database with a very long history never lands on one
task.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_day, identifier, micros_between, ntz, sql_text
from fleetlens.operators.sequence import Match, asof_multi, highest_before, numbered
from fleetlens.session import checkpoint_root, scratch_path

DEFAULT_RECOVERY_POINT = "2026-09-20 12:00:00"
RESTORE_SUFFIX = "_Restored"
# Steps of one plan per bucket when its log positions are followed in order.
STEP_BUCKET = 4096
# The fixed WITH options of every restore statement of the script.
RESTORE_OPTIONS = "FILE = 1, NORECOVERY, NOUNLOAD, REPLACE, STATS = 5"
STOPAT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
REQUEST_KEY = ["database_name", "recovery_point"]


def backup_history(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Each backup set that has media rows, with its ordered device paths.

    Devices are ordered by family sequence number, then path.  Sets without
    media drop out.  A media set has one row per stripe, so the list per set
    is small and bounded.
    """
    devices = (media.groupBy("media_set_id")
               .agg(F.sort_array(F.collect_list(F.struct("family_sequence_number", "physical_device_name")))
                    .alias("_d"))
               .select("media_set_id", F.transform("_d", lambda d: d["physical_device_name"]).alias("devices")))
    return (sets.select("backup_set_id", "database_name", "type", "backup_start_date", "media_set_id")
            .join(devices, "media_set_id")
            .select("backup_set_id", "database_name", "type", "backup_start_date", "media_set_id", "devices"))


def fleet_requests(sets: DataFrame, recovery_point: str = DEFAULT_RECOVERY_POINT) -> DataFrame:
    """One request per database found in the backup history, all at one point in time."""
    return sets.select("database_name").distinct().withColumn("recovery_point", ntz(recovery_point))


def locate_backups(history: DataFrame, requests: DataFrame) -> DataFrame:
    """The backups that anchor each request's chain, found in one as-of pass.

    Adds the newest full backup started strictly before the point
    (``full_*``), the newest differential in ``[full start, point)``
    (``diff_*``) and the first log that starts after the point (``stop_*``).
    Among equal start times the highest id wins backward and the lowest
    forward.  The newest differential before the point either starts at or
    after the full, or no differential lies in the range at all.
    """
    kind = F.col("type")
    m = asof_multi(
        requests, history, keys=["database_name"], left_order=["recovery_point"],
        right_order=["backup_start_date"], right_values=["backup_set_id", "devices"],
        left_bucket=epoch_day("recovery_point"), right_bucket=epoch_day("backup_start_date"),
        matches=[Match("_full", "backward", True, kind == "D"), Match("_diff", "backward", True, kind == "I"),
                 Match("_stop", "forward", True, kind == "L")])
    has_diff = F.col("_full").isNotNull() & (F.col("_diff.o0") >= F.col("_full.o0"))
    return m.select(
        *requests.columns,
        F.col("_full.backup_set_id").alias("full_backup_set_id"), F.col("_full.o0").alias("full_start"),
        F.col("_full.devices").alias("full_devices"),
        F.when(has_diff, F.col("_diff.backup_set_id")).alias("diff_backup_set_id"),
        F.when(has_diff, F.col("_diff.o0")).alias("diff_start"),
        F.when(has_diff, F.col("_diff.devices")).alias("diff_devices"),
        F.col("_stop.backup_set_id").alias("stop_backup_set_id"), F.col("_stop.o0").alias("stop_start"))


def latest_full_backup(history: DataFrame, requests: DataFrame) -> DataFrame:
    """The newest full backup started strictly before the recovery point, per request.

    Requests without one keep NULL full columns.
    """
    return locate_backups(history, requests).select(*requests.columns, "full_backup_set_id", "full_start")


def latest_diff_backup(history: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request with a full, the newest differential in [full start, point)."""
    return (locate_backups(history, requests).where(F.col("full_backup_set_id").isNotNull())
            .select(*requests.columns, "full_backup_set_id", "diff_backup_set_id", "diff_start"))


def log_chain(history: DataFrame, located: DataFrame) -> DataFrame:
    """The log backups to apply after each request's base backup.

    ``located`` is the result of :func:`locate_backups`.  Logs start at or
    after the base (the differential if any, else the full), in (start, id)
    order, up to and including the first log that starts after the recovery
    point; a log starting exactly at the point does not stop the chain.
    Requests without a full give no rows.
    """
    logs = history.where(F.col("type") == "L")
    ranges = (located.where(F.col("full_backup_set_id").isNotNull())
              .select(*REQUEST_KEY, F.coalesce("diff_start", "full_start").alias("_base"), "stop_start",
                      "stop_backup_set_id"))
    # Range join bucketed by day: each request spans the days from its base to its stop.
    last_day = F.coalesce(epoch_day("stop_start"), epoch_day("recovery_point"))
    spans = ranges.withColumn("_day", F.explode(F.sequence(epoch_day("_base"), last_day)))
    lg = logs.select("database_name", "backup_set_id", "backup_start_date", "devices",
                     epoch_day("backup_start_date").alias("_day"))
    joined = spans.join(lg, ["database_name", "_day"])
    upto_stop = (F.col("backup_start_date") < F.col("stop_start")) | (
        (F.col("backup_start_date") == F.col("stop_start")) & (F.col("backup_set_id") <= F.col("stop_backup_set_id")))
    in_chain = (F.col("backup_start_date") >= F.col("_base")) & F.when(
        F.col("stop_start").isNull(), F.col("backup_start_date") <= F.col("recovery_point")).otherwise(upto_stop)
    chain = joined.where(in_chain).select(*REQUEST_KEY, "backup_set_id", "backup_start_date", "devices")
    return numbered(chain, REQUEST_KEY, ["backup_start_date", "backup_set_id"],
                    epoch_day("backup_start_date"), name="log_seq")


def file_relocations(files: DataFrame, suffix: str = RESTORE_SUFFIX) -> DataFrame:
    """A restore target path and ``MOVE`` clause per database file.

    The suffix goes before the last dot of the file name, or at its end when
    the name has no dot; dots in folder names are never touched.  Files with
    a NULL logical or physical name contribute nothing.
    """
    path = F.col("physical_name")
    file_name = F.regexp_extract(path, r"([^/\\]*)$", 1)
    ext = F.regexp_extract(file_name, r"\.([^.]*)$", 1)
    has_dot = file_name.contains(".")
    stem = F.expr("substring(physical_name, 1, char_length(physical_name) - char_length(_ext) - 1)")
    target = F.when(has_dot, F.concat(stem, F.lit(suffix), F.lit("."), F.col("_ext"))) \
        .otherwise(F.concat(path, F.lit(suffix)))
    out = (files.where(F.col("logical_name").isNotNull() & path.isNotNull())
           .select("database_id", "file_id", "database_name", "logical_name", "physical_name")
           .withColumn("_ext", ext)
           .withColumn("target_path", target)
           .withColumn("move_clause", F.concat(F.lit(", MOVE N'"), sql_text("logical_name"), F.lit("' TO N'"),
                                               sql_text("target_path"), F.lit("'")))
           .drop("_ext"))
    return out


def _devices_text(devices: Column) -> Column:
    return F.array_join(F.transform(devices, lambda d: F.concat(F.lit("DISK = '"), F.replace(d, F.lit("'"), F.lit("''")),
                                                                F.lit("'"))), ", ")


def _restore(kind: str, devices: Column, target: Column, stopat: Column) -> Column:
    return F.concat(F.lit(f"RESTORE {kind} "), target, F.lit(" FROM "), _devices_text(devices),
                    F.lit(f" WITH {RESTORE_OPTIONS}, STOPAT = '"), stopat, F.lit("'"))


def restore_plan(sets: DataFrame, media: DataFrame, files: DataFrame, requests: DataFrame,
                 suffix: str = RESTORE_SUFFIX) -> DataFrame:
    """The ordered restore script of each request.

    Steps: ``FULL`` with a ``MOVE`` per file, ``DIFF`` if any, each ``LOG``,
    then ``RECOVERY``.  A request without a full backup gives one ``NONE``
    row with status ``NO_FULL``.  ``status`` is ``COVERED`` when the chain
    holds a log that starts after the point, else ``OPEN_TAIL``.
    """
    # The history, the located bases and the log chains each feed several branches of the
    # plan; they are materialized once in the checkpoint folder instead of recomputed per branch.
    checkpoint_root(sets.sparkSession)
    history = backup_history(sets, media).checkpoint()
    located = locate_backups(history, requests).checkpoint()
    chain = log_chain(history, located).checkpoint()
    chain_len = chain.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("_n_logs"))
    moves = (file_relocations(files, suffix).groupBy("database_name")
             .agg(F.sort_array(F.collect_list(F.struct("file_id", "move_clause"))).alias("_m"))
             .select("database_name", F.array_join(F.transform("_m", lambda m: m["move_clause"]), "").alias("_moves")))
    req = (located.join(chain_len, REQUEST_KEY, "left")
           .join(moves, "database_name", "left")
           .withColumn("_target", identifier(F.concat(F.col("database_name"), F.lit(suffix))))
           .withColumn("_stopat", F.date_format("recovery_point", STOPAT_FORMAT))
           .withColumn("_status", F.when(F.col("stop_start").isNotNull(), "COVERED").otherwise("OPEN_TAIL"))
           .withColumn("_has_diff", F.col("diff_backup_set_id").isNotNull().cast("int"))
           .withColumn("_n_logs", F.coalesce("_n_logs", F.lit(0))))

    def step(no, kind, bid, start, status, statement):
        return F.struct(no.cast("int").alias("step_no"), F.lit(kind).alias("step_type"),
                        bid.cast("long").alias("backup_set_id"), start.cast("timestamp_ntz").alias("backup_start_date"),
                        status.alias("status"), statement.alias("statement"))

    null = F.lit(None)
    full = step(F.lit(1), "FULL", F.col("full_backup_set_id"), F.col("full_start"), F.col("_status"),
                F.concat(_restore("DATABASE", F.col("full_devices"), F.col("_target"), F.col("_stopat")),
                         F.coalesce("_moves", F.lit(""))))
    diff = F.when(F.col("_has_diff") == 1, step(
        F.lit(2), "DIFF", F.col("diff_backup_set_id"), F.col("diff_start"), F.col("_status"),
        F.concat(_restore("DATABASE", F.col("diff_devices"), F.col("_target"), F.col("_stopat")), F.lit(";"))))
    recovery = step(2 + F.col("_has_diff") + F.col("_n_logs"), "RECOVERY", null, null, F.col("_status"),
                    F.concat(F.lit("RESTORE DATABASE "), F.col("_target"), F.lit(" WITH RECOVERY;")))
    none = step(F.lit(1), "NONE", null, null, F.lit("NO_FULL"), null.cast("string"))
    steps = F.when(F.col("full_backup_set_id").isNull(), F.array(none)) \
        .otherwise(F.array_compact(F.array(full, diff, recovery)))
    request_steps = req.select(*REQUEST_KEY, F.explode(steps).alias("_s")).select(*REQUEST_KEY, "_s.*")
    log_steps = chain.join(req.select(*REQUEST_KEY, "_target", "_stopat", "_status", "_has_diff"), REQUEST_KEY).select(
        *REQUEST_KEY, (1 + F.col("_has_diff") + F.col("log_seq")).cast("int").alias("step_no"),
        F.lit("LOG").alias("step_type"), "backup_set_id", "backup_start_date", F.col("_status").alias("status"),
        F.concat(_restore("LOG", F.col("devices"), F.col("_target"), F.col("_stopat")), F.lit(";")).alias("statement"))
    return request_steps.unionByName(log_steps)


def restore_plan_check(plan: DataFrame, sets: DataFrame, files: DataFrame) -> DataFrame:
    """The problems of restore plans: steps that would fail, do harm or stop short of the recovery point.

    One row per step and problem.  ``NO_FULL``: there is nothing to restore from.  ``UNFINISHED``: the backup
    has no finish time.  ``SHARED_MEDIA``: its media set holds another backup too, and the script reads the
    first.  ``WRONG_BASE``: the differential rests on another full.  ``LSN_GAP``: log records are missing
    between a log and the steps before it.  ``MISSING_MOVE``: a file of the database has no known place, so
    the restore may overwrite a live one.  ``OPEN_TAIL``: no log reaches past the recovery point.
    """
    shared = sets.groupBy("media_set_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("media_set_id", F.lit(True).alias("_shared"))
    backups = sets.select("backup_set_id", "media_set_id", "backup_finish_date", "first_lsn", "last_lsn", "database_backup_lsn")
    unplaced = F.col("logical_name").isNull() | F.col("physical_name").isNull()
    placed = files.groupBy("database_name").agg((~F.bool_or(unplaced)).alias("_placed"))
    steps = (plan.select("database_name", "step_no", "step_type", "backup_set_id", "status")
             .join(backups, "backup_set_id", "left").join(shared, "media_set_id", "left").join(placed, "database_name", "left"))
    steps = highest_before(steps, ["database_name"], "step_no", "last_lsn", F.floor(F.col("step_no") / STEP_BUCKET), "_reached")
    # Only the full comes before a differential, and its own first position is what the differential must name.
    steps = highest_before(steps.withColumn("_full_lsn", F.when(F.col("step_type") == "FULL", F.col("first_lsn"))), ["database_name"], "step_no",
                           "_full_lsn", F.floor(F.col("step_no") / STEP_BUCKET), "_base")
    kind, has_backup = F.col("step_type"), F.col("backup_set_id").isNotNull()
    problems = {
        "NO_FULL": kind == "NONE",
        "UNFINISHED": has_backup & F.col("backup_finish_date").isNull(),
        "SHARED_MEDIA": has_backup & F.col("_shared"),
        "WRONG_BASE": (kind == "DIFF") & ~F.col("database_backup_lsn").eqNullSafe(F.col("_base")),
        "LSN_GAP": (kind == "LOG") & (F.col("first_lsn") > F.col("_reached")),
        "MISSING_MOVE": (kind == "FULL") & ~F.coalesce("_placed", F.lit(False)),
        "OPEN_TAIL": (kind == "RECOVERY") & (F.col("status") == "OPEN_TAIL"),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems.items()]))
    return steps.select("database_name", "step_no", F.explode(found).alias("problem"), "step_type", "backup_set_id")


def restore_time_estimate(sets: DataFrame, media: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request with a full backup: the backups to restore, their bytes and the time they took to take.

    The backups are the plan's full, differential and log chain.  The time
    taken to write them is a first estimate of the time to read them back;
    ``unfinished_backups`` counts chain members with no finish time, whose
    time is unknown and left out of ``backup_seconds``.
    """
    checkpoint_root(sets.sparkSession)
    history = backup_history(sets, media).checkpoint()
    located = locate_backups(history, requests).where(F.col("full_backup_set_id").isNotNull()).checkpoint()
    chain = log_chain(history, located)
    members = (located.select(*REQUEST_KEY, F.col("full_backup_set_id").alias("backup_set_id"))
               .unionByName(located.where(F.col("diff_backup_set_id").isNotNull())
                            .select(*REQUEST_KEY, F.col("diff_backup_set_id").alias("backup_set_id")))
               .unionByName(chain.select(*REQUEST_KEY, "backup_set_id")))
    sizes = sets.select("backup_set_id", "backup_size",
                        (micros_between("backup_start_date", "backup_finish_date") / F.lit(1e6)).alias("_sec"))
    return members.join(sizes, "backup_set_id").groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("backups"), F.sum("backup_size").cast("long").alias("total_bytes"),
        F.sum("_sec").cast("double").alias("backup_seconds"),
        F.count(F.when(F.col("_sec").isNull(), 1)).alias("unfinished_backups"))


# Jobs over a folder of the fleet's tables, with the default recovery point.

def _tables(spark, root):
    from fleetlens.sources.tables import Tables
    return Tables(spark, root)


def backup_history_job(spark, root: str) -> DataFrame:
    t = _tables(spark, root)
    return backup_history(t.backup_sets, t.backup_media)


def latest_full_backup_job(spark, root: str, recovery_point: str = DEFAULT_RECOVERY_POINT) -> DataFrame:
    t = _tables(spark, root)
    sets = t.backup_sets
    return latest_full_backup(backup_history(sets, t.backup_media), fleet_requests(sets, recovery_point))


def latest_diff_backup_job(spark, root: str, recovery_point: str = DEFAULT_RECOVERY_POINT) -> DataFrame:
    t = _tables(spark, root)
    sets = t.backup_sets
    return latest_diff_backup(backup_history(sets, t.backup_media), fleet_requests(sets, recovery_point))


def log_chain_job(spark, root: str, recovery_point: str = DEFAULT_RECOVERY_POINT) -> DataFrame:
    t = _tables(spark, root)
    sets = t.backup_sets
    checkpoint_root(spark)
    history = backup_history(sets, t.backup_media).checkpoint()
    located = locate_backups(history, fleet_requests(sets, recovery_point)).checkpoint()
    return log_chain(history, located).select("database_name", "recovery_point", "log_seq", "backup_set_id",
                                            "backup_start_date")


def file_relocations_job(spark, root: str, suffix: str = RESTORE_SUFFIX) -> DataFrame:
    return file_relocations(_tables(spark, root).database_files, suffix)


def restore_plan_job(spark, root: str, recovery_point: str = DEFAULT_RECOVERY_POINT, out_path: str | None = None) -> DataFrame:
    """Writes the plan as a table, to ``out_path`` or a new scratch location, and returns it as read back."""
    t = _tables(spark, root)
    sets = t.backup_sets
    plan = restore_plan(sets, t.backup_media, t.database_files, fleet_requests(sets, recovery_point))
    path = out_path or scratch_path(spark, "restore-plan")
    plan.drop("recovery_point").write.parquet(path)
    return spark.read.parquet(path)


def restore_time_estimate_job(spark, root: str, recovery_point: str = DEFAULT_RECOVERY_POINT) -> DataFrame:
    t = _tables(spark, root)
    sets = t.backup_sets
    return restore_time_estimate(sets, t.backup_media, fleet_requests(sets, recovery_point))


def restore_plan_check_job(spark, root: str, recovery_point: str = DEFAULT_RECOVERY_POINT) -> DataFrame:
    """The problems in the restore plan of every database of the fleet."""
    t = _tables(spark, root)
    return restore_plan_check(restore_plan_job(spark, root, recovery_point), t.backup_sets, t.database_files)
