"""Scheduled agent jobs: run history reports, run reassembly, failure rates and schedule checks.

``job_history`` holds one row per step execution plus one outcome row
(``step_id`` 0) per finished run; a run still in progress has no outcome row.
Deliveries may repeat rows, so every job works on distinct rows, found by
``instance_id`` (rows equal in it are copies).  Some job ids are hot, so no job
puts all rows of one job on one task: runs are reassembled with a bucketed
as-of lookup and schedules are checked with an equi-join on ten-minute
buckets.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import (date_time_ntz, epoch_micros, floor_div, hhmmss_seconds, ntz,
                                       yyyymmdd_date)
from fleetlens.operators.sequence import asof_join
from fleetlens.sources.tables import Tables

# Run status codes of the history table.
FAILED, SUCCEEDED, RETRY, CANCELED, IN_PROGRESS = 0, 1, 2, 3, 4
# Schedule frequency types that expand into due times: once, daily, weekly.
ONCE, DAILY, WEEKLY = 1, 4, 8
# Sub-day units: once a day, every n minutes, every n hours (seconds per unit).
SUBDAY_SECONDS = {4: 60, 8: 3600}
# Instance ids per bucket of the run reassembly; bounds the rows of one job on one task.
INSTANCE_BUCKET = 1 << 16
# A scheduled run counts as started on time within this many minutes of its due time.
ON_TIME_MINUTES = 10


def distinct_history(history: DataFrame) -> DataFrame:
    """One row per ``instance_id`` (repeated deliveries are exact copies)."""
    return history.dropDuplicates(["instance_id"])


def run_start(date_col: str = "run_date", time_col: str = "run_time") -> Column:
    return date_time_ntz(date_col, time_col)


def job_history_report(history: DataFrame, jobs: DataFrame, job_name: str | None = None,
                       message_id: int | None = None, severity: int | None = None,
                       run_status: int | None = None) -> DataFrame:
    """History rows of known jobs passing every given filter; repeated deliveries stay."""
    h = history
    if message_id is not None:
        h = h.where(F.col("sql_message_id") == message_id)
    if severity is not None:
        h = h.where(F.col("sql_severity") == severity)
    if run_status is not None:
        h = h.where(F.col("run_status") == run_status)
    j = jobs.select("job_id", "job_name")
    if job_name is not None:
        j = j.where(F.col("job_name") == job_name)
    return h.join(j, "job_id").select(
        "instance_id", "job_id", "job_name", "step_id", "step_name", "sql_message_id", "sql_severity", "run_status",
        run_start().alias("run_start"), "message")


def job_activity(history: DataFrame, jobs: DataFrame, as_of: str = "2026-09-20 12:00:00",
                 owner: str | None = None, enabled: bool | None = None) -> DataFrame:
    """Each job's latest run started by ``as_of`` and its state: executing, idle or never run.

    A run is an outcome row or an in-progress row.  The latest is a grouped
    ``max`` of ``(start, instance_id, status)``, which combines map-side.
    """
    runs = history.where((F.col("step_id") == 0) | (F.col("run_status") == IN_PROGRESS)).select(
        "job_id", run_start().alias("start"), "instance_id", "run_status").where(F.col("start") <= ntz(as_of))
    latest = runs.groupBy("job_id").agg(F.max(F.struct("start", "instance_id", "run_status")).alias("_r"))
    j = jobs.select("job_id", "job_name", "owner_login", "enabled")
    if owner is not None:
        j = j.where(F.col("owner_login") == owner)
    if enabled is not None:
        j = j.where(F.col("enabled") == enabled)
    state = (F.when(F.col("_r").isNull(), F.lit("never run"))
             .when(F.col("_r.run_status") == IN_PROGRESS, F.lit("executing")).otherwise(F.lit("idle")))
    return j.join(latest, "job_id", "left").select(
        "job_id", "job_name", "owner_login", "enabled", F.col("_r.start").alias("last_run_start"),
        F.col("_r.run_status").alias("last_status"), state.alias("state"))


def job_step_log_summary(history: DataFrame, jobs: DataFrame, job_name: str | None = None,
                         step_id: int | None = None) -> DataFrame:
    """Entries, total characters and first and last write of each job step's log.

    The step log holds one entry per distinct step row: its message, written
    at the row's run date and time.
    """
    steps = distinct_history(history.where(F.col("step_id") > 0))
    if step_id is not None:
        steps = steps.where(F.col("step_id") == step_id)
    written = run_start()
    summary = steps.groupBy("job_id", "step_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum(F.char_length("message")).cast("long").alias("total_chars"),
        F.min(written).alias("first_written"), F.max(written).alias("last_written"))
    names = jobs.select("job_id", "job_name")
    out = summary.join(names, "job_id", "left")
    if job_name is not None:
        out = out.where(F.col("job_name") == job_name)
    return out.select("job_id", "job_name", "step_id", "entries", "total_chars", "first_written", "last_written")


def job_runs(history: DataFrame) -> DataFrame:
    """Runs reassembled from step rows: outcome, start, steps, failing step and duration.

    Each step row belongs to the first outcome row of its job after it (an
    as-of lookup bucketed by instance id); step rows with none form the job's
    open run.  An outcome row with no steps before it is a run of no steps,
    keyed and timed by the outcome row itself.
    """
    rows = distinct_history(history).select("job_id", "instance_id", "step_id", "run_status", "run_date", "run_time",
                                            "run_duration")
    steps = rows.where(F.col("step_id") > 0)
    outcomes = rows.where(F.col("step_id") == 0)
    bucket = floor_div(F.col("instance_id"), INSTANCE_BUCKET)
    owned = asof_join(steps, outcomes.select("job_id", "instance_id"), ["job_id"], ["instance_id"], ["instance_id"],
                      [], bucket, bucket, direction="forward", strict=True, name="_close")
    per_run = owned.groupBy("job_id", F.col("_close.o0").alias("run_instance_id")).agg(
        F.min(F.struct("instance_id", run_start().alias("start"))).alias("_first"),
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.min(F.when(F.col("run_status") == FAILED, F.col("step_id"))).alias("failed_step"))
    closed = outcomes.select(F.col("job_id").alias("_ojob"), F.col("instance_id").alias("run_instance_id"),
                             F.col("run_status").alias("outcome"), run_start().alias("_ostart"),
                             hhmmss_seconds("run_duration").alias("duration_sec"))
    # The open runs have a NULL run_instance_id, which the join key never matches.
    joined = per_run.join(closed, "run_instance_id", "full_outer").select(
        F.coalesce(F.col("job_id"), F.col("_ojob")).alias("job_id"),
        F.coalesce(F.col("_first.instance_id"), F.col("run_instance_id")).alias("first_instance_id"),
        "run_instance_id", "outcome", F.coalesce(F.col("_first.start"), F.col("_ostart")).alias("start"),
        F.coalesce(F.col("steps"), F.lit(0)).alias("steps"), "failed_step", "duration_sec")
    return joined


def job_failure_rates(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job and run day: runs, failures, cancels and the failure share, over distinct outcome rows."""
    outcomes = distinct_history(history.where(F.col("step_id") == 0))
    per_day = outcomes.groupBy("job_id", yyyymmdd_date("run_date").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("run_status") == FAILED, 1)).alias("failed"),
        F.count(F.when(F.col("run_status") == CANCELED, 1)).alias("canceled"))
    return per_day.join(jobs.select("job_id", "job_name"), "job_id", "left").select(
        "job_id", "job_name", "day", "runs", "failed", "canceled",
        (F.col("failed") / F.col("runs")).cast("double").alias("failure_rate"))


def schedule_occurrences(jobs: DataFrame, start: str = "2026-09-01 00:00:00",
                         end: str = "2026-09-08 00:00:00") -> DataFrame:
    """Due times in ``[start, end)`` of the enabled schedules of enabled jobs, one row per job and due time.

    Days of the window are generated per schedule (a handful), then each
    day's times; only once, daily and weekly schedules expand.  Weekly
    recurrence counts Sunday-based weeks from the week of the schedule's
    active start date.
    """
    attached = jobs.select("job_id", "enabled", F.explode("schedules").alias("s"))
    job_count = attached.groupBy(F.col("s.schedule_id").alias("schedule_id")).agg(
        F.countDistinct("job_id").alias("job_count"))
    live = attached.where(F.col("enabled") & F.col("s.enabled")).select("job_id", "s.*")
    first_day, last_day = ntz(start).cast("date"), ntz(end).cast("date")
    active_from = yyyymmdd_date("active_start_date")
    active_to = yyyymmdd_date("active_end_date")
    days = live.select("*", F.explode(F.sequence(first_day, last_day)).alias("day")).where(
        (F.col("day") >= active_from) & ((F.col("day") <= active_to) | active_to.isNull()))
    since = F.datediff("day", active_from)
    week_start = F.date_sub(active_from, F.dayofweek(active_from) - 1)
    weeks = floor_div(F.datediff("day", week_start), 7)
    every = F.greatest(F.coalesce(F.col("freq_recurrence_factor"), F.lit(0)), F.lit(1))
    day_bit = F.pow(F.lit(2), F.dayofweek("day") - 1).cast("int")
    due_day = (F.when(F.col("freq_type") == ONCE, F.col("day") == active_from)
               .when(F.col("freq_type") == DAILY, F.pmod(since, F.greatest(F.col("freq_interval"), F.lit(1))) == 0)
               .when(F.col("freq_type") == WEEKLY, ((F.col("freq_interval").bitwiseAND(day_bit)) != 0)
                     & (F.pmod(weeks, every) == 0))
               .otherwise(F.lit(False)))
    first_sec = hhmmss_seconds("active_start_time")
    last_sec = hhmmss_seconds("active_end_time")
    unit = (F.when(F.col("freq_subday_type") == 4, F.lit(SUBDAY_SECONDS[4]))
            .when(F.col("freq_subday_type") == 8, F.lit(SUBDAY_SECONDS[8])))
    step = unit * F.col("freq_subday_interval")
    repeats = (F.col("freq_type") != ONCE) & step.isNotNull() & (step > 0) & (last_sec >= first_sec)
    seconds = F.when(repeats, F.sequence(first_sec, last_sec, step)).otherwise(F.array(first_sec))
    times = days.where(due_day).select("job_id", "schedule_id", "day", F.explode(seconds).alias("_sec"))
    due_at = F.timestamp_add("SECOND", F.col("_sec"), F.col("day").cast("timestamp_ntz"))
    occ = times.select("job_id", "schedule_id", due_at.alias("due_at")).where(
        (F.col("due_at") >= ntz(start)) & (F.col("due_at") < ntz(end))).distinct()
    return occ.join(job_count, "schedule_id").select("job_id", "schedule_id", "due_at", "job_count")


def missed_schedules(jobs: DataFrame, history: DataFrame, start: str = "2026-09-01 00:00:00",
                     end: str = "2026-09-08 00:00:00") -> DataFrame:
    """Occurrences with no run of the job started within ``[due_at, due_at + 10 minutes)``.

    Run starts are placed in their own ten-minute bucket and the one before,
    so each occurrence needs only an equi-join on ``(job_id, bucket)`` plus a
    range check: the work per task is bounded by one job's runs in twenty
    minutes, however hot the job.
    """
    window_us = ON_TIME_MINUTES * 60 * 1_000_000
    occ = schedule_occurrences(jobs, start, end).select("job_id", "schedule_id", "due_at")
    # As plain numbers, the days of the window reach the scan.
    first, last = (int(f"{t:%Y%m%d}") for t in (datetime.fromisoformat(start), datetime.fromisoformat(end) + timedelta(minutes=ON_TIME_MINUTES)))
    in_window = (F.col("step_id") == 0) & F.col("run_date").between(first, last)
    starts = history.where(in_window).select("job_id", run_start().alias("started")).where(
        F.col("started").isNotNull())
    b = floor_div(epoch_micros("started"), window_us)
    runs = starts.select(F.col("job_id").alias("_job"), "started",
                         F.explode(F.array(b, b - 1)).alias("_bucket")).dropDuplicates(["_job", "started", "_bucket"])
    occ_b = occ.withColumn("_bucket", floor_div(epoch_micros("due_at"), window_us))
    on_time = ((occ_b["job_id"] == runs["_job"]) & (occ_b["_bucket"] == runs["_bucket"])
               & (runs["started"] >= occ_b["due_at"])
               & (runs["started"] < F.timestamp_add("MINUTE", F.lit(ON_TIME_MINUTES), occ_b["due_at"])))
    return occ_b.join(runs, on_time, "left_anti").select("job_id", "schedule_id", "due_at")


# Jobs over a folder of the fleet's tables, with the default parameters.

def job_history_report_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return job_history_report(t.job_history, t.jobs, run_status=FAILED)


def job_activity_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return job_activity(t.job_history, t.jobs)


def job_step_log_summary_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return job_step_log_summary(t.job_history, t.jobs)


def job_runs_job(spark, root: str) -> DataFrame:
    return job_runs(Tables(spark, root).job_history)


def job_failure_rates_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return job_failure_rates(t.job_history, t.jobs)


def schedule_occurrences_job(spark, root: str) -> DataFrame:
    return schedule_occurrences(Tables(spark, root).jobs)


def missed_schedules_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missed_schedules(t.jobs, t.job_history)
