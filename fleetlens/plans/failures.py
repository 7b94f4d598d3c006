"""What else went on at a server while a job run failed there, and which messages come before failures.

Runs are listed in every hour that they touch and meet events, sessions and commands of the same server and
hour, so no task compares a whole server's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_micros, floor_div, hhmmss_seconds
from fleetlens.plans.jobs import FAILED, run_start
from fleetlens.sources.tables import Tables

KEYS = ["server_name", "_hour"]


def _hour(time: str | Column) -> Column:
    return floor_div(epoch_micros(time), 3_600_000_000)


def failed_runs(history: DataFrame) -> DataFrame:
    """Every failed run once, with its server and the times between which it ran."""
    seconds = hhmmss_seconds("run_duration")
    return (history.where((F.col("step_id") == 0) & (F.col("run_status") == FAILED)).dropDuplicates(["instance_id"])
            .select("instance_id", "job_id", F.col("server").alias("server_name"), run_start().alias("started"),
                    (run_start() + F.make_dt_interval(secs=seconds)).alias("ended")))


def failure_context(history: DataFrame, error_log: DataFrame, snapshots: DataFrame, commands: DataFrame) -> DataFrame:
    """Per failed run: logged events and the worst of them, blocked sessions, and commands with their failures.

    Both ends of a run belong to it.  Events and commands that were delivered again count once.  A command
    without an end is not counted.  A run during which nothing happened has counts of 0.
    """
    runs = failed_runs(history)
    hours = runs.select("instance_id", "server_name", "started", "ended", F.explode(F.sequence(_hour("started"), _hour("ended"))).alias("_hour"))

    logged = error_log.select("server_name", "event_id", "logged_at", "severity", "message_id")
    events = (logged.withColumn("_hour", _hour("logged_at")).join(hours, KEYS).where("logged_at between started and ended")
              .groupBy("instance_id").agg(F.count_distinct("event_id").alias("events"),
                                          F.min(F.struct((-F.col("severity")).alias("s"), "message_id")).alias("_worst")))

    blocked = snapshots.where("blocking_session_id != 0 and blocking_session_id != session_id")
    sessions = (blocked.select("server_name", "collection_time", _hour("collection_time").alias("_hour")).join(hours, KEYS)
                .where("collection_time between started and ended").groupBy("instance_id").agg(F.count(F.lit(1)).alias("blocked_sessions")))

    finished = commands.where("end_time is not null").select("server_name", "id", "start_time", "end_time", "error_number")
    # A command and a run may share several hours; they meet in the one in which the later of them began.
    maintenance = (finished.withColumn("_hour", F.explode(F.sequence(_hour("start_time"), _hour("end_time")))).join(hours, KEYS)
                   .where((F.col("start_time") <= F.col("ended")) & (F.col("end_time") >= F.col("started"))
                          & (_hour(F.greatest("start_time", "started")) == F.col("_hour")))
                   .groupBy("instance_id").agg(F.count_distinct("id").alias("commands"),
                                               F.count_distinct(F.when(F.col("error_number") != 0, F.col("id"))).alias("failed_commands")))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    found = runs.join(events, "instance_id", "left").join(sessions, "instance_id", "left").join(maintenance, "instance_id", "left")
    return found.select("instance_id", "job_id", "server_name", "started", "ended", count("events"), (-F.col("_worst.s")).alias("worst_severity"),
                        F.col("_worst.message_id").alias("worst_message_id"), count("blocked_sessions"), count("commands"), count("failed_commands"))


def failure_precursors(error_log: DataFrame, history: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Per message id: how often a job fails on the same server within the window after it, compared with any message.

    ``share`` of the message's events are followed by a failure; ``lift`` is that over the share of all events, NULL
    if none is followed.  Events and failures delivered again count once.

    Time is cut into slices as long as the window.  What follows an event lies in its own slice or the next one, where
    the last or the first failure tells whether there is one.  What comes before a failure is told by the first
    or last event of each message in a slice.  So no event meets more than two rows, however many jobs fail.
    """
    length = window_seconds * 1_000_000
    logged = error_log.select("message_id", "event_id", "server_name", epoch_micros("logged_at").alias("at"))
    logged = logged.withColumn("slice", floor_div(F.col("at"), length))
    failed = failed_runs(history).select("instance_id", "server_name", epoch_micros("started").alias("failed_at")).where("failed_at is not null")
    failed = failed.withColumn("slice", floor_div(F.col("failed_at"), length))
    keys = ["server_name", "slice"]

    # An event sees the failures of its own slice as "last_here" and those of the next as "first_next".
    none = F.lit(None).cast("long")
    sides = failed.select("server_name", F.inline(F.array(
        F.struct(F.col("slice"), F.col("failed_at").alias("here"), none.alias("next")),
        F.struct((F.col("slice") - 1).alias("slice"), none.alias("here"), F.col("failed_at").alias("next")))))
    ahead = sides.groupBy(*keys).agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
    is_followed = F.coalesce(F.col("last_here") > F.col("at"), F.lit(False)) | F.coalesce(F.col("first_next") <= F.col("at") + length, F.lit(False))
    events = logged.join(ahead, keys, "left").groupBy("event_id", "message_id").agg(F.max(is_followed).alias("followed"))
    per_message = events.groupBy("message_id").agg(F.count(F.lit(1)).alias("events"), F.count_if("followed").alias("followed"))
    overall = events.groupBy("event_id").agg(F.max("followed").alias("followed")).agg((F.count_if("followed") / F.count(F.lit(1))).alias("usual"))

    spans = logged.groupBy("message_id", *keys).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    behind = spans.select("message_id", "server_name", F.inline(F.array(
        F.struct(F.col("slice"), F.col("first"), none.alias("last")), F.struct((F.col("slice") + 1).alias("slice"), none.alias("first"), F.col("last")))))
    announced = (failed.join(behind, keys).where((F.col("first") < F.col("failed_at")) | (F.col("last") >= F.col("failed_at") - length))
                 .groupBy("message_id").agg(F.count_distinct("instance_id").alias("failures")))

    share = F.col("followed") / F.col("events")
    return (per_message.join(announced, "message_id", "left").crossJoin(F.broadcast(overall))  # one row
            .select("message_id", "events", "followed", F.coalesce("failures", F.lit(0)).alias("failures"), share.alias("share"),
                    F.try_divide(share, "usual").alias("lift")))


def failure_context_job(spark, root: str) -> DataFrame:
    """The surroundings of every failed run of the fleet."""
    t = Tables(spark, root)
    return failure_context(t.job_history, t.error_log, t.session_snapshots, t.command_log)


def failure_precursors_job(spark, root: str) -> DataFrame:
    """The messages that announce failed jobs of the fleet."""
    t = Tables(spark, root)
    return failure_precursors(t.error_log, t.job_history)
