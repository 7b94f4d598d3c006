"""Streaming jobs over the server event stream: event log ingest, window counts and alerting.

The stream is a folder of parquet files that arrive in ``received_at`` order;
each job runs with a checkpoint so that a restart neither loses nor repeats
output.  Event times are zone-less in the tables; watermarks need zoned
timestamps, so the stream casts ``received_at`` and ``logged_at`` in a UTC
session and casts results back.

* :func:`append_event_log` keeps a delivery unless the previous delivery of
  the same event arrived at most ``lateness`` before it, which it looks up in
  the micro-batch and in the stored arrival times of the days around it.
* :func:`error_counts_windowed` counts first deliveries in five-minute
  windows of logged time.  Repeats count once however late, so the event-id
  state has no expiry (use the RocksDB state store at scale); window counts
  are written per micro-batch as an upsert log, and the table's current
  value is the latest row per window.
* :func:`alert_stream` matches first deliveries against the rules, holds the
  firings until no earlier event can still arrive (``arrival_bound`` after
  their logged time, or the end of a bounded run), then throttles them,
  seeded by each alert's last kept firing, and appends the outbox.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.functions.exprs import epoch_micros
from fleetlens.operators.sequence import previous_row
from fleetlens.plans.events import alert_throttle, match_alerts, route_notifications
from fleetlens.sources.tables import SCHEMAS, is_missing

LOG_COLUMNS = ["event_id", "logged_at", "received_at", "server_name", "message_id", "severity", "args"]
WINDOW = "5 minutes"


def delivery_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """The event stream of a folder of parquet files, read with the declared schema of the event log."""
    return (spark.readStream.schema(SCHEMAS["error_log"]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def keep_deliveries(batch: DataFrame, earlier: DataFrame | None, lateness_seconds: int = 3600) -> DataFrame:
    """The rows of ``batch`` whose event was not delivered at most ``lateness`` before, in it or in ``earlier``.

    ``earlier`` has ``event_id`` and ``received_at`` of stored deliveries.  Of equal deliveries one is kept.
    The previous delivery is looked up per event and hour, so an event delivered very often is not one
    task's work.
    """
    tie = F.xxhash64(*batch.columns)
    rows = batch.select("event_id", "received_at", tie.alias("_tie"), F.struct(*batch.columns).alias("_row"))
    if earlier is not None:
        known = earlier.select("event_id", "received_at", F.lit(-(1 << 63)).cast("long").alias("_tie"), F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"))
        rows = rows.unionByName(known)
    rows = previous_row(rows, ["event_id"], ["received_at", "_tie"], ["received_at"], F.floor(epoch_micros("received_at") / 3_600_000_000))
    gap = epoch_micros("received_at") - epoch_micros("prev_received_at")
    return rows.where(F.col("_row").isNotNull() & (F.col("prev_received_at").isNull() | (gap > lateness_seconds * 1_000_000))).select("_row.*")


def stored_days(spark: SparkSession, path: str, schema: str, low: int, high: int) -> DataFrame | None:
    """The rows stored for the days from ``low`` to ``high``, counted from 1970, without a look at other days."""
    found = None
    for n in range(low, high + 1):
        try:
            day = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/day={dt.date(1970, 1, 1) + dt.timedelta(days=n)}")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            continue
        day = day.drop("day")
        found = day if found is None else found.unionByName(day)
    return found


def append_event_log(spark: SparkSession, source: str, table: str, checkpoint: str, lateness_seconds: int = 3600,
                     available_now: bool = True):
    """Append the kept deliveries of the stream to a parquet table partitioned by day of ``logged_at``.

    No delivery is too late: a backlog that arrives after newer files is compared with what was stored for
    its own time.  Arrival times are kept beside the checkpoint, by day, and a micro-batch lists and reads only the
    days from ``lateness`` before its own on, however long the stream has run.  Rows and arrival times are written in parts named by the
    micro-batch, one file a day; one that is repeated after a stop replaces its own parts.  Returns the started query
    (already finished when ``available_now``).
    """
    arrivals = f"{checkpoint.rstrip('/')}-arrivals"
    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LOG_COLUMNS)
        low, high = batch.agg(F.min("received_at"), F.max("received_at")).first()
        if low is None:
            return
        days = [(t.date() - dt.date(1970, 1, 1)).days for t in (low - dt.timedelta(seconds=lateness_seconds), high)]
        stored = stored_days(spark, arrivals, "event_id long, received_at timestamp_ntz, batch_id long", *days)
        kept = keep_deliveries(batch, None if stored is None else stored.where(F.col("batch_id") < batch_id), lateness_seconds)
        parts = ((kept.withColumn("day", F.to_date("logged_at")), table), (batch.select("event_id", "received_at", F.to_date("received_at").alias("day")), arrivals))
        for rows, path in parts:
            # Rows of one day meet in one task, or in several if adaptive execution finds them too many.
            (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path))

    writer = delivery_stream(spark, source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_event_log(spark: SparkSession, table: str) -> DataFrame:
    """The event log table written by :func:`append_event_log`."""
    return spark.read.parquet(table).select(*LOG_COLUMNS, "day")


def error_counts_windowed(spark: SparkSession, source: str, table: str, checkpoint: str,
                          available_now: bool = True):
    """Distinct events per server, severity and five-minute window of logged time, kept up to date.

    Each micro-batch writes the windows it changed, tagged with its batch id,
    to ``table``; a replayed batch overwrites its own part.
    """
    first = delivery_stream(spark, source).dropDuplicates(["event_id"])
    counts = first.groupBy("server_name", F.window(F.col("logged_at").cast("timestamp"), WINDOW).alias("w"),
                           "severity").agg(F.count(F.lit(1)).alias("events"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("server_name", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "severity",
                      "events", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}"))

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: the row of each window from the latest batch that changed it."""
    changes = spark.read.parquet(table)
    return changes.groupBy("server_name", "window_start", "severity").agg(
        F.max_by("events", "batch_id").alias("events"))


# Alerting.

# Batches probed one by one for the latest marks after a restart before all marks are read.
RESTART_PROBES = 8
# The release that follows the end of the input; no micro-batch has this number.
FINAL_RELEASE = 1 << 62

FIRING_COLUMNS = ["event_id", "alert_name", "logged_at", "server_name", "message_id", "severity",
                  "notification_message", "job_name", "delay_between_responses", "notifications"]


def _ntz_lit(d: dt.datetime):
    return F.expr(f"TIMESTAMP_NTZ'{d.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


class AlertStream:
    """Paths of one alerting pipeline: held firings, released outbox and release marks.

    ``firings/batch_id=N`` holds the firings of micro-batch N,
    ``outbox/release=N`` the outbox rows released by N, ``marks/release=N``
    the horizon, each alert's last kept firing and ``live_from``, the oldest
    batch that may still hold unreleased firings, after N.  Every part is
    written with overwrite, so replaying a batch rewrites the same part.

    A release reads only the firing parts from ``live_from`` on and, once
    this object has written a release, only that release's marks, so the
    work per micro-batch does not grow with the age of the stream.  After a
    restart the first release looks for the latest marks among the last few
    batches, and reads them all only when none of those released.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.firings = f"{self.root}/firings"
        self.outbox = f"{self.root}/outbox"
        self.marks = f"{self.root}/marks"
        self.kept = f"{self.root}/kept"
        self.checkpoint = f"{self.root}/checkpoint"
        self.latest_release: int | None = None

    def previous_marks(self, spark: SparkSession, release: int) -> DataFrame | None:
        if self.latest_release is not None and self.latest_release < release:
            return spark.read.option("basePath", self.marks).parquet(f"{self.marks}/release={self.latest_release}")
        # After a restart the latest release is almost always one of the last few batches.
        for earlier in range(release - 1, max(-1, release - 1 - RESTART_PROBES), -1):
            try:
                return spark.read.option("basePath", self.marks).parquet(f"{self.marks}/release={earlier}")
            except AnalysisException as error:
                if not is_missing(error):
                    raise
        marks = _read_or_none(spark, self.marks)
        if marks is None:
            return None
        marks = marks.where(F.col("release") < release)
        last = marks.agg(F.max("release")).first()[0]
        return None if last is None else marks.where(F.col("release") == last)

    def held_firings(self, spark: SparkSession, live_from: int, upto: int | None) -> DataFrame | None:
        """Firing parts of batches ``live_from`` to ``upto`` (to the newest when None)."""
        if upto is not None:
            try:
                return spark.read.option("basePath", self.firings).parquet(
                    *[f"{self.firings}/batch_id={b}" for b in range(live_from, upto + 1)])
            except AnalysisException as error:
                if not is_missing(error):
                    raise
        firings = _read_or_none(spark, self.firings)
        if firings is None:
            return None
        firings = firings.where(F.col("batch_id") >= live_from)
        return firings if upto is None else firings.where(F.col("batch_id") <= upto)

    def unsuppressed(self, spark: SparkSession, release: int, late: DataFrame, low: dt.datetime, high: dt.datetime, longest: int | None) -> DataFrame:
        """The ``late`` firings, logged from ``low`` to ``high``, without a firing kept by an earlier release within their delay before them.

        Only kept firings at most the ``longest`` delay before them are read, and compared with those of about the same time.
        """
        before = _read_or_none(spark, self.kept)
        if before is None or not longest or longest <= 0:
            return late
        width = longest * 1_000_000
        slot = lambda c: F.floor(epoch_micros(c) / width)
        near = F.col("logged_at").between(_ntz_lit(low - dt.timedelta(seconds=longest)), _ntz_lit(high))
        before = before.where((F.col("release") < release) & near).select(
            F.col("alert_name").alias("_alert"), F.col("logged_at").alias("_kept"), F.explode(F.array(slot("logged_at"), slot("logged_at") + 1)).alias("_slot"))
        gap = epoch_micros("logged_at") - epoch_micros("_kept")
        return late.join(before, (F.col("alert_name") == F.col("_alert")) & (slot("logged_at") == F.col("_slot")) & (gap >= 0)
                         & (gap < F.col("delay_between_responses") * F.lit(1_000_000).cast("long")), "left_anti")

    def release(self, spark: SparkSession, release: int, horizon: dt.datetime | None) -> None:
        """Throttle and route the held firings logged before ``horizon`` (all when None) and not yet released."""
        prev = self.previous_marks(spark, release)
        state = None
        if prev is not None:
            # Marks written before ``live_from`` existed send a release back to the first batch.
            live = F.col("live_from") if "live_from" in prev.columns else F.lit(None).cast("long")
            state = prev.where(F.col("alert_name").isNull()).select(
                "release", "horizon", live.alias("live_from")).first()
        live_from = 0 if state is None or state["live_from"] is None else int(state["live_from"])
        firings = self.held_firings(spark, live_from, release if horizon is not None else None)
        if firings is None:
            return
        prev_horizon = None if state is None else state["horizon"]
        window = F.lit(True)
        if prev_horizon is not None:
            window = window & (F.col("logged_at") >= _ntz_lit(prev_horizon))
        if horizon is not None:
            window = window & (F.col("logged_at") < _ntz_lit(horizon))
        due = firings.where(window).select(*FIRING_COLUMNS)
        last_kept = (prev.where(F.col("alert_name").isNotNull()).select("alert_name", "last_kept")
                     if prev is not None else None)
        if last_kept is not None:
            seeds = last_kept.join(due.select("alert_name", "delay_between_responses").distinct(), "alert_name")
            seed_rows = seeds.select(
                F.lit(-1).cast("long").alias("event_id"), "alert_name", F.col("last_kept").alias("logged_at"),
                *[F.lit(None).cast(due.schema[c].dataType).alias(c) for c in FIRING_COLUMNS[3:-2]],
                "delay_between_responses", F.lit(None).cast(due.schema["notifications"].dataType)
                .alias("notifications"))
            candidates = due.unionByName(seed_rows.select(*FIRING_COLUMNS))
        else:
            candidates = due
        kept = alert_throttle(candidates).where(F.col("event_id") != -1)
        kept = kept.checkpoint()
        outbox = route_notifications(kept)
        if state is not None:
            # Firings that arrived after their logged time was released are throttled by what was kept before them.
            late = firings.where((F.col("logged_at") < _ntz_lit(prev_horizon))
                                 & (F.col("batch_id") > state["release"])).select(*FIRING_COLUMNS)
            span = late.agg(F.min("logged_at"), F.max("logged_at"), F.max("delay_between_responses")).first()
            if span[0] is not None:
                late = alert_throttle(self.unsuppressed(spark, release, late, *span)).checkpoint()
                late.select("alert_name", "logged_at").write.mode("overwrite").parquet(f"{self.kept}/release={release}/late=1")
                outbox = outbox.unionByName(route_notifications(late))
        outbox.write.mode("overwrite").parquet(f"{self.outbox}/release={release}")
        kept.select("alert_name", "logged_at").write.mode("overwrite").parquet(f"{self.kept}/release={release}/late=0")
        new_last = kept.groupBy("alert_name").agg(F.max("logged_at").alias("last_kept"))
        carried = new_last if last_kept is None else (
            last_kept.join(new_last.select("alert_name"), "alert_name", "left_anti").unionByName(new_last))
        # The oldest batch still holding a firing at or after the new horizon.
        held = None if horizon is None else firings.where(F.col("logged_at") >= _ntz_lit(horizon)).agg(
            F.min("batch_id")).first()[0]
        next_live = release + 1 if held is None else int(held)
        mark_time = horizon if horizon is not None else dt.datetime(9999, 12, 31)
        marks = carried.select("alert_name", "last_kept").unionByName(
            spark.createDataFrame([(None, None)], "alert_name string, last_kept timestamp_ntz"))
        (marks.withColumn("horizon", _ntz_lit(mark_time)).withColumn("live_from", F.lit(next_live).cast("long"))
         .write.mode("overwrite").parquet(f"{self.marks}/release={release}"))
        self.latest_release = release


def alert_stream(spark: SparkSession, source: str, rules: DataFrame, root: str, arrival_bound_seconds: int = 86400,
                 available_now: bool = True, input_complete: bool = False):
    """Streaming alerting: first deliveries, rule matching, held throttling and an append-only outbox.

    Firings are released in logged-time order once the stream's arrival
    time has passed their logged time by ``arrival_bound_seconds``.  The rest
    stays held for the next run, unless the caller says that the input is
    complete: then it is released too, and no run may follow.  Returns the
    started query (finished when ``available_now``).
    """
    paths = AlertStream(root)
    if _read_or_none(spark, f"{paths.marks}/release={FINAL_RELEASE}") is not None:
        raise ValueError(f"the input of {root} was declared complete")
    first = delivery_stream(spark, source).dropDuplicates(["event_id"])
    bound = dt.timedelta(seconds=arrival_bound_seconds)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept until both jobs are done, as each of them would look up all events seen so far again.
        batch = batch.select("event_id", "received_at", "logged_at", "server_name", "message_id", "severity", "message_text").persist()
        match_alerts(batch, rules).write.mode("overwrite").parquet(f"{paths.firings}/batch_id={batch_id}")
        latest = batch.agg(F.max("received_at")).first()[0]
        batch.unpersist()
        if latest is not None:
            paths.release(spark, batch_id, latest - bound)

    writer = first.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(on_batch)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if input_complete:
            paths.release(spark, FINAL_RELEASE, None)
    return query


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The outbox rows released so far."""
    return spark.read.parquet(AlertStream(root).outbox).drop("release")
