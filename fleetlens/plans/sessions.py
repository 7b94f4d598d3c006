"""Session snapshots: current activity, blocking chains, waits, idle transactions and logins.

Each snapshot is one ``collection_time`` of one server and lists its
sessions.  Blocking chains are walked by pointer doubling over the blocked
sessions only, so a chain of length n takes log2(n) joins and no snapshot is
ever gathered on one task.  Streaks over consecutive snapshots use snapshot
ordinals numbered per server in day buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_day, ntz
from fleetlens.operators.sequence import numbered
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import Tables

IDLE_COMMAND = "AWAITING COMMAND"
SNAPSHOT = ["server_name", "collection_time"]
# Register exponent of the distinct-host sketch: 2^14 registers, about 0.8% relative error.
HOST_SKETCH_LG_K = 14


def session_activity(snapshots: DataFrame, as_of: str = "2026-09-20 12:00:00", login: str | None = None,
                     active_only: bool = False) -> DataFrame:
    """Sessions of each server's latest snapshot taken by ``as_of``.

    The latest time per server is a grouped ``max`` (one row per server),
    joined back on ``(server_name, collection_time)``.
    """
    upto = snapshots.where(F.col("collection_time") <= ntz(as_of))
    latest = upto.groupBy("server_name").agg(F.max("collection_time").alias("collection_time"))
    rows = upto.join(latest, SNAPSHOT, "left_semi")
    if login is not None:
        rows = rows.where(F.col("login_name") == login)
    if active_only:
        rows = rows.where(F.col("command") != IDLE_COMMAND)
    return rows.select("server_name", "collection_time", "session_id", "login_name", "database_name", "status",
                       "command", "blocking_session_id")


def blocking_chains(snapshots: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Head and depth of the blocking chain of every blocked session; cycles get NULL head and depth.

    State per blocked session: a pointer ``ptr`` some ``d`` steps ahead.
    Each round joins the unresolved sessions with the state at their
    pointer: a pointer to a session that is not blocked (or absent) is the
    head; a pointer to a resolved session inherits its head; otherwise the
    pointer jumps to that session's pointer, doubling ``d``.  A session
    still unresolved after as many steps as its snapshot has blocked
    sessions walks a cycle.  Every round is checkpointed.
    """
    spark = snapshots.sparkSession
    checkpoint_root(spark)
    blocked = snapshots.where(F.col("blocking_session_id").isNotNull() & (F.col("blocking_session_id") != 0)
                              & (F.col("blocking_session_id") != F.col("session_id"))).select(
        *SNAPSHOT, "session_id", F.col("blocking_session_id").alias("ptr"))
    sizes = blocked.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("_n"))
    state = blocked.join(sizes, SNAPSHOT).select(
        *SNAPSHOT, "session_id", "ptr", F.lit(1).alias("d"), F.lit(None).cast("int").alias("head"),
        F.lit(None).cast("int").alias("depth"), "_n")
    # A pointer to a session that is not blocked in the snapshot resolves at once.
    blocked_ids = blocked.select(*SNAPSHOT, F.col("session_id").alias("ptr"), F.lit(True).alias("_b"))
    state = state.join(blocked_ids, [*SNAPSHOT, "ptr"], "left").select(
        *SNAPSHOT, "session_id", "ptr", "d",
        F.when(F.col("_b").isNull(), F.col("ptr")).alias("head"),
        F.when(F.col("_b").isNull(), F.col("d")).alias("depth"), "_n").checkpoint()
    for _ in range(max_rounds):
        open_rows = state.where(F.col("head").isNull() & (F.col("d") < F.col("_n")))
        if open_rows.isEmpty():
            break
        nxt = state.select(*SNAPSHOT, F.col("session_id").alias("ptr"), F.col("ptr").alias("_ptr2"),
                           F.col("d").alias("_d2"), F.col("head").alias("_head2"), F.col("depth").alias("_depth2"))
        stepped = open_rows.join(nxt, [*SNAPSHOT, "ptr"]).select(
            *SNAPSHOT, "session_id",
            F.col("_ptr2").alias("ptr"),
            (F.col("d") + F.col("_d2")).alias("d"),
            F.col("_head2").alias("head"),
            (F.col("d") + F.col("_depth2")).alias("depth"), "_n")
        done = state.join(open_rows.select(*SNAPSHOT, "session_id"), [*SNAPSHOT, "session_id"], "left_anti")
        state = done.unionByName(stepped).checkpoint()
    else:
        raise RuntimeError("blocking chains did not resolve")
    cycle = F.col("head").isNull()
    return state.select(*SNAPSHOT, "session_id", F.col("head").alias("head_session_id"),
                        F.col("depth").cast("int").alias("depth"), cycle.alias("cycle"))


def wait_summary(snapshots: DataFrame) -> DataFrame:
    """Per server, day and wait type: samples, total and largest wait."""
    return (snapshots.where(F.col("wait_type").isNotNull())
            .groupBy("server_name", F.to_date("collection_time").alias("day"), "wait_type")
            .agg(F.count(F.lit(1)).alias("samples"), F.sum("wait_ms").cast("long").alias("total_wait_ms"),
                 F.max("wait_ms").cast("long").alias("max_wait_ms")))


def idle_open_transactions(snapshots: DataFrame, min_snapshots: int = 2) -> DataFrame:
    """Streaks of consecutive snapshots in which a session sleeps holding an open transaction.

    Snapshots are numbered per server; the hits of one ``(session_id,
    login_name)`` are numbered too, and the difference of the two numbers is
    constant along a streak (gaps and islands).
    """
    times = snapshots.select(*SNAPSHOT).distinct()
    ordinals = numbered(times, ["server_name"], ["collection_time"], epoch_day("collection_time"), name="_snap")
    hits = snapshots.where((F.col("status") == "sleeping") & (F.col("open_tran_count") > 0)).select(
        *SNAPSHOT, "session_id", "login_name").join(ordinals, SNAPSHOT)
    key = ["server_name", "session_id", "login_name"]
    hits = numbered(hits, key, ["_snap"], epoch_day("collection_time"), name="_hit")
    streaks = hits.groupBy(*key, (F.col("_snap") - F.col("_hit")).alias("_island")).agg(
        F.min("collection_time").alias("first_seen"), F.max("collection_time").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("snapshots"))
    return streaks.where(F.col("snapshots") >= min_snapshots).select(*key, "first_seen", "last_seen", "snapshots")


def login_activity_daily(snapshots: DataFrame) -> DataFrame:
    """Per login and day: distinct sessions, hosts, programs and databases, and CPU used."""
    return snapshots.groupBy("login_name", F.to_date("collection_time").alias("day")).agg(
        F.countDistinct("server_name", "session_id").alias("sessions"),
        F.countDistinct("host_name").alias("hosts"), F.countDistinct("program_name").alias("programs"),
        F.countDistinct("database_name").alias("databases"), F.sum("cpu_ms").cast("long").alias("cpu_ms"))


def distinct_hosts_approx(snapshots: DataFrame, lg_k: int = HOST_SKETCH_LG_K) -> DataFrame:
    """Per server: exact rows and an HLL estimate of distinct hosts.

    The sketch is built per task and merged, so its memory is bounded per
    server however many rows it has; it counts small sets exactly.
    """
    return snapshots.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("host_name", lg_k)).alias("hosts"))


# Jobs over a folder of the fleet's tables, with the default parameters.

def session_activity_job(spark, root: str) -> DataFrame:
    return session_activity(Tables(spark, root).session_snapshots)


def blocking_chains_job(spark, root: str) -> DataFrame:
    return blocking_chains(Tables(spark, root).session_snapshots)


def wait_summary_job(spark, root: str) -> DataFrame:
    return wait_summary(Tables(spark, root).session_snapshots)


def idle_open_transactions_job(spark, root: str) -> DataFrame:
    return idle_open_transactions(Tables(spark, root).session_snapshots)


def login_activity_daily_job(spark, root: str) -> DataFrame:
    return login_activity_daily(Tables(spark, root).session_snapshots)


def distinct_hosts_approx_job(spark, root: str) -> DataFrame:
    return distinct_hosts_approx(Tables(spark, root).session_snapshots)
