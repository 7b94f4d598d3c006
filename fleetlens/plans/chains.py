"""Which backups rest on which: the cheapest way to restore a point in time, and what old backups can go.

Backups of a database are taken in the order of their last log position.  A log backup can follow every backup that ends
within the log's own range, so one pass in that order, which remembers only backups that a later log
could still prefer, finds the best predecessor of each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import ntz
from fleetlens.operators.ordered import each_group
from fleetlens.operators.reach import reachable
from fleetlens.plans.restore import DEFAULT_RECOVERY_POINT
from fleetlens.session import scratch_path
from fleetlens.sources.tables import Tables

OLDEST_KEPT = "2026-09-15 00:00:00"
ROUTE_SCHEMA = "database_name string, step_no int, step_type string, backup_set_id long, backup_size long, total_size long"
_EPOCH, _MICROSECOND = datetime(1970, 1, 1), timedelta(microseconds=1)


class Preferred:
    """Values at ascending log positions, of which only those are kept that no later one is better than."""

    def __init__(self) -> None:
        self.positions: list = []
        self.values: list = []

    def add(self, position, value) -> None:
        """Adds a value at a position that is not below any earlier one; smaller values are better."""
        while self.values and self.values[-1] >= value:
            self.positions.pop()
            self.values.pop()
        self.positions.append(position)
        self.values.append(value)

    def best_from(self, position):
        """The best value at this position or after it, or None."""
        at = bisect_left(self.positions, position)
        return self.values[at] if at < len(self.values) else None


def _with_media(sets: DataFrame, media: DataFrame) -> DataFrame:
    """``usable`` marks backups that finished and whose media are known."""
    known = media.select("media_set_id").where("media_set_id is not null").distinct().withColumn("_known", F.lit(True))
    return (sets.join(known, "media_set_id", "left")
            .withColumn("usable", F.col("_known").isNotNull() & F.col("backup_finish_date").isNotNull()).drop("_known"))


def _cheapest(backups: Iterator[tuple]) -> Iterator[tuple]:
    """The route of one database in restore order, or one row that says there is none.

    A route to a backup is its total size, its number of steps and the backup's id: what decides between routes, in this order.
    """
    fulls: dict = {}
    came: dict[int, tuple[str, int, int | None]] = {}
    ends, best, database = Preferred(), None, None
    for last_lsn, level in groupby(backups, key=lambda b: b[1]):
        found = []
        for database, _, kind, backup_id, size, first_lsn, base_lsn, final in level:
            before, steps = None, 0
            if kind == "I":
                before = fulls.get(base_lsn)
            elif kind == "L":
                before = ends.best_from(first_lsn)
            if before is None and kind != "D":
                continue
            total, steps, previous = before or (0, 0, None)
            route = (total + size, steps + 1, backup_id)
            came[backup_id] = (kind, size, previous)
            if final:
                best = min(best or route, route)
            else:
                found.append((kind, first_lsn, route))
        # Backups that end at the same position cannot follow one another.
        for kind, first_lsn, route in found:
            ends.add(last_lsn, route)
            if kind == "D":
                fulls[first_lsn] = min(fulls.get(first_lsn, route), route)
    if best is None:
        yield database, 1, "NONE", None, None, None
        return
    steps, at = [], best[2]
    while at is not None:
        kind, size, previous = came[at]
        steps.append((kind, at, size))
        at = previous
    for n, (kind, backup_id, size) in enumerate(reversed(steps), 1):
        yield database, n, {"D": "FULL", "I": "DIFF", "L": "LOG"}[kind], backup_id, size, best[0]


def restore_route(sets: DataFrame, media: DataFrame, recovery_point: str = DEFAULT_RECOVERY_POINT) -> DataFrame:
    """For every database, the smallest set of backups that restores it to a point in time without a gap.

    A route is a full backup, at most one differential taken on it, and log backups each of which begins no later than the
    step before ends; only the last one starts after the point.  Of routes with the same size the one with fewest steps counts, then
    that with the smallest ids from the last step back.  A database without a route has one row of type NONE.
    """
    point = ntz(recovery_point)
    whole = (F.col("backup_start_date") < point) & (F.col("backup_finish_date") <= point)
    kind = F.when(F.col("usable") & ((F.col("type") == "L") | F.col("type").isin("D", "I") & whole), F.col("type"))
    # Unusable backups stay as rows without a kind, so that every database has an answer.
    rows = _with_media(sets, media).select(
        "database_name", "last_lsn", kind.alias("kind"), "backup_set_id", "backup_size", "first_lsn", "database_backup_lsn",
        ((F.col("type") == "L") & (F.col("backup_start_date") > point)).alias("final"))

    def run(backups: Iterator[tuple]) -> Iterator[tuple]:
        first = next(backups)
        usable = (b for group in ([first], backups) for b in group if b[2] is not None)
        for row in _cheapest(usable):
            yield first[0], *row[1:]

    return each_group(rows, ["last_lsn", "backup_set_id"], run, ROUTE_SCHEMA)


def backup_dependencies(sets: DataFrame, media: DataFrame, oldest_date: str = OLDEST_KEPT) -> DataFrame:
    """Every backup with ``old``, ``restorable`` and ``needs_media``, the media of the old backup that it should keep.

    A usable backup is restorable if it is a full one or rests on a restorable one: a differential on the full
    backup that it names, a log on any backup that ends within its range.  Of the old restorable backups that it rests on, it
    needs the one that started last.
    """
    columns = ["database_name", "backup_set_id", "type", "backup_size", "media_set_id"]
    rows = _with_media(sets, media).withColumn("old", F.coalesce(F.col("backup_finish_date") < ntz(oldest_date), F.lit(False)))
    fulls = rows.where("type = 'D' and usable").select(
        "database_name", F.col("first_lsn").alias("database_backup_lsn"),
        F.struct(F.col("old").alias("old"), "backup_start_date", "backup_set_id", "media_set_id").alias("_full"))
    based = (rows.where("type = 'I' and usable").select("database_name", "database_backup_lsn", F.col("backup_set_id").alias("_id"))
             .join(fulls, ["database_name", "database_backup_lsn"]).groupBy("_id")
             .agg(F.max(F.when(F.col("_full.old"), F.col("_full"))).alias("_base")).withColumn("_based", F.lit(True)))
    rows = rows.join(based, rows.backup_set_id == based._id, "left").select(
        "database_name", "last_lsn", "first_lsn", "backup_start_date", "backup_set_id", "type", "backup_size", "media_set_id", "old", "usable",
        (F.col("usable") & ((F.col("type") == "D") | F.col("_based"))).alias("restorable"), F.col("_base.media_set_id").alias("needs_media"))

    def run(backups: Iterator[tuple]) -> Iterator[tuple]:
        reached, bases = None, Preferred()
        for last_lsn, level in groupby(backups, key=lambda b: b[1]):
            ends = []
            for database, _, first_lsn, started, backup_id, kind, size, media_id, old, usable, restorable, needs in level:
                if kind == "L" and usable and reached is not None and reached >= first_lsn:
                    restorable, found = True, bases.best_from(first_lsn)
                    needs = found[2] if found else None
                restorable = bool(restorable)
                if restorable and kind in ("D", "I", "L"):
                    ends.append((old, started, backup_id, media_id))
                yield database, backup_id, kind, size, media_id, old, restorable, needs
            if ends:
                reached = last_lsn
            for old, started, backup_id, media_id in ends:
                if old:
                    # The latest start is the best, so times and ids count backwards.
                    bases.add(last_lsn, (-(started - _EPOCH) // _MICROSECOND, -backup_id, media_id))

    return each_group(rows, ["last_lsn", "backup_set_id"], run,
                      "database_name string, backup_set_id long, type string, backup_size long, media_set_id long, old boolean, restorable boolean, needs_media long"
                      ).select(*columns, "old", "restorable", "needs_media")


def purge_plan(sets: DataFrame, media: DataFrame, oldest_date: str = OLDEST_KEPT) -> DataFrame:
    """Old backups, and whether each ``can_go`` without stranding one that stays.

    A backup that stays keeps all backups on its media, and the one that it needs (:func:`backup_dependencies`).
    Nothing is deleted.
    """
    spark = sets.sparkSession
    path = scratch_path(spark, "dependencies")
    backup_dependencies(sets, media, oldest_date).write.parquet(path)
    backups = spark.read.parquet(path)
    links = backups.where("restorable and needs_media is not null").select(F.col("media_set_id").alias("a"), F.col("needs_media").alias("b"))
    kept = reachable(spark, backups.where(~F.col("old")).select(F.col("media_set_id").alias("node")), links)
    return (backups.where("old").join(kept.withColumn("_kept", F.lit(True)), F.col("media_set_id") == F.col("node"), "left")
            .select("database_name", "backup_set_id", "type", "backup_size", F.col("_kept").isNull().alias("can_go")))


# Jobs over a folder of the fleet's tables, with the default parameters.

def restore_route_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restore_route(t.backup_sets, t.backup_media)


def purge_plan_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purge_plan(t.backup_sets, t.backup_media)
