"""Greedy suppression of repeats within a delay, computed day by day.

A firing is kept when no earlier *kept* firing of the same group lies less
than that one's delay before it.  Read left to right this is a loop over a
whole group, but a day depends on the days before it only through the time
from which firings are kept again.  So the loop runs in three passes:

1. Each group's day is walked alone, for every firing that may be the first
   one kept in it, which tells when the walk from there would keep the next
   firing after that day.  Only firings within a delay of midnight qualify.
2. These few firings are walked per group over all days, which finds the
   first one kept in each day.
3. Each day is walked once more, from that firing on.

No task holds a group, and no pass needs a round for each kept firing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_day, epoch_micros
from fleetlens.operators.ordered import each_group
from fleetlens.session import checkpoint_root

DAY = 86_400_000_000


def _ways_through(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Per firing that may be the first one kept in its day: the time from which a later day keeps firings again."""
    # Walks that keep the same firing go on as one; each waits for its next time with the firings it began at.
    walks: list[tuple[int, int, list[int]]] = []
    before, number, place = None, 0, None
    for place, time, delay, longest, _ in rows:
        begun: list[int] = []
        while walks and walks[0][0] <= time:
            more = heappop(walks)[2]
            begun, more = (begun, more) if len(begun) >= len(more) else (more, begun)
            begun.extend(more)
        if before is None or (before != time and before < time // DAY * DAY + longest):
            begun.append(time)
        if begun:
            number += 1
            heappush(walks, (time + delay, number, begun))
        before = time
    for again, _, begun in walks:
        for time in begun:
            yield place["key"], place["day"], time, again


def _first_of_days(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The first firing kept in each day of a group."""
    again = None
    for key, day, time, later in rows:
        if again is None or time >= again:
            yield key, day, time
            again = later


def _kept_in_day(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The firings kept in one day, from its first kept one on."""
    again = None
    for place, time, delay, first, tie in rows:
        if time >= (first if again is None else again):
            yield place["key"], time, tie
            again = time + delay


def throttle(firings: DataFrame, keys: Sequence[str], time_col: str, tiebreak: str, delay_col: str) -> DataFrame:
    """The firings kept by greedy suppression within ``delay_col`` seconds, per ``keys``.

    Firings are ordered by ``(time_col, tiebreak)``, which identifies a
    firing within its keys; a delay of 0 or less keeps every firing, and one
    without a time is kept only then.  Returns the kept rows of ``firings``,
    which are checkpointed to the session's checkpoint folder, as each pass
    reads them.
    """
    checkpoint_root(firings.sparkSession)
    every = firings.where(F.coalesce(F.col(delay_col), F.lit(0)) <= 0)
    timed = firings.where(F.col(delay_col) > 0).checkpoint()
    # A struct compares NULL keys as equal.
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)])
    rows = timed.where(F.col(time_col).isNotNull()).select(
        key.alias("key"), epoch_day(time_col).cast("long").alias("day"), epoch_micros(time_col).alias("time"),
        (F.col(delay_col).cast("long") * 1_000_000).alias("delay"), F.col(tiebreak).alias("tie"))
    key_type, tie_type = (rows.schema[c].dataType.simpleString() for c in ("key", "tie"))
    place = F.struct("key", "day").alias("place")
    longest = rows.groupBy("key").agg(F.max("delay").alias("longest"))
    ways = each_group(rows.join(longest, "key").select(place, "time", "delay", "longest", "tie"), ["time", "tie"], _ways_through,
                      f"key {key_type}, day long, time long, again long")
    firsts = each_group(ways, ["time"], _first_of_days, f"key {key_type}, day long, first long")
    kept = each_group(rows.join(firsts, ["key", "day"]).select(place, "time", "delay", "first", "tie"), ["time", "tie"], _kept_in_day,
                      f"key {key_type}, time long, tie {tie_type}")
    same = (key == F.col("k.key")) & (epoch_micros(F.col(f"t.{time_col}")) == F.col("k.time")) & F.col(f"t.{tiebreak}").eqNullSafe(F.col("k.tie"))
    return every.unionByName(timed.alias("t").join(kept.alias("k"), same, "left_semi"))
