"""Interval and tolerance joins expressed as bucketed equi-joins.

A plain join on the group key alone would compare every pair of rows of a
key, and a hot key would put all those comparisons in one task.  Here time
is cut into fixed buckets and the join key is ``(key, bucket)``, so each task
only compares rows that are close in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_micros, floor_div, micros_between


def overlapping_pairs(df: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str,
                      carry: Sequence[str] = (), bucket_seconds: int = 600) -> DataFrame:
    """Pairs ``(a, b)`` with ``a.id < b.id``, equal keys and overlapping ``[start, end)``.

    Touching intervals do not overlap.  Each interval is listed in every
    bucket it touches; a pair is emitted only in the bucket holding the later
    of the two starts, which both intervals cover, so each pair appears once.
    Returns the keys, ``id_a``, ``id_b``, the ``carry`` columns suffixed with
    ``_a`` and ``_b``, and ``overlap_us``.
    """
    width = bucket_seconds * 1_000_000
    base = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    first = floor_div(epoch_micros(start), width)
    base = base.select(*keys, id_col, start, end, *carry, first.alias("_b0"),
                       F.greatest(first, floor_div(epoch_micros(end) - 1, width)).alias("_b1"))
    spread = base.withColumn("_bucket", F.explode(F.sequence("_b0", "_b1"))).drop("_b0", "_b1")
    a = spread.select(*keys, "_bucket", *[F.col(c).alias(c + "_a") for c in [id_col, start, end, *carry]])
    b = spread.select(*keys, "_bucket", *[F.col(c).alias(c + "_b") for c in [id_col, start, end, *carry]])
    later_start = F.greatest(f"{start}_a", f"{start}_b")
    cond = ((F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
            & (F.col(f"{start}_a") < F.col(f"{end}_b")) & (F.col(f"{start}_b") < F.col(f"{end}_a"))
            & (floor_div(epoch_micros(later_start), width) == F.col("_bucket")))
    pairs = a.join(b, [*keys, "_bucket"]).where(cond)
    overlap = micros_between(later_start, F.least(f"{end}_a", f"{end}_b"))
    return pairs.select(*keys, F.col(f"{id_col}_a").alias("id_a"), F.col(f"{id_col}_b").alias("id_b"),
                        *[F.col(f"{c}_{s}") for c in carry for s in ("a", "b")], overlap.alias("overlap_us"))


def nearest_within(left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, left_time: str,
                   right_time: str, right_id: str, tolerance_seconds: int, name: str = "match") -> DataFrame:
    """For each left row, the right row of equal keys nearest in time within a tolerance.

    The smallest absolute difference wins, then the smaller ``right_id``.
    ``left_id`` must identify left rows.  Adds ``name`` (the right id, NULL
    when nothing lies within the tolerance, bounds inclusive).
    """
    width = tolerance_seconds * 1_000_000
    r = right.select(*keys, F.col(right_id).alias("_rid"), F.col(right_time).alias("_rt"),
                     floor_div(epoch_micros(right_time), width).alias("_bucket"))
    lft = left.select(*keys, F.col(left_id).alias("_lid"), F.col(left_time).alias("_lt"))
    spread = lft.withColumn("_bucket", F.explode(F.sequence(
        floor_div(epoch_micros("_lt"), width) - 1, floor_div(epoch_micros("_lt"), width) + 1)))
    gap = F.abs(micros_between("_lt", "_rt"))
    best = (spread.join(r, [*keys, "_bucket"]).where(gap <= width)
            .groupBy("_lid").agg(F.min(F.struct(gap.alias("gap"), F.col("_rid").alias("rid"))).alias("_best")))
    return (left.join(best, left[left_id] == best["_lid"], "left")
            .withColumn(name, F.col("_best.rid")).drop("_lid", "_best"))
