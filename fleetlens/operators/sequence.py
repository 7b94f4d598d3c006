"""Order-dependent operators that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
a database holding a third of the log would be sorted by a single core.  The
operators here split each key further by a *bucket*: a column that never
decreases along the order, usually the day of the first order column.  The
order-dependent work runs per ``(key, bucket)``; what crosses a bucket
boundary (a count, the last row, the best match so far) is first reduced to
one row per ``(key, bucket)`` and carried over a small window of buckets.

Group keys are packed into one struct column, which compares NULL fields as
equal, so NULL key values form their own group, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_day

KEY, BUCKET = "_seq_key", "_seq_bucket"


def _key(keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))


def _orders(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_bucket(column: str) -> Column:
    """The default bucket: days since the epoch of a time column."""
    return epoch_day(column)


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
             name: str = "row_no") -> DataFrame:
    """``row_number()`` within ``keys`` by ``order``, computed per bucket plus an offset.

    ``bucket`` must not decrease along ``order``.  Rows with a NULL bucket are
    numbered after all others.
    """
    b = df.withColumn(KEY, _key(keys)).withColumn(BUCKET, F.coalesce(bucket.cast("long"), F.lit(2**62)))
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(KEY, BUCKET).orderBy(*_orders(order))))
    sizes = b.groupBy(KEY, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(KEY, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [KEY, BUCKET])
            .withColumn(name, (F.col("_local") + F.col("_off")).cast("int"))
            .drop(KEY, BUCKET, "_local", "_off"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                 bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + v`` for each of ``values``: the value on the previous row of the key.

    Equivalent to ``lag(v).over(Window.partitionBy(keys).orderBy(order))`` when
    ``order`` is unique within a key.  NULL on the first row of a key.
    """
    b = df.withColumn(KEY, _key(keys)).withColumn(BUCKET, bucket.cast("long"))
    vals = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(KEY, BUCKET).orderBy(*_orders(order))
    b = b.withColumn("_lag", F.lag(vals).over(w))
    last = b.groupBy(KEY, BUCKET).agg(F.max(F.struct(*[F.col(c) for c in order], vals.alias("v"))).alias("_last"))
    carry = last.select(KEY, BUCKET, F.lag(F.col("_last.v")).over(Window.partitionBy(KEY).orderBy(BUCKET)).alias("_carry"))
    out = b.join(carry, [KEY, BUCKET]).withColumn("_prev", F.coalesce("_lag", "_carry"))
    for v in values:
        out = out.withColumn(prefix + v, F.col("_prev")[v])
    return out.drop(KEY, BUCKET, "_lag", "_carry", "_prev")


class Match:
    """One as-of lookup of :func:`asof_multi`.

    ``direction`` is ``backward`` (nearest right row below the left row in
    order) or ``forward`` (nearest above); ``strict`` excludes a right row
    whose order equals the left row's; ``where`` restricts the right rows
    this lookup may pick.
    """

    def __init__(self, name: str, direction: str = "backward", strict: bool = True, where: Column | None = None):
        if direction not in ("backward", "forward"):
            raise ValueError("direction is 'backward' or 'forward'")
        self.name, self.backward, self.strict, self.where = name, direction == "backward", strict, where


def asof_multi(left: DataFrame, right: DataFrame, keys: Sequence[str], left_order: Sequence[str | Column],
               right_order: Sequence[str | Column], right_values: Sequence[str], left_bucket: Column,
               right_bucket: Column, matches: Sequence[Match]) -> DataFrame:
    """For each left row, the nearest right rows of the same key, for several lookups at once.

    Orders compare as tuples, so a trailing id breaks ties.  Each match is a
    struct column named after it, holding fields ``o0, o1, ...`` (the right
    order) and ``right_values``; NULL when there is none.  Both bucket
    columns must be the same monotone function of the first order column.

    Both sides are unioned and shuffled once by ``(key, bucket)``.  Within a
    bucket each lookup is a running max (or min) over the sorted rows; the
    best right row of all earlier (or later) buckets comes from a summary of
    one row per ``(key, bucket)`` carried over a window of buckets.
    """
    if len(left_order) != len(right_order):
        raise ValueError("left and right orders need the same number of columns")
    o_names = [f"o{i}" for i in range(len(left_order))]
    left_cols = left.columns
    val_struct = F.struct(*[_c(c).alias(o) for c, o in zip(right_order, o_names)],
                          *[F.col(v) for v in right_values])
    left_type = left.select(F.struct(*left_cols)).schema[0].dataType
    flags = [(m.where if m.where is not None else F.lit(True)).alias(f"_w{i}") for i, m in enumerate(matches)]
    r = right.select(_key(keys).alias(KEY), right_bucket.cast("long").alias(BUCKET),
                     F.struct(*[_c(c).alias(o) for c, o in zip(right_order, o_names)]).alias("_o"),
                     F.lit(True).alias("_right"), val_struct.alias("_v"), *flags,
                     F.lit(None).cast(left_type).alias("_p"))
    lt = left.select(_key(keys).alias(KEY), left_bucket.cast("long").alias(BUCKET),
                     F.struct(*[_c(c).alias(o) for c, o in zip(left_order, o_names)]).alias("_o"),
                     F.lit(False).alias("_right"), F.lit(None).cast(r.schema["_v"].dataType).alias("_v"),
                     *[F.lit(False).alias(f"_w{i}") for i in range(len(matches))],
                     F.struct(*left_cols).alias("_p"))
    both = r.unionByName(lt)
    part = Window.partitionBy(KEY, BUCKET)
    cols, edges = [], []
    for i, m in enumerate(matches):
        # At equal order the right row must sort before the left row exactly when it may be picked.
        right_first = m.backward != m.strict
        kind = F.when(F.col("_right"), F.lit(0 if right_first else 1)).otherwise(F.lit(1 if right_first else 0))
        value = F.when(F.col(f"_w{i}"), F.col("_v"))
        spec = part.orderBy("_o", kind)
        if m.backward:
            cols.append(F.max(value).over(spec.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_b{i}"))
            edges.append(F.max(value).alias(f"_e{i}"))
        else:
            # From the far end: a frame that grows row by row is summed once, one that shrinks is not.
            back = part.orderBy(F.col("_o").desc(), kind.desc())
            cols.append(F.min(value).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_b{i}"))
            edges.append(F.min(value).alias(f"_e{i}"))
    local = both.select(KEY, BUCKET, "_p", *cols).where(F.col("_p").isNotNull())
    summary = both.groupBy(KEY, BUCKET).agg(*edges)
    before = Window.unboundedPreceding, -1
    outer = []
    for i, m in enumerate(matches):
        if m.backward:
            outer.append(F.max(f"_e{i}").over(Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(*before)).alias(f"_x{i}"))
        else:
            outer.append(F.min(f"_e{i}").over(Window.partitionBy(KEY).orderBy(F.desc(BUCKET)).rowsBetween(*before)).alias(f"_x{i}"))
    carried = summary.select(KEY, BUCKET, *outer)
    picks = [(F.greatest if m.backward else F.least)(f"_b{i}", f"_x{i}").alias(m.name) for i, m in enumerate(matches)]
    return local.join(carried, [KEY, BUCKET]).select("_p.*", *picks)


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_order: Sequence[str | Column],
              right_order: Sequence[str | Column], right_values: Sequence[str], left_bucket: Column,
              right_bucket: Column, direction: str = "backward", strict: bool = True,
              name: str = "match") -> DataFrame:
    """For each left row, the nearest right row of the same key in order (one lookup of :func:`asof_multi`)."""
    return asof_multi(left, right, keys, left_order, right_order, right_values, left_bucket, right_bucket,
                      [Match(name, direction, strict)])


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str],
                bucket: Column, prefix: str = "cum_") -> DataFrame:
    """Adds ``prefix + v``: the sum of ``v`` over the rows of the key up to and including this one.

    Equivalent to ``sum(v).over(Window.partitionBy(keys).orderBy(order)
    .rowsBetween(unboundedPreceding, 0))`` when ``order`` is unique within a
    key; ``bucket`` must not decrease along ``order``.  Each bucket is summed
    on its own and the totals of the buckets before it are added.
    """
    b = df.withColumn(KEY, _key(keys)).withColumn(BUCKET, bucket.cast("long"))
    w = Window.partitionBy(KEY, BUCKET).orderBy(*_orders(order)).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        b = b.withColumn(f"_local_{v}", F.sum(v).over(w))
    totals = b.groupBy(KEY, BUCKET).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(KEY, BUCKET, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
                                          for v in values])
    out = b.join(offsets, [KEY, BUCKET])
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_local_{v}") + F.col(f"_off_{v}"))
    return out.drop(KEY, BUCKET, *[f"_local_{v}" for v in values], *[f"_off_{v}" for v in values])


def highest_before(df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: the highest ``value`` on the rows of the key before this one; NULL on the first row.

    ``order`` is unique within a key and ``bucket`` must not decrease along it.
    """
    b = df.withColumn(KEY, _key(keys)).withColumn(BUCKET, bucket.cast("long"))
    before = Window.unboundedPreceding, -1
    local = b.withColumn("_local", F.max(value).over(Window.partitionBy(KEY, BUCKET).orderBy(order).rowsBetween(*before)))
    tops = b.groupBy(KEY, BUCKET).agg(F.max(value).alias("_top"))
    carried = tops.select(KEY, BUCKET, F.max("_top").over(Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(*before)).alias("_carried"))
    return local.join(carried, [KEY, BUCKET]).withColumn(name, F.greatest("_local", "_carried")).drop(KEY, BUCKET, "_local", "_carried")
