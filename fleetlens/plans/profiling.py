"""Column profiles, equal-depth histograms and candidate-key tests over stored tables.

Every profile is one aggregation pass per table: counts, minimum and maximum
combine map-side, and distinct counts are either exact (Spark expands the rows
once per distinct column and pre-aggregates each value per task) or an HLL
sketch of bounded size.  The histogram needs ranks of sorted values; it
counts each distinct value once, takes running totals per range of values, and
keeps only the at most ``steps`` bounds, so no task sorts the whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, MapType, StructType

from fleetlens.operators.sequence import running_sum
from fleetlens.sources.tables import Tables

PROFILED_TABLES = ["command_log", "object_stats", "backup_sets"]
# Register exponent of the approximate distinct count: 2^14 registers, about 0.8% relative error.
DISTINCT_SKETCH_LG_K = 14
# Column sets tested for being keys, per table.
KEY_CANDIDATES = [
    ("command_log", ["id"]),
    ("command_log", ["id", "start_time"]),
    ("backup_media", ["media_set_id"]),
    ("backup_media", ["media_set_id", "family_sequence_number"]),
    ("session_snapshots", ["server_name", "collection_time", "session_id"]),
]
# Ranges of about equally many distinct values over which a histogram's running totals are spread.
HISTOGRAM_RANGES = 256


def atomic_columns(df: DataFrame) -> list[str]:
    """Columns of atomic type; lists, maps, structs and binaries are left out."""
    skip = (ArrayType, MapType, StructType, BinaryType)
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, skip)]


def _distinct_key(df: DataFrame, c: str):
    """A text form of a column that is equal exactly when the values are (floats: -0.0 is 0.0)."""
    dtype = df.schema[c].dataType
    v = F.col(c)
    if isinstance(dtype, (FloatType, DoubleType)):
        v = F.when(v == 0, F.lit(0.0)).otherwise(v.cast("double"))
    return v.cast("string")


def column_statistics(df: DataFrame, table_name: str, approximate: bool = False,
                      lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum (as text) of each atomic column.

    Counts, minimum and maximum are one aggregation pass, and so is all of
    the approximate form, which keeps one HLL sketch of hashes per column
    (the sketch itself would leave out empty text).  Exact
    distinct counts unpivot the table to ``(column, value)`` pairs, which are
    counted once per task before the shuffle and then once per column.
    """
    cols = atomic_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_n{i}"), F.min(F.col(c)).cast("string").alias(f"_lo{i}"),
                 F.max(F.col(c)).cast("string").alias(f"_hi{i}"),
                 (F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(_distinct_key(df, c))), lg_k)) if approximate
                  else F.lit(None).cast("long")).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"),
                                    F.col(f"_lo{i}").alias("lo"), F.col(f"_hi{i}").alias("hi"), F.col(f"_d{i}").alias("d"))
                           for i, c in enumerate(cols)])
    basic = wide.select(F.col("_rows"), F.explode(per_column).alias("s")).select("_rows", "s.*")
    if not approximate:
        pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _distinct_key(df, c).alias("v"))
                                              for i, c in enumerate(cols)])).alias("p")).select("p.i", "p.v")
        distinct = pairs.where(F.col("v").isNotNull()).distinct().groupBy("i").agg(F.count(F.lit(1)).alias("d"))
        basic = basic.drop("d").join(distinct, "i", "left")
    return basic.select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col("n")).alias("nulls"), F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("distinct"),
        F.col("lo").alias("min_value"), F.col("hi").alias("max_value"))


def profile_tables(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """:func:`column_statistics` of several tables, stacked."""
    parts = [column_statistics(df, name, approximate) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _value_range(values: DataFrame, c: str):
    """The number of the range that a value lies in; ranges hold about equally many rows of ``values``."""
    cuts = sorted(set(values.approxQuantile(c, [i / HISTOGRAM_RANGES for i in range(1, HISTOGRAM_RANGES)], 0.1 / HISTOGRAM_RANGES)))
    v = F.col(c).cast("double")
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= v))


def column_histogram(df: DataFrame, column: str, steps: int = 200) -> DataFrame:
    """Equal-depth histogram of a numeric column: at most ``steps`` steps with bounds at equal rank spacing.

    With n non-NULL values, d distinct and s = min(steps, d), step i's bound
    is the value at rank ceil(i * n / s).  A distinct value with running count
    C (and C' before it) holds such a rank exactly when
    floor(C * s / n) > floor(C' * s / n), so bounds are found row by row from
    running totals.  Each bound reports rows equal to it and rows and distinct
    values between it and the bound before.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
        F.count(F.lit(1)).alias("eq"))
    totals = counts.agg(F.sum("eq").alias("n"), F.count(F.lit(1)).alias("d")).first()
    n, d = int(totals["n"] or 0), int(totals["d"] or 0)
    spark = df.sparkSession
    schema = "step int, upper_bound bigint, eq_rows bigint, range_rows bigint, distinct_range bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    s = min(steps, d)
    ranked = running_sum(counts.withColumn("one", F.lit(1)), [], ["v"], ["eq", "one"], _value_range(counts, "v"))
    c_after, c_before = F.col("cum_eq"), F.col("cum_eq") - F.col("eq")
    is_bound = F.floor(c_after * s / n) > F.floor(c_before * s / n)
    bounds = ranked.where(is_bound).select("v", "eq", "cum_eq", F.col("cum_one").alias("ordinal"))
    # At most ``steps`` rows remain, so one ordered window over them is cheap.
    w = Window.orderBy("v")
    prev_cum = F.coalesce(F.lag("cum_eq").over(w), F.lit(0))
    prev_ord = F.coalesce(F.lag("ordinal").over(w), F.lit(0))
    return bounds.select(
        F.row_number().over(w).cast("int").alias("step"), F.col("v").cast("long").alias("upper_bound"),
        F.col("eq").cast("long").alias("eq_rows"),
        (F.col("cum_eq") - F.col("eq") - prev_cum).cast("long").alias("range_rows"),
        (F.col("ordinal") - prev_ord - 1).cast("long").alias("distinct_range"))


def candidate_key(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Whether a column set identifies the rows of a table: no NULL in it and no combination twice."""
    cols = list(columns)
    any_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(any_null, 1)).alias("null_rows"),
                 F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_keys"))
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(",".join(cols)).alias("columns"), "rows",
                      "null_rows", "distinct_keys",
                      ((F.col("null_rows") == 0) & (F.col("distinct_keys") == F.col("rows"))).alias("is_key"))


def candidate_keys(tables: dict[str, DataFrame], candidates: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """:func:`candidate_key` for each ``(table, columns)``, stacked."""
    parts = [candidate_key(tables[name], name, cols) for name, cols in candidates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over a folder of the fleet's tables.

def column_statistics_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile_tables({name: getattr(t, name) for name in PROFILED_TABLES})


def column_statistics_approx_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile_tables({name: getattr(t, name) for name in PROFILED_TABLES}, approximate=True)


def column_histogram_job(spark, root: str) -> DataFrame:
    return column_histogram(Tables(spark, root).object_stats, "page_count")


def candidate_keys_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = sorted({name for name, _ in KEY_CANDIDATES})
    return candidate_keys({name: getattr(t, name) for name in names}, KEY_CANDIDATES)
