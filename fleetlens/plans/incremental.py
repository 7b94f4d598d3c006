"""Column statistics of growing tables, kept per day, so that only new or changed days are read again.

Of each day and column the counts, the least and greatest value, a sketch of the distinct values and a summary of the
distribution are stored.  All of these can be merged: the statistics of a table come from the stored ones alone, in whatever
order the days were loaded.

The summary works for text as for numbers.  The values of a day are dealt by their hash into shards, and each shard keeps
``SUMMARY_VALUES`` of them at equal distances, with the number of rows up to each.  A rank read from merged summaries is thus off by
less than ``1 / SUMMARY_VALUES`` of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StringType, TimestampNTZType, TimestampType

from fleetlens.functions.exprs import epoch_micros
from fleetlens.session import scratch_path
from fleetlens.sources.tables import Tables, is_missing

TRACKED = {"command_log": "start_time", "perf_counters": "collection_date", "session_snapshots": "collection_time"}
SUMMARY_VALUES = 256
SHARDS = 8
STEPS = 20
SKETCH_LG_K = 13
DAY = ["table_name", "day"]


def _item(df: DataFrame, name: str) -> Column | None:
    """A value as a number to sort by, null for text, and its text; None for a type without such a number."""
    kind, value = df.schema[name].dataType, F.col(name)
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        number = epoch_micros(name)
    elif isinstance(kind, DateType):
        number = F.unix_date(value).cast("long")
    elif isinstance(kind, (IntegralType, BooleanType)):
        number = value.cast("long")
    elif isinstance(kind, StringType):
        number = F.lit(None).cast("long")
    else:
        return None
    return F.when(value.isNotNull(), F.struct(number.alias("n"), value.cast("string").alias("t")))


class StatisticsStore:
    """Statistics per table and day under one folder: ``columns`` and, for the distributions, ``values``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _write(self, rows: DataFrame, part: str) -> None:
        (rows.hint("rebalance", *DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*DAY).parquet(f"{self.path}/{part}"))

    def read(self, part: str) -> DataFrame | None:
        """A stored part, or None if no day has been loaded."""
        try:
            return self.spark.read.parquet(f"{self.path}/{part}")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def stale_days(self, df: DataFrame, table_name: str, time_column: str) -> list:
        """Days of a table that are not stored, or stored with another number of rows; reads only the time column."""
        counted = df.groupBy(F.to_date(time_column).alias("day")).agg(F.count(F.lit(1)).alias("n"))
        stored = self.read("columns")
        if stored is not None:
            known = stored.where(F.col("table_name") == table_name).select("day", F.col("rows").alias("n")).distinct()
            counted = counted.join(known, ["day", "n"], "left_anti")
        return sorted(r.day for r in counted.where("day is not null").collect())

    def load(self, df: DataFrame, table_name: str, time_column: str, days: Sequence | None = None) -> list:
        """Stores the statistics of the given days, by default the stale ones, in place of earlier ones; returns the days."""
        days = self.stale_days(df, table_name, time_column) if days is None else sorted(set(days))
        if not days:
            return days
        items = {c: item for c in df.columns if (item := _item(df, c)) is not None}
        day = F.to_date(time_column)
        # Bounds on the time itself reach the file scan; the days between them are picked out after it.
        rows = df.where((F.col(time_column) >= F.lit(days[0])) & (F.col(time_column) < F.date_add(F.lit(days[-1]), 1)) & day.isin(*days))
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), item.alias("v")) for c, item in items.items()])
        path = scratch_path(self.spark, "value-counts")
        (rows.select(day.alias("day"), F.inline(entries)).groupBy("day", "column_name", "v").agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
        counts = self.spark.read.parquet(path)

        shard = ["day", "column_name", "_shard"]
        known = counts.where("v is not null").withColumn("_shard", F.pmod(F.xxhash64("v"), F.lit(SHARDS)))
        upto = F.sum("n").over(Window.partitionBy(*shard).orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
        ranked = known.withColumn("upto", upto).join(known.groupBy(*shard).agg(F.sum("n").alias("all")), shard)
        step = lambda rank: F.floor(rank * SUMMARY_VALUES / F.col("all"))
        picked = ranked.where(step(F.col("upto")) > step(F.col("upto") - F.col("n")))
        before = F.lag("upto", 1, 0).over(Window.partitionBy(*shard).orderBy("v"))
        name = F.lit(table_name).alias("table_name")
        self._write(picked.select(name, "day", "column_name", "v", (F.col("upto") - before).alias("weight")), "values")
        filled = F.col("v").isNotNull()
        # Written last: a day counts as loaded only when all of it is stored.
        self._write(counts.groupBy("day", "column_name").agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("nulls"), F.min("v").alias("low"), F.max("v").alias("high"),
            # Hashes, as the sketch leaves out empty text.
            F.hll_sketch_agg(F.when(filled, F.xxhash64("v.t")), SKETCH_LG_K).alias("sketch")).select(name, "*"), "columns")
        return days

    def statistics(self) -> DataFrame:
        """Rows, NULLs, distinct values (approximate), extremes and the bounds of equal steps of every column, from what is stored."""
        columns, values = self.read("columns"), self.read("values")
        if columns is None:
            return self.spark.createDataFrame([], "table_name string, column_name string, rows long, nulls long, distinct long, "
                                                  "min_value string, max_value string, bounds array<string>")
        key = ["table_name", "column_name"]
        merged = columns.groupBy(*key).agg(
            F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct"),
            F.min("low")["t"].alias("min_value"), F.max("high")["t"].alias("max_value"))
        weights = values.groupBy(*key, "v").agg(F.sum("weight").alias("w"))
        order = Window.partitionBy(*key).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = weights.withColumn("upto", F.sum("w").over(order)).join(weights.groupBy(*key).agg(F.sum("w").alias("all")), key)
        # A value is the bound of every step whose rank it is the first to reach.
        first, last = (F.expr(f"({rank} * {STEPS}) div all") for rank in ("(upto - w)", "upto"))
        bounds = (ranked.select(*key, "v", (first + 1).alias("i"), F.least(last, F.lit(STEPS - 1)).alias("j")).where("i <= j")
                  .select(*key, F.explode(F.sequence("i", "j")).alias("i"), F.col("v.t").alias("t")).groupBy(*key)
                  .agg(F.sort_array(F.collect_list(F.struct("i", "t"))).alias("b")).select(*key, F.col("b.t").alias("bounds")))
        return merged.join(bounds, key, "left")


# Jobs over a folder of the fleet's tables.

def incremental_statistics_job(spark, root: str) -> DataFrame:
    store, t = StatisticsStore(spark, scratch_path(spark, "statistics")), Tables(spark, root)
    for name, time_column in TRACKED.items():
        store.load(getattr(t, name), name, time_column)
    return store.statistics()
