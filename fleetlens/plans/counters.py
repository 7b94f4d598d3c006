"""Performance counters: per-sample deltas and rates, resets and hourly rollups.

Cumulative counters only grow until the server restarts, when they start
again from a low value.  A series is one counter instance of one server; its
previous sample comes from a lag computed per day bucket with the last value
of the bucket before carried in, so a long or hot series is spread over many
tasks.  Repeated deliveries are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_day, micros_between
from fleetlens.operators.sequence import previous_row
from fleetlens.sources.tables import Tables

# Counter types: a cumulative count and a point-in-time value.
CUMULATIVE, POINT = 272696576, 65792
SERIES = ["server_name", "object_name", "counter_name", "instance_name"]


def distinct_samples(counters: DataFrame) -> DataFrame:
    """One row per series and collection time (repeated rows are copies)."""
    return counters.dropDuplicates([*SERIES, "collection_date"])


def with_previous(samples: DataFrame) -> DataFrame:
    """Adds ``prev_collection_date`` and ``prev_cntr_value`` of each sample's series."""
    return previous_row(samples, SERIES, ["collection_date"], ["collection_date", "cntr_value"],
                        epoch_day("collection_date"))


def counter_deltas(counters: DataFrame) -> DataFrame:
    """Change since the previous sample of each cumulative series, a drop counting as a reset to zero.

    ``rate`` is the change per second of elapsed time, NULL with no change.
    """
    cum = distinct_samples(counters.where(F.col("cntr_type") == CUMULATIVE)).select(
        *SERIES, "collection_date", "cntr_value")
    p = with_previous(cum)
    delta = (F.when(F.col("prev_cntr_value").isNull(), F.lit(None))
             .when(F.col("cntr_value") >= F.col("prev_cntr_value"), F.col("cntr_value") - F.col("prev_cntr_value"))
             .otherwise(F.col("cntr_value")))
    seconds = micros_between("prev_collection_date", "collection_date") / F.lit(1e6)
    return p.select(*SERIES, "collection_date", "cntr_value", delta.cast("long").alias("delta"),
                    (delta / F.when(delta.isNotNull(), seconds)).cast("double").alias("rate"))


def counter_resets(counters: DataFrame) -> DataFrame:
    """Samples of a cumulative series lower than the sample before them."""
    cum = distinct_samples(counters.where(F.col("cntr_type") == CUMULATIVE)).select(
        *SERIES, "collection_date", "cntr_value")
    return with_previous(cum).where(F.col("cntr_value") < F.col("prev_cntr_value")).select(
        *SERIES, "collection_date", F.col("prev_collection_date").alias("previous_date"),
        F.col("prev_cntr_value").alias("previous_value"), "cntr_value")


def counter_rollup_hourly(counters: DataFrame) -> DataFrame:
    """Per series and hour: samples, the sum of deltas (cumulative) or the mean value (point)."""
    hour = F.date_trunc("hour", "collection_date").cast("timestamp_ntz").alias("hour")
    cum = counter_deltas(counters).groupBy(*SERIES, hour).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("delta").cast("long").alias("total"),
        F.lit(None).cast("double").alias("average"))
    point = distinct_samples(counters.where(F.col("cntr_type") == POINT)).groupBy(*SERIES, hour).agg(
        F.count(F.lit(1)).alias("samples"), F.lit(None).cast("long").alias("total"),
        F.avg("cntr_value").cast("double").alias("average"))
    return cum.unionByName(point)


# Jobs over a folder of the fleet's tables.

def counter_deltas_job(spark, root: str) -> DataFrame:
    return counter_deltas(Tables(spark, root).perf_counters)


def counter_resets_job(spark, root: str) -> DataFrame:
    return counter_resets(Tables(spark, root).perf_counters)


def counter_rollup_hourly_job(spark, root: str) -> DataFrame:
    return counter_rollup_hourly(Tables(spark, root).perf_counters)
