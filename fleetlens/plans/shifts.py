"""When the load changed for good: cuts each cumulative counter's history where its rate shifted lastingly.

A history is cut at the sample that lies farthest from steady growth, if the rates before and after it differ enough,
and so are its parts.  All parts of all counters are tried in one pass over the samples that can still become a cut;
these only get fewer.  A sample carries the ends of its part, so a pass is one aggregation and one join, and a counter with
many samples is spread over many tasks.  Growth is compared in whole numbers, so that ties are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_micros, floor_div
from fleetlens.operators.sequence import running_sum
from fleetlens.plans.counters import SERIES, counter_deltas
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import Tables

DAY_MICROS = 86_400_000_000
PART = ["series", "from_at", "from_grown", "to_at", "to_grown"]


def _product(grown: Column, micros: Column) -> Column:
    return grown.cast("decimal(19,0)") * micros.cast("decimal(18,0)")


def counter_shifts(counters: DataFrame, hold_seconds: int = 86_400, factor_percent: int = 125) -> DataFrame:
    """One row per part of a counter's history, in order of time, with its average rate per second.

    Neighbouring parts share a sample and last at least ``hold_seconds``.  A part is cut if the higher of the two rates is at least
    ``factor_percent`` of the lower.  A fall of the counter is a restart from 0.  A counter with one sample has no rate.
    """
    checkpoint_root(counters.sparkSession)
    hold = hold_seconds * 1_000_000
    deltas = counter_deltas(counters).select(F.struct(*SERIES).alias("series"), epoch_micros("collection_date").alias("at"), F.coalesce("delta", F.lit(0)).alias("grown"))
    samples = running_sum(deltas, ["series"], ["at"], ["grown"], floor_div(F.col("at"), DAY_MICROS)).select("series", "at", F.col("cum_grown").alias("grown")).checkpoint()
    # Growth never falls, so the first sample has the least of it and the last the most.
    whole = samples.groupBy("series").agg(F.min("at").alias("from_at"), F.min("grown").alias("from_grown"), F.max("at").alias("to_at"), F.max("grown").alias("to_grown"))
    ends = [whole.select("series", F.col(f"{end}_at").alias("at"), F.col(f"{end}_grown").alias("grown")) for end in ("from", "to")]

    inside = samples.join(whole, "series")
    since, until = F.col("at") - F.col("from_at"), F.col("to_at") - F.col("at")
    gained, missing = F.col("grown") - F.col("from_grown"), F.col("to_grown") - F.col("grown")
    away = F.abs(_product(gained, F.col("to_at") - F.col("from_at")) - _product(F.col("to_grown") - F.col("from_grown"), since))
    before, after = _product(gained, until), _product(missing, since)
    lasting = (before != after) & (F.greatest(before, after) * 100 >= F.least(before, after) * factor_percent)
    cuts = []
    while True:
        # A sample too near to an end of its part is as near to one in every later part.
        inside = inside.where((since >= hold) & (until >= hold) & (since > 0) & (until > 0)).checkpoint()
        farthest = inside.groupBy(*PART).agg(F.max(F.struct(away.alias("away"), (-F.col("at")).alias("earlier"), "at", "grown")).alias("cut"))
        found = farthest.select(*PART, "cut.at", "cut.grown").where(lasting).checkpoint()
        if found.isEmpty():
            break
        cuts.append(found.select("series", "at", "grown"))
        cut = found.select("series", "from_at", F.col("at").alias("cut_at"), F.col("grown").alias("cut_grown"))
        is_left = F.col("at") < F.col("cut_at")
        inside = inside.join(cut, ["series", "from_at"]).where("at != cut_at").select(
            "series", "at", "grown", *[F.when(is_left, left).otherwise(F.col(right)).alias(name) for name, left, right in
                                       (("from_at", F.col("from_at"), "cut_at"), ("from_grown", F.col("from_grown"), "cut_grown"),
                                        ("to_at", F.col("cut_at"), "to_at"), ("to_grown", F.col("cut_grown"), "to_grown"))])

    # Parts last as long as the hold, so a counter has few ends.
    order = Window.partitionBy("series").orderBy("at")
    marks = reduce(DataFrame.unionByName, [*ends, *cuts]).distinct().select(
        "series", "at", "grown", F.row_number().over(order).cast("int").alias("part_no"), F.lead(F.struct("at", "grown")).over(order).alias("next"))
    parts = marks.where("next is not null or part_no = 1")
    time = lambda micros: F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))
    return parts.select("series.*", "part_no", time(F.col("at")).alias("started_at"), time(F.coalesce("next.at", "at")).alias("ended_at"),
                        ((F.col("next.grown") - F.col("grown")) / ((F.col("next.at") - F.col("at")) / 1e6)).alias("rate"))


def counter_shifts_job(spark, root: str) -> DataFrame:
    """The lasting shifts of every cumulative counter of the fleet."""
    return counter_shifts(Tables(spark, root).perf_counters)
