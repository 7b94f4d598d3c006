"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links`` (``a``, ``b``; long).

    Each pass links the larger neighbours of every node, and then the smaller ones, to the smallest of
    them, until only such links are left.  The number of passes grows with the logarithm of the longest
    path.  Hubs are reduced before they are shuffled; every pass is stored.  Links from a node to itself
    and links with a null end say nothing and are left out.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        path = scratch_path(spark, "components")
        ordered.write.parquet(path)
        ordered = spark.read.parquet(path)
        state = tuple(ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return ordered.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                ordered.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = ordered.unionByName(ordered.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ordered = smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
