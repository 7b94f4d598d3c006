"""Everything that can be reached over directed links, in few passes however long the paths are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import scratch_path


def reachable(spark: SparkSession, seeds: DataFrame, links: DataFrame) -> DataFrame:
    """The distinct nodes that ``seeds`` (``node``) reach over ``links`` (``a`` to ``b``), the seeds included.

    Links double in length with every pass: those of the first pass lead to the next node, then to the second, the
    fourth and so on, so a chain of a million nodes takes twenty passes.  This suits graphs in which most
    nodes have one link.  Each pass is stored.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    reached = stored(seeds.select("node").where("node is not null").distinct(), "reached")
    jumps = stored(links.where("a != b").select("a", "b").distinct(), "jumps")
    while True:
        fresh = stored(reached.join(jumps, reached.node == jumps.a).select(jumps.b.alias("node")).distinct().join(reached, "node", "left_anti"), "fresh")
        # Nodes further away lie behind one at this distance, which would be new as well.
        if fresh.isEmpty():
            return reached
        reached = stored(reached.unionByName(fresh), "reached")
        jumps = stored(jumps.join(jumps.selectExpr("a as b", "b as c"), "b").select("a", "c").where("a != c").withColumnRenamed("c", "b").distinct(), "jumps")
