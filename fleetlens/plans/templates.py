"""Finds the line patterns of a log without being given any.

A word belongs to the pattern if enough of all lines have it at the same place and are as long; any other word is a
value.  At most ``average words a line / share`` words can be that frequent, so the list of them stays small enough to
broadcast, whatever the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.tables import Tables


def log_templates(lines: DataFrame, share: float = 0.05, text_column: str = "message_text", time_column: str = "logged_at") -> DataFrame:
    """One row per pattern with ``%s`` for each value, its number of lines and when the first and last were logged.

    Words are parted by single blanks, so two blanks hold an empty word.  Null texts count as empty lines.
    """
    split = lines.select(F.col(time_column).alias("at"), F.split(F.coalesce(F.col(text_column), F.lit("")), " ").alias("words"))
    split = split.withColumn("size", F.size("words"))
    counts = split.select("size", F.posexplode("words").alias("place", "word")).groupBy("size", "place", "word").agg(F.count(F.lit(1)).alias("n"))
    # Every line has one word in the first place.
    total = F.broadcast(counts.where("place = 0").agg(F.sum("n").alias("total")))
    frequent = counts.join(total, F.col("n") / F.col("total") >= share)
    fixed = (frequent.groupBy("size", "place").agg(F.collect_set("word").alias("fixed"))
             .groupBy("size").agg(F.map_from_entries(F.collect_list(F.struct("place", "fixed"))).alias("fixed")))
    is_fixed = lambda word, place: F.coalesce(F.array_contains(F.try_element_at("fixed", place), word), F.lit(False))
    template = F.array_join(F.transform("words", lambda word, place: F.when(is_fixed(word, place), word).otherwise("%s")), " ")
    return (split.join(F.broadcast(fixed), "size", "left").groupBy(template.alias("template"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("at").alias("first_logged"), F.max("at").alias("last_logged")))


def log_templates_job(spark, root: str) -> DataFrame:
    """The line patterns of the servers' error logs."""
    return log_templates(Tables(spark, root).error_log)
