"""Servers that stop logging, reported while they are still silent.

Only silences and each server's first and last event are stored.  A later event changes at most the one silence it falls
into, however late it arrives, so all events can be forgotten once their micro-batch is done.  A silence that
ended is stored under the day of its end.  An event can only fall into one that ends after it, so a micro-batch reads
the days from its earliest event on and not the whole history.

Times are stored as microseconds since 1970.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import epoch_micros, floor_div
from fleetlens.streaming.events import delivery_stream, stored_days

DAY_MICROS = 86_400_000_000
EVER = 1 << 62
ENDED = "server_name string, silent_from long, resumed_at long, batch_id long"
SEEN = "server_name string, first_at long, last_at long"


def _latest(ended: DataFrame) -> DataFrame:
    """What the latest micro-batch knew of each silence that ended, without those that turned out to be none."""
    known = ended.groupBy("server_name", "resumed_at").agg(F.max(F.struct("batch_id", "silent_from")).alias("known"))
    return known.select("server_name", F.col("known.silent_from").alias("silent_from"), "resumed_at").where("silent_from is not null")


def _changes(slots: DataFrame, gaps: DataFrame, silence: int) -> DataFrame:
    """The ended silences that new events add or shorten, and with a NULL start those that they take back.

    ``gaps`` are the silences of the known events, the time before a server's first and after its last event included.
    """
    times = slots.select("server_name", F.explode(F.array_distinct(F.array("low", "high"))).alias("at"))
    marks = gaps.select("server_name", F.col("resumed_at").alias("at"), F.struct("silent_from", "resumed_at").alias("ends"))
    # The next gap to end after an event is the only one it can fall into; a server without any is new.
    backward = Window.partitionBy("server_name").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = F.struct(F.lit(-EVER).alias("silent_from"), F.lit(EVER).alias("resumed_at"))
    inside = (marks.unionByName(times, allowMissingColumns=True).withColumn("gap", F.coalesce(F.last("ends", ignorenulls=True).over(backward), new))
              .where("ends is null and gap.silent_from < at and at < gap.resumed_at"))
    order = Window.partitionBy("server_name", "gap").orderBy("at")
    split = inside.select("server_name", "gap", "at", F.coalesce(F.lag("at").over(order), "gap.silent_from").alias("before"), F.lead("at").over(order).alias("after"))
    rest = split.where("after is null and gap.resumed_at < %d" % EVER).select("server_name", F.col("at").alias("silent_from"), F.col("gap.resumed_at").alias("resumed_at"))
    first = split.where((F.col("before") > -EVER) & (F.col("at") - F.col("before") > silence)).select("server_name", F.col("before").alias("silent_from"), F.col("at").alias("resumed_at"))
    return first.unionByName(rest.withColumn("silent_from", F.when(F.col("resumed_at") - F.col("silent_from") > silence, F.col("silent_from"))))


def silent_servers(spark: SparkSession, source: str, out: str, silence_seconds: int = 1800, available_now: bool = True):
    """Watch the event stream for servers that log nothing for more than ``silence_seconds``.

    A server is silent once another one has logged something that much later.  Each such silence is reported once, also after a
    restart (:func:`read_alerts`).  If a late event moves its start, it is reported again with the later start.
    :func:`read_silences` has all silences as the events so far show them, in whatever order they arrived.

    Each micro-batch writes parts of its own below ``out``; one that is repeated after a stop replaces them.  Of ``out/seen``, which
    holds a row per server and micro-batch, only the newest part is needed.  Returns the started query (already finished when ``available_now``).
    """
    silence = silence_seconds * 1_000_000
    out = out.rstrip("/")

    def watch(batch: DataFrame, batch_id: int) -> None:
        at = epoch_micros("logged_at")
        # Events of one slot are too close for a silence between them, so the first and the last stand for all.
        slots = batch.groupBy("server_name", floor_div(at, silence).alias("slot")).agg(F.min(at).alias("low"), F.max(at).alias("high")).persist()
        known = spark.read.schema(SEEN).parquet(f"{out}/seen/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], SEEN)
        seen = (known.unionByName(slots.select("server_name", F.col("low").alias("first_at"), F.col("high").alias("last_at")))
                .groupBy("server_name").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
        low, high = slots.agg(F.min("low"), F.max("high")).first()
        clock = known.agg(F.max("last_at")).first()[0]
        if low is not None:
            gaps = (known.select("server_name", F.lit(-EVER).alias("silent_from"), F.col("first_at").alias("resumed_at"))
                    .unionByName(known.select("server_name", F.col("last_at").alias("silent_from"), F.lit(EVER).alias("resumed_at"))))
            stored = None if clock is None else stored_days(spark, f"{out}/ended", ENDED, low // DAY_MICROS, clock // DAY_MICROS)
            if stored is not None:
                gaps = gaps.unionByName(_latest(stored.where(F.col("batch_id") < batch_id)))
            changes = _changes(slots, gaps, silence).withColumns({"day": F.date_from_unix_date(floor_div(F.col("resumed_at"), DAY_MICROS).cast("int")), "batch_id": F.lit(batch_id).cast("long")})
            (changes.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch_id").parquet(f"{out}/ended"))
            before = known.select("server_name", F.col("last_at").alias("reported")).where(F.col("reported") < (clock or 0) - silence)
            silent = seen.where(F.col("last_at") < max(high, clock or high) - silence).join(before, "server_name", "left")
            (silent.where("reported is null or reported != last_at").select("server_name", F.col("last_at").alias("silent_from"))
             .write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}"))
        seen.coalesce(1).write.mode("overwrite").parquet(f"{out}/seen/batch_id={batch_id}")
        slots.unpersist()

    writer = delivery_stream(spark, source).select("server_name", "logged_at").writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(watch)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _time(micros: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit("1970-01-01").cast("timestamp_ntz")).alias(micros)


def read_silences(spark: SparkSession, out: str, silence_seconds: int = 1800) -> DataFrame:
    """All silences found by :func:`silent_servers`; ``resumed_at`` is NULL for a server that is still silent."""
    versions = spark.read.schema(f"{SEEN}, batch_id long").parquet(f"{out.rstrip('/')}/seen")
    newest = versions.agg(F.max("batch_id")).first()[0]
    seen = versions.where(F.col("batch_id") == newest)
    clock = seen.agg(F.max("last_at")).first()[0] or 0
    still = seen.where(F.col("last_at") < clock - silence_seconds * 1_000_000).select(
        "server_name", F.col("last_at").alias("silent_from"), F.lit(None).cast("long").alias("resumed_at"))
    ended = spark.read.schema(f"{ENDED}, day date").parquet(f"{out.rstrip('/')}/ended").where(F.col("batch_id") <= newest)
    return _latest(ended).unionByName(still).select("server_name", _time("silent_from"), _time("resumed_at"))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The silences reported while they lasted, with the micro-batch that reported them."""
    return spark.read.schema("server_name string, silent_from long, batch_id long").parquet(f"{out.rstrip('/')}/alerts").select("server_name", _time("silent_from"), "batch_id")
