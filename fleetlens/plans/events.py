"""Server event logs: rendering, scanning, alert matching, throttling and notification routing.

The event stream may deliver an event again, later; batch jobs take each
event's first delivery (smallest ``received_at``) through a grouped ``min``,
which combines map-side, so a much-repeated event never lands whole on one
task.  Rule, catalog and recipient tables are small and are joined as
broadcasts when Spark sees their size is below its broadcast threshold.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import micros_between, time_of_day_hhmmss
from fleetlens.operators.throttle import throttle
from fleetlens.sources.tables import Tables

ENGLISH = 1033
# Notification method bits of a recipient's mask and the name of each method.
NOTIFY_METHODS = [(1, "e-mail"), (2, "pager"), (4, "net send")]
EVENT_COLUMNS = ["event_id", "logged_at", "received_at", "server_name", "source", "message_id", "severity", "state",
                 "args", "message_text"]


def first_deliveries(error_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event id: its first delivery by ``received_at``.

    ``columns`` names the event columns a caller needs (all when None).  The
    minimum runs over a struct of only those, since the scan cannot prune
    fields out of a struct built above it; the message text is most of a
    row's bytes and most jobs never read it.
    """
    wanted = EVENT_COLUMNS if columns is None else ["event_id", "received_at", *columns]
    keep = [c for c in EVENT_COLUMNS if c in wanted]
    rest = [c for c in keep if c not in ("event_id", "received_at")]
    first = error_log.groupBy("event_id").agg(F.min(F.struct("received_at", *rest)).alias("_f"))
    return first.select("event_id", "_f.*").select(*keep)


def english_templates(catalog: DataFrame) -> DataFrame:
    """``(message_id, template, catalog_severity)`` of the English catalog, one row per id."""
    return (catalog.where(F.col("language_id") == ENGLISH)
            .groupBy("message_id").agg(F.min(F.struct("template", "severity")).alias("_t"))
            .select("message_id", F.col("_t.template").alias("template"),
                    F.col("_t.severity").alias("catalog_severity")))


def fill_template(template: Column, args: Column) -> Column:
    """Replace each ``%s`` of the template, left to right, by the argument at the same position.

    A NULL or missing argument gives an empty string; extra arguments are
    ignored; NULL template gives NULL.
    """
    parts = F.split(template, "%s", -1)
    n = F.size(parts)
    filled = F.transform(parts, lambda p, i: F.concat(
        p, F.when(i < n - 1, F.coalesce(F.get(args, i), F.lit(""))).otherwise(F.lit(""))))
    return F.when(template.isNotNull(), F.array_join(filled, ""))


def format_messages(error_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Render every event as text from its English template and arguments; NULL without a template."""
    events = first_deliveries(error_log, ["logged_at", "server_name", "message_id", "args"])
    return (events.join(english_templates(catalog), "message_id", "left")
            .select("event_id", "logged_at", "server_name", "message_id",
                    fill_template(F.col("template"), F.col("args")).alias("text")))


def scan_pattern_regex(pattern: str) -> str:
    """A regular expression for a ``%s`` pattern anchored at the first character.

    Each field but the last takes the shortest non-empty text that lets the
    rest match; a trailing field takes the remainder, possibly empty.
    """
    literals = pattern.split("%s")
    fields = len(literals) - 1
    out = ["(?s)^", _quote(literals[0])]
    for i, lit in enumerate(literals[1:], start=1):
        last = i == fields
        out.append("(.*)$" if last and lit == "" else "(.+?)")
        out.append(_quote(lit))
    return "".join(out)


def _quote(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9_ ])", r"\\\1", text)


def scan_log_lines(lines: DataFrame, pattern: str, names: list[str], text_col: str = "message_text") -> DataFrame:
    """Split raw log lines into named fields by a ``%s`` pattern; ``matched`` flags lines that fit."""
    if pattern.count("%s") != len(names):
        raise ValueError("one name per %s field is needed")
    regex = scan_pattern_regex(pattern)
    matched = F.col(text_col).rlike(regex)
    fields = [F.when(matched, F.regexp_extract(text_col, regex, i + 1)).alias(n) for i, n in enumerate(names)]
    return lines.select(*[c for c in lines.columns if c != text_col], F.coalesce(matched, F.lit(False)).alias("matched"),
                        *fields)


def match_alerts(error_log: DataFrame, rules: DataFrame) -> DataFrame:
    """One firing per event and enabled rule matching it by message id, or by severity for id-less rules.

    A rule's database name and keyword, when given, must occur in the
    event's text.  Carries the rule's delay and notification list for the
    later steps.
    """
    events = first_deliveries(error_log, ["logged_at", "server_name", "message_id", "severity", "message_text"])
    live = rules.where(F.col("enabled")).select(
        "alert_name", F.col("message_id").alias("rule_message_id"), F.col("severity").alias("rule_severity"),
        F.col("database_name").alias("rule_database"), "event_keyword", "delay_between_responses",
        "notification_message", "job_name", "notifications")
    by_id = events.join(live.where(F.col("rule_message_id") != 0), F.col("message_id") == F.col("rule_message_id"))
    by_severity = events.join(live.where(F.col("rule_message_id") == 0), F.col("severity") == F.col("rule_severity"))
    both = by_id.unionByName(by_severity)
    text = F.col("message_text")
    cond = ((F.col("rule_database").isNull() | text.contains(F.col("rule_database")))
            & (F.col("event_keyword").isNull() | text.contains(F.col("event_keyword"))))
    return both.where(F.coalesce(cond, F.lit(False))).select(
        "event_id", "alert_name", "logged_at", "server_name", "message_id", "severity", "notification_message",
        "job_name", "delay_between_responses", "notifications")


def alert_throttle(firings: DataFrame) -> DataFrame:
    """Firings kept after suppressing repeats of an alert within its delay between responses."""
    return throttle(firings, ["alert_name"], "logged_at", "event_id", "delay_between_responses")


def kept_firings(error_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert, time, event id and delay of every firing that is not suppressed; only these are stored between steps."""
    return alert_throttle(match_alerts(error_log, rules).select("alert_name", "logged_at", "event_id", "delay_between_responses"))


def route_notifications(kept: DataFrame) -> DataFrame:
    """An outbox row per kept firing, enabled recipient and notification method.

    Pager rows are kept only on the recipient's duty days (1 Sunday ... 64
    Saturday) and within its duty hours, which wrap midnight when the end is
    before the start.  Nothing is sent.
    """
    recips = kept.select("event_id", "alert_name", "logged_at", F.explode("notifications").alias("n")) \
        .where(F.col("n.operator_enabled"))
    methods = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(name).alias("name")) for bit, name in NOTIFY_METHODS])
    rows = recips.select("*", F.explode(methods).alias("m")).where(
        (F.col("n.notify_method").bitwiseAND(F.col("m.bit"))) != 0)
    day_bit = F.pow(F.lit(2), F.dayofweek("logged_at") - 1).cast("int")
    tod = time_of_day_hhmmss("logged_at")
    start, end = F.col("n.pager_start_time"), F.col("n.pager_end_time")
    in_hours = F.when(start <= end, (tod >= start) & (tod <= end)).otherwise((tod >= start) | (tod <= end))
    on_duty = ((F.col("n.pager_days").bitwiseAND(day_bit)) != 0) & in_hours
    keep = (F.col("m.name") != "pager") | F.coalesce(on_duty, F.lit(False))
    address = F.when(F.col("m.name") == "e-mail", F.col("n.email_address")) \
        .when(F.col("m.name") == "pager", F.col("n.pager_address"))
    return rows.where(keep).select("event_id", "alert_name", F.col("n.operator_name").alias("operator_name"),
                                   F.col("m.name").alias("method"), address.alias("address"), "logged_at")


def error_bursts(error_log: DataFrame, threshold: int = 20) -> DataFrame:
    """Ten-minute windows (sliding by one minute) where a server logged one message id at least ``threshold`` times.

    Events are first counted per minute, so only the per-minute counts are
    spread over the ten windows each minute belongs to.
    """
    events = first_deliveries(error_log, ["logged_at", "server_name", "message_id"])
    minute = F.date_trunc("minute", "logged_at").cast("timestamp_ntz")
    per_minute = events.groupBy("server_name", "message_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    spread = per_minute.select(
        "server_name", "message_id", "n",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(9)),
                              lambda k: F.timestamp_add("MINUTE", -k, F.col("minute")))).alias("window_start"))
    return (spread.groupBy("server_name", "message_id", "window_start").agg(F.sum("n").cast("long").alias("events"))
            .where(F.col("events") >= threshold))


def late_events(error_log: DataFrame, bound_seconds: int = 3600) -> DataFrame:
    """Events whose first delivery arrived more than ``bound_seconds`` after they were logged."""
    delay = micros_between("logged_at", "received_at") / 1e6
    events = first_deliveries(error_log, ["logged_at", "server_name"])
    return (events.select("event_id", "server_name", "logged_at", "received_at", delay.alias("delay_sec"))
            .where(F.col("delay_sec") > bound_seconds))


def top_messages_per_server(error_log: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent message ids of each server (ties to the smaller id), with the English template."""
    counts = first_deliveries(error_log, ["server_name", "message_id"]).groupBy("server_name", "message_id").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("server_name").orderBy(F.col("events").desc(), F.col("message_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(english_templates(catalog), "message_id", "left")
            .select("server_name", F.col("rank").cast("int"), "message_id", "events", "template"))


def uncatalogued_messages(error_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Message ids missing from the catalog, or logged with a severity other than the English catalog's."""
    per_sev = first_deliveries(error_log, ["message_id", "severity"]).groupBy("message_id", "severity").agg(F.count(F.lit(1)).alias("n"))
    known = catalog.select("message_id").distinct().withColumn("_known", F.lit(True))
    english = english_templates(catalog).select("message_id", "catalog_severity")
    j = per_sev.join(known, "message_id", "left").join(english, "message_id", "left")
    out = j.groupBy("message_id").agg(
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).cast("long").alias("missing"),
        F.sum(F.when(F.col("catalog_severity").isNotNull() & (F.col("severity") != F.col("catalog_severity")),
                     F.col("n")).otherwise(0)).cast("long").alias("severity_mismatch"))
    return out.where((F.col("missing") > 0) | (F.col("severity_mismatch") > 0))


# Jobs over a folder of the fleet's tables, with the default parameters.

SCAN_PATTERN = "Error: %s, Severity: %s, State: %s. %s"
SCAN_FIELDS = ["message_no", "severity_text", "state_text", "rest"]


def format_messages_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return format_messages(t.error_log, t.message_catalog)


def scan_log_lines_job(spark, root: str) -> DataFrame:
    lines = Tables(spark, root).error_log.select("event_id", "received_at", "message_text")
    return scan_log_lines(lines, SCAN_PATTERN, SCAN_FIELDS)


def match_alerts_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_alerts(t.error_log, t.alert_rules).select(
        "event_id", "alert_name", "logged_at", "server_name", "message_id", "severity", "notification_message",
        "job_name")


def alert_throttle_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return kept_firings(t.error_log, t.alert_rules).select("event_id", "alert_name", "logged_at")


def route_notifications_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    recipients = t.alert_rules.select("alert_name", "notifications")
    return route_notifications(kept_firings(t.error_log, t.alert_rules).join(recipients, "alert_name"))


def error_bursts_job(spark, root: str) -> DataFrame:
    return error_bursts(Tables(spark, root).error_log)


def late_events_job(spark, root: str) -> DataFrame:
    return late_events(Tables(spark, root).error_log)


def top_messages_per_server_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_messages_per_server(t.error_log, t.message_catalog)


def uncatalogued_messages_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return uncatalogued_messages(t.error_log, t.message_catalog)
