"""The event-log ingest over a stream of files, checked against a direct walk of the same deliveries."""

from __future__ import annotations

import datetime as dt

from fleetlens.plans.events import alert_throttle, match_alerts, route_notifications
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming import events as streaming

T0 = dt.datetime(2026, 9, 1)
HOUR = 3600


def delivery(event_id, received, logged=None, server="srv-1"):
    # Made-up event-log deliveries for the test.
    logged = logged or received - dt.timedelta(seconds=5)
    return (event_id, logged, received, server, "engine", 50000 + event_id % 7, 16, 1, [str(event_id)],
            f"event {event_id}")


def built_deliveries():
    rows = []
    # A hot event redelivered every ten minutes for five hours, then again after a two-hour silence.
    for k in range(30):
        rows.append(delivery(1, T0 + dt.timedelta(minutes=10 * k)))
    rows.append(delivery(1, T0 + dt.timedelta(minutes=290 + 120)))
    # A copy exactly one lateness later is dropped; one a second later than that is kept.
    rows += [delivery(2, T0), delivery(2, T0 + dt.timedelta(seconds=HOUR)),
             delivery(3, T0), delivery(3, T0 + dt.timedelta(seconds=HOUR + 1))]
    # Events logged long before they arrive, and plain single deliveries.
    rows.append(delivery(4, T0 + dt.timedelta(hours=3), logged=T0 - dt.timedelta(days=2)))
    rows += [delivery(100 + i, T0 + dt.timedelta(minutes=7 * i), server=f"srv-{i % 3}") for i in range(60)]
    return rows


def walk(rows, lateness=HOUR):
    kept, last = set(), {}
    for r in sorted(rows, key=lambda r: (r[0], r[2])):
        if r[0] not in last or (r[2] - last[r[0]]).total_seconds() > lateness:
            kept.add((r[0], r[2]))
        last[r[0]] = r[2]
    return kept


def write_arrivals(spark, rows, folder, files=5):
    """The deliveries as ``files`` parquet files written one after another in arrival order."""
    ordered = sorted(rows, key=lambda r: r[2])
    size = -(-len(ordered) // files)
    for i in range(files):
        part = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(part, SCHEMAS["error_log"]).coalesce(1).write.mode("append").parquet(folder)


def test_event_log_keeps_deliveries_a_lateness_apart_and_resumes(spark, tmp_path):
    rows = sorted(built_deliveries(), key=lambda r: r[2])
    source, table, ckpt = str(tmp_path / "arrivals"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    write_arrivals(spark, rows[: len(rows) // 2], source)
    streaming.append_event_log(spark, source, table, ckpt)
    # Later deliveries arrive in more files; a restart from the same checkpoint takes only those.
    write_arrivals(spark, rows[len(rows) // 2:], source, files=3)
    streaming.append_event_log(spark, source, table, ckpt)
    got = [(r["event_id"], r["received_at"]) for r in streaming.read_event_log(spark, table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == walk(rows)
    days = {r["event_id"]: r["day"] for r in streaming.read_event_log(spark, table).where("event_id = 4").collect()}
    assert days == {4: (T0 - dt.timedelta(days=2)).date()}


def alert_rules(spark):
    # Made-up alert rules and recipients for the test.
    always = ("ops", 3, True, "ops@example.test", "ops-pager", 127, 0, 235959)
    rules = [("disk full", True, 50003, 0, None, None, 600, 1, None, None, [always]),
             ("severity 16", True, 0, 16, None, None, 0, 1, None, None, [always]),
             ("disabled", False, 50004, 0, None, None, 0, 1, None, None, [always])]
    return spark.createDataFrame(rules, SCHEMAS["alert_rules"])


def test_alert_stream_restarted_equals_batch_outbox(spark, tmp_path):
    rows = []
    # Message 50003 every two minutes for three hours, some events delivered twice, others once.
    for k in range(90):
        logged = T0 + dt.timedelta(minutes=2 * k)
        received = logged + dt.timedelta(seconds=30)
        rows.append((7000 + k, logged, received, "srv-1", "engine", 50003 if k % 3 else 50004, 16 if k % 5 else 17, 1,
                     [str(k)], f"event {k}"))
        if k % 11 == 0:
            rows.append((7000 + k, logged, received + dt.timedelta(minutes=7), "srv-1", "engine",
                         50003 if k % 3 else 50004, 16 if k % 5 else 17, 1, [str(k)], f"event {k}"))
    rows.sort(key=lambda r: r[2])
    rules = alert_rules(spark)
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "alerting")
    write_arrivals(spark, rows[: len(rows) // 2], source, files=4)
    first = streaming.alert_stream(spark, source, rules, out, arrival_bound_seconds=1800, available_now=False)
    while first.lastProgress is None or first.lastProgress["batchId"] < 2:
        first.awaitTermination(1)
    first.stop()
    write_arrivals(spark, rows[len(rows) // 2:], source, files=4)
    streaming.alert_stream(spark, source, rules, out, arrival_bound_seconds=1800)
    before = {tuple(r) for r in streaming.read_outbox(spark, out).select("event_id", "alert_name", "operator_name", "method").collect()}
    streaming.alert_stream(spark, source, rules, out, arrival_bound_seconds=1800, input_complete=True)
    key = lambda r: (r["event_id"], r["alert_name"], r["operator_name"], r["method"])
    got = sorted(key(r) for r in streaming.read_outbox(spark, out).collect())
    static = spark.createDataFrame(rows, SCHEMAS["error_log"])
    want = sorted(key(r) for r in route_notifications(alert_throttle(match_alerts(static, rules))).collect())
    assert got == want and len(set(got)) == len(got) and before < set(got)


def test_window_counts_count_each_event_once_however_late(spark, tmp_path):
    rows = built_deliveries()
    # A copy of an early event delivered a day later still counts once, in its own window.
    early = next(r for r in rows if r[0] == 100)
    rows.append((*early[:2], early[2] + dt.timedelta(days=1), *early[3:]))
    rows.sort(key=lambda r: r[2])
    source, table, ckpt = str(tmp_path / "arrivals"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    write_arrivals(spark, rows[: len(rows) // 2], source, files=3)
    streaming.error_counts_windowed(spark, source, table, ckpt)
    write_arrivals(spark, rows[len(rows) // 2:], source, files=3)
    streaming.error_counts_windowed(spark, source, table, ckpt)
    got = {(r["server_name"], r["window_start"], r["severity"]): r["events"]
           for r in streaming.read_window_counts(spark, table).collect()}
    want: dict = {}
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    for r in first.values():
        logged = r[1]
        start = logged.replace(minute=logged.minute - logged.minute % 5, second=0, microsecond=0)
        k = (r[3], start, r[6])
        want[k] = want.get(k, 0) + 1
    assert got == want


def test_backlog_that_arrives_after_newer_files_is_kept(spark, tmp_path):
    event = lambda i, minute: (i, T0, T0 + dt.timedelta(minutes=minute), "srv-1", "engine", 1, 16, 1, [], "x")
    source, table, ckpt = (str(tmp_path / name) for name in ("arrivals", "log", "ckpt"))
    for rows in ([event(1, 0), event(2, 600)], [event(3, 5), event(1, 30), event(2, 5)], [event(1, 100), event(3, 6)]):
        write_arrivals(spark, rows, source, files=1)
        streaming.append_event_log(spark, source, table, ckpt)
    got = sorted((r.event_id, (r.received_at - T0).seconds // 60) for r in streaming.read_event_log(spark, table).collect())
    assert got == [(1, 0), (1, 100), (2, 5), (2, 600), (3, 5)]
