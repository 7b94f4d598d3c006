"""Silent servers over a stream that stops, restarts and brings events late, against a plain walk."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.silences import read_alerts, read_silences, silent_servers

T0 = dt.datetime(2026, 9, 1)
SILENCE = dt.timedelta(minutes=30)


def event(server: str, minute: float) -> tuple:
    # A made-up event for the test; only its server and time matter.
    at = T0 + dt.timedelta(minutes=minute)
    return (int(minute * 60), at, at, server, "engine", 50000, 16, 1, [], "event")


def deliver(spark, source: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS["error_log"]).coalesce(1).write.mode("append").parquet(source)


def plain_silences(rows: list[tuple]) -> set[tuple]:
    times = defaultdict(set)
    for r in rows:
        times[r[3]].add(r[1])
    clock = max(max(t) for t in times.values())
    out = set()
    for server, seen in times.items():
        seen = sorted(seen)
        out |= {(server, a, b) for a, b in zip(seen, seen[1:]) if b - a > SILENCE}
        if clock - seen[-1] > SILENCE:
            out.add((server, seen[-1], None))
    return out


def test_any_order_of_arrival_gives_the_same_silences(spark, tmp_path):
    rng = random.Random(3)
    rows = [event(rng.choice("abc"), rng.choice([rng.randrange(0, 6000, 15), rng.uniform(0, 6000)])) for _ in range(250)]
    source, out, so_far = str(tmp_path / "in"), str(tmp_path / "out"), []
    for part in range(5):
        some = rows[part * 50:(part + 1) * 50]
        deliver(spark, source, some + some[:3])
        silent_servers(spark, source, out)
        so_far += some
        got = [tuple(r) for r in read_silences(spark, out).collect()]
        want = plain_silences(so_far)
        assert len(got) == len(want) and set(got) == want


def test_each_silence_is_reported_once_while_it_lasts(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    deliveries = [
        ([event("a", 0), event("b", 0), event("b", 30)], []),  # exactly the limit is no silence
        ([event("b", 31)], [("a", minute(0))]),
        ([event("b", 50)], []),  # still the same silence
        ([event("a", 10), event("b", 55)], [("a", minute(10))]),  # a late event moves its start
        ([event("a", 60), event("b", 60)], []),
        ([event("b", 95)], [("a", minute(60))]),
    ]
    for batch, (rows, want) in enumerate(deliveries):
        deliver(spark, source, rows)
        silent_servers(spark, source, out)  # every call is a restart
        assert [(r.server_name, r.silent_from) for r in read_alerts(spark, out).where(f"batch_id = {batch}").collect()] == want
