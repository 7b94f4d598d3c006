"""Lasting shifts of counters against a plain recursion."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pyarrow.parquet as pq

from fleetlens.plans.counters import CUMULATIVE, SERIES
from fleetlens.plans.shifts import counter_shifts, counter_shifts_job
from fleetlens.sources.tables import PERF_COUNTERS

DAY = timedelta(days=1)


def plain_shifts(rows: list[dict]) -> dict[tuple, float | None]:
    series = defaultdict(dict)
    for r in rows:
        if r["cntr_type"] == CUMULATIVE:
            series[tuple(r[c] for c in SERIES)][r["collection_date"]] = r["cntr_value"]
    out = {}
    for key, values in series.items():
        times = sorted(values)
        grown = [0]
        for a, b in zip(times, times[1:]):
            grown.append(grown[-1] + (values[b] - values[a] if values[b] >= values[a] else values[b]))
        rate = lambda i, j: Fraction(grown[j] - grown[i], (times[j] - times[i]) // timedelta(microseconds=1))

        def parts(i: int, j: int) -> list[tuple[int, int]]:
            inner = [k for k in range(i + 1, j) if times[k] - times[i] >= DAY and times[j] - times[k] >= DAY]
            if inner:
                steady = rate(i, j)
                k = max(inner, key=lambda k: (abs(grown[k] - grown[i] - steady * ((times[k] - times[i]) // timedelta(microseconds=1))), -k))
                low, high = sorted((rate(i, k), rate(k, j)))
                if low != high and high >= low * Fraction(5, 4):
                    return parts(i, k) + parts(k, j)
            return [(i, j)]

        for n, (i, j) in enumerate(parts(0, len(times) - 1), 1):
            out[(*key, n, times[i], times[j])] = float(rate(i, j) * 1_000_000) if i < j else None
    return out


def compare(got, want):
    rows = {tuple(r)[:7]: r.rate for r in got}
    assert len(rows) == len(got) and rows.keys() == want.keys()
    assert all((rows[k] is None) == (want[k] is None) and abs((rows[k] or 0) - (want[k] or 0)) <= 1e-9 * abs(want[k] or 1) for k in want)


def test_made_up_loads(spark):
    rng, rows = random.Random(4), []
    for s in range(12):
        value, at, speed = 0, datetime(2026, 1, 1), 5
        for k in range(1 if s == 0 else 150):
            if rng.random() < 0.04:
                speed = rng.choice([0, 3, 5, 40])
            rows.append({"server_name": f"s{s}", "object_name": "o", "counter_name": "c", "instance_name": "", "cntr_value": value, "collection_date": at, "cntr_type": CUMULATIVE})
            value = 0 if rng.random() < 0.02 else value + speed * (6 if s % 2 else rng.randint(1, 9))
            at += timedelta(hours=6 if s % 3 else rng.randint(1, 40))
    rows += rows[::7]
    want = plain_shifts(rows)
    assert len(want) > 30
    names = [f.name for f in PERF_COUNTERS]
    compare(counter_shifts(spark.createDataFrame([tuple(r[c] for c in names) for r in rows], PERF_COUNTERS)).collect(), want)


def test_odd_tables(spark, data_root):
    root = os.path.join(data_root, "odd")
    compare(counter_shifts_job(spark, root).collect(), plain_shifts(pq.read_table(f"{root}/perf_counters.parquet").to_pylist()))
