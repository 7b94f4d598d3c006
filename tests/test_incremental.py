"""Statistics kept by day against those of all rows at once."""

from __future__ import annotations

import datetime as dt
import random

from fleetlens.plans.incremental import StatisticsStore

SCHEMA = "at timestamp_ntz, n long, word string, few string, none string"


def check(rows: list[tuple], got: dict) -> None:
    for i, name in enumerate(["at", "n", "word", "few", "none"]):
        values = sorted((r[i] for r in rows if r[i] is not None), key=lambda v: v.encode() if isinstance(v, str) else v)
        r, n = got[name], len(values)
        assert (r.rows, r.nulls) == (len(rows), len(rows) - n)
        distinct = len(set(values))
        assert abs(r.distinct - distinct) <= (0.05 * distinct if distinct > 10 else 0)
        if not n:
            assert (r.min_value, r.max_value, r.bounds) == (None, None, None)
            continue
        text = (lambda v: str(v)) if name != "at" else (lambda v: v.strftime("%Y-%m-%d %H:%M:%S"))
        assert (r.min_value, r.max_value, len(r.bounds)) == (text(values[0]), text(values[-1]), 19)
        texts = [text(v) for v in values]
        for k, bound in enumerate(r.bounds, 1):
            first, last = texts.index(bound), n - texts[::-1].index(bound)
            assert last >= (k / 20 - 0.01) * n and n - first >= (0.99 - k / 20) * n


def test_days_in_any_order_and_loaded_again(spark, tmp_path):
    rng = random.Random(5)
    start = dt.datetime(2026, 9, 1)
    # Made-up rows: one busy day, skewed numbers, words that sort by their bytes and a column without values.
    rows = [(start + dt.timedelta(days=rng.choice([0, 0, 0, 1, 2, 3]), seconds=rng.randrange(86400)), int(rng.expovariate(0.0005)) - 5 if rng.random() < 0.9 else None,
             rng.choice(["a", "Z", "é", "zz"]) * rng.randint(1, 3) + str(rng.randrange(2000)), rng.choice(["", "x", "y"]), None) for _ in range(6000)]
    table = spark.createDataFrame(rows, SCHEMA)
    store = StatisticsStore(spark, str(tmp_path / "store"))
    assert store.statistics().collect() == []
    days = [dt.date(2026, 9, d) for d in (3, 1)]
    assert store.load(table, "t", "at", days) == sorted(days)
    assert store.load(table, "t", "at") == [dt.date(2026, 9, 2), dt.date(2026, 9, 4)] and store.load(table, "t", "at") == []
    check(rows, {r.column_name: r for r in store.statistics().collect()})
    # A day that has changed is read again and replaces what was stored of it.
    changed = [r for r in rows if r[0].day != 2] + [(dt.datetime(2026, 9, 2, 5), 10 ** 12, "~", "z", None)]
    assert store.load(spark.createDataFrame(changed, SCHEMA), "t", "at") == [dt.date(2026, 9, 2)]
    check(changed, {r.column_name: r for r in store.statistics().collect()})
