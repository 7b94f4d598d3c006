"""Operators checked against brute-force versions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from fleetlens.operators.intervals import nearest_within, overlapping_pairs
from fleetlens.operators.sequence import Match, asof_multi, running_sum
from fleetlens.plans.backups import backup_duration_percentiles, restore_windows
from fleetlens.operators.throttle import throttle
from fleetlens.plans.events import fill_template, scan_log_lines
from fleetlens.plans.profiling import candidate_key, column_histogram, column_statistics
from fleetlens.plans.sessions import blocking_chains, distinct_hosts_approx

T0 = dt.datetime(2026, 9, 1)


def greedy(rows):
    """Reference throttle: walk each group in order, keep a row at least its delay after the last kept one."""
    kept, last = set(), {}
    for g, t, i, d in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if d <= 0 or g not in last or (t - last[g]).total_seconds() >= d:
            kept.add(i)
            if d > 0:
                last[g] = t
    return kept


def test_throttle_matches_greedy_walk(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        g = rnd.choice(["hot", "hot", "hot", "b", "c"])
        t = T0 + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400))
        rows.append((g, t, i, {"hot": 600, "b": 0, "c": 3600}[g]))
    # Equal times and a firing exactly one delay after another.
    rows += [("hot", T0, 1000, 600), ("hot", T0, 1001, 600), ("hot", T0 + dt.timedelta(seconds=600), 1002, 600)]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id long, d int")
    got = {r["id"] for r in throttle(df, ["g"], "t", "id", "d").collect()}
    assert got == greedy(rows)


def test_throttle_over_days_needs_no_more_jobs_for_longer_bursts(spark):
    jobs = []
    for n in (20, 4000):
        rnd = random.Random(n)
        rows = [(g, T0 + dt.timedelta(seconds=rnd.randrange(0, 90 * n)), i, d)
                for g, d in (("minutes", 170), ("hours", 40_000), ("days", 100_000), (None, 300)) for i in range(n)]
        rows = [(g, t, k, d) for k, (g, t, _, d) in enumerate(rows)]
        df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id long, d int")
        spark.sparkContext.setJobGroup(f"burst {n}", "throttle")
        throttled = throttle(df, ["g"], "t", "id", "d")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"burst {n}")))
        assert {r["id"] for r in throttled.collect()} == greedy([(g or "", *rest) for g, *rest in rows])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_blocking_chains_heads_depths_and_cycles(spark):
    # Snapshot 1: 2 -> 3 -> 4 (4 not blocked); 5 -> 99 (absent); 6 blocks itself (not blocked).
    # Snapshot 2: a cycle 7 -> 8 -> 7 and a tail 9 -> 7.
    s1, s2 = T0, T0 + dt.timedelta(minutes=1)
    rows = [("srv", s1, 2, 3), ("srv", s1, 3, 4), ("srv", s1, 4, 0), ("srv", s1, 5, 99), ("srv", s1, 6, 6),
            ("srv", s1, 10, None), ("srv", s2, 7, 8), ("srv", s2, 8, 7), ("srv", s2, 9, 7)]
    df = spark.createDataFrame(rows, "server_name string, collection_time timestamp_ntz, session_id int, "
                                     "blocking_session_id int")
    got = {(r["collection_time"], r["session_id"]): (r["head_session_id"], r["depth"], r["cycle"])
           for r in blocking_chains(df).collect()}
    assert got == {(s1, 2): (4, 2, False), (s1, 3): (4, 1, False), (s1, 5): (99, 1, False),
                   (s2, 7): (None, None, True), (s2, 8): (None, None, True), (s2, 9): (None, None, True)}


def test_fill_template_slots(spark):
    rows = [("a %s b %s", ["x", "y", "z"]), ("%s%s", ["1"]), ("none", []), (None, ["q"]), ("%s", [None])]
    df = spark.createDataFrame(rows, "t string, a array<string>")
    got = [r[0] for r in df.select(fill_template(F.col("t"), F.col("a"))).collect()]
    assert got == ["a x b y", "1", "none", None, ""]


def test_scan_log_lines_flags_misfits(spark):
    rows = [(1, "Error: 50001, Severity: 16, State: 1. Disk full."), (2, "something else"), (3, None)]
    df = spark.createDataFrame(rows, "event_id long, message_text string")
    out = {r["event_id"]: r for r in scan_log_lines(df, "Error: %s, Severity: %s, State: %s. %s",
                                                    ["no", "sev", "state", "rest"]).collect()}
    assert out[1]["matched"] and out[1]["no"] == "50001" and out[1]["rest"] == "Disk full."
    assert not out[2]["matched"] and out[2]["no"] is None
    assert not out[3]["matched"]


def test_running_sum_across_buckets(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b"]), i, rnd.randrange(0, 10)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r["k"], r["o"]): r["cum_v"] for r in running_sum(df, ["k"], ["o"], ["v"], F.floor(F.col("o") / 17))
           .collect()}
    want, acc = {}, {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        acc[k] = acc.get(k, 0) + v
        want[(k, o)] = acc[k]
    assert got == want


def brute_histogram(values, steps):
    vals = sorted(v for v in values if v is not None)
    n, distinct = len(vals), sorted(set(vals))
    s = min(steps, len(distinct))
    bounds = []
    for i in range(1, s + 1):
        b = vals[-(-i * n // s) - 1]
        if not bounds or bounds[-1] != b:
            bounds.append(b)
    out, prev = [], None
    for j, b in enumerate(bounds, start=1):
        between = [v for v in vals if (prev is None or v > prev) and v < b]
        out.append((j, b, vals.count(b), len(between), len(set(between))))
        prev = b
    return out


def test_histogram_matches_brute_force(spark):
    rnd = random.Random(11)
    values = [rnd.choice([0, 0, 0, 1, 8, 8, 1000]) for _ in range(200)] + [rnd.randrange(-50, 10**7)
                                                                         for _ in range(300)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "page_count long")
    for steps in (1, 7, 200):
        got = [tuple(r) for r in column_histogram(df, "page_count", steps).orderBy("step").collect()]
        assert got == brute_histogram(values, steps)


def test_column_statistics_exact_and_approximate(spark):
    rows = [(i % 7, f"v{i % 250}" if i % 11 else None, T0 + dt.timedelta(days=i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, c timestamp_ntz")
    exact = {r["column_name"]: r for r in column_statistics(df, "t").collect()}
    approx = {r["column_name"]: r for r in column_statistics(df, "t", approximate=True).collect()}
    assert exact["a"]["distinct"] == 7 and exact["a"]["min_value"] == "0" and exact["a"]["max_value"] == "6"
    assert exact["b"]["nulls"] == sum(1 for r in rows if r[1] is None)
    assert exact["b"]["min_value"] == "v0" and exact["b"]["max_value"] == "v99"
    assert exact["c"]["min_value"] == "2026-09-01 00:00:00"
    for name in exact:
        e, a = exact[name]["distinct"], approx[name]["distinct"]
        assert a == e if e <= 10 else abs(a - e) <= 0.05 * e


def test_candidate_key_fails_on_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string")
    r = candidate_key(df, "t", ["x", "y"]).first()
    assert (r["rows"], r["null_rows"], r["distinct_keys"], r["is_key"]) == (3, 1, 1, False)


def test_distinct_hosts_within_tolerance(spark):
    rows = [("big", f"host-{i % 5000}") for i in range(20000)] + [("small", f"h{i % 4}") for i in range(50)]
    rows += [("small", None)]
    df = spark.createDataFrame(rows, "server_name string, host_name string")
    got = {r["server_name"]: (r["rows"], r["hosts"]) for r in distinct_hosts_approx(df).collect()}
    assert got["small"] == (51, 4)
    assert got["big"][0] == 20000 and abs(got["big"][1] - 5000) <= 250


SNAPSHOT_SCHEMA = ("database_name string, object_id long, page_count long, record_count long, "
                   "forwarded_record_count long, forwarded_record_percent decimal(10,2)")


def test_duration_percentiles_within_rank_tolerance(spark):
    rnd = random.Random(5)
    rows = []
    for db, n in (("hot", 3000), ("cold", 7)):
        for i in range(n):
            start = T0 + dt.timedelta(minutes=i)
            secs = rnd.choice([1, 1, 1, 60, 3600]) + rnd.random()
            rows.append((db, "D", start, start + dt.timedelta(seconds=secs)))
    rows.append(("cold", "D", T0, None))
    df = spark.createDataFrame(rows, "database_name string, type string, backup_start_date timestamp_ntz, "
                                     "backup_finish_date timestamp_ntz")
    got = {r["database_name"]: r for r in backup_duration_percentiles(df).collect()}
    for db in ("hot", "cold"):
        durs = sorted((f - s).total_seconds() for d, _, s, f in rows if d == db and f is not None)
        n = len(durs)
        assert got[db]["backups"] == n
        for q, col in ((0.5, "p50_sec"), (0.95, "p95_sec")):
            want_rank = max(1, -(-int(q * n * 1000) // 1000))
            value = got[db][col]
            ranks = [i + 1 for i, v in enumerate(durs) if abs(v - value) < 1e-6]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


def test_asof_lookups_match_brute_force(spark):
    # A hot key spread over many day buckets, a small key, a NULL key, equal times and lookups
    # that find nothing.
    rnd = random.Random(13)
    keys = ["hot"] * 6 + ["small", None]
    right = [(rnd.choice(keys), T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 20)), i, rnd.choice("ab"))
             for i in range(600)]
    right += [("hot", T0 + dt.timedelta(days=3), 1000, "a"), ("hot", T0 + dt.timedelta(days=3), 1001, "a")]
    left = [(rnd.choice(keys + ["absent"]), T0 + dt.timedelta(hours=rnd.randrange(-24, 24 * 21)), i)
            for i in range(300)]
    left += [("hot", T0 + dt.timedelta(days=3), 9000)]
    r = spark.createDataFrame(right, "k string, t timestamp_ntz, id long, kind string")
    lt = spark.createDataFrame(left, "k string, lt timestamp_ntz, lid long")
    day = lambda c: F.floor(F.unix_micros(F.col(c).cast("timestamp")) / 86_400_000_000)
    out = asof_multi(lt, r, ["k"], ["lt"], ["t"], ["id"], day("lt"), day("t"),
                     [Match("back", "backward", True, F.col("kind") == "a"), Match("fwd", "forward", False)])
    got = {row["lid"]: (row["back"] and row["back"]["id"], row["fwd"] and row["fwd"]["id"]) for row in out.collect()}
    want = {}
    for k, t, lid in left:
        same = [(rt, rid, kind) for rk, rt, rid, kind in right if rk == k]
        back = max(((rt, rid) for rt, rid, kind in same if kind == "a" and rt < t), default=None)
        fwd = min(((rt, rid) for rt, rid, _ in same if rt >= t), default=None)
        want[lid] = (back and back[1], fwd and fwd[1])
    assert got == want


def brute_restore_windows(rows):
    """Walk each database's logs in order, cut runs at LSN breaks and attach each full to the runs that go on from it."""
    out = []
    for db in sorted({r[1] for r in rows}):
        logs = sorted((r for r in rows if r[1] == db and r[2] == "L" and not r[7]), key=lambda r: (r[3], r[0]))
        segs = []
        for i, r in enumerate(logs):
            if i == 0 or r[5] != logs[i - 1][6]:
                segs.append([])
            segs[-1].append(r)
        bases = {}
        for f in (r for r in rows if r[1] == db and r[2] == "D" and r[4] is not None):
            for no, seg in enumerate(segs, start=1):
                if seg[0][5] <= f[6] < seg[-1][6] and seg[-1][3] >= f[4]:
                    bases[no] = min(bases.get(no, (f[4], f[0])), (f[4], f[0]))
        for no, seg in enumerate(segs, start=1):
            base = bases.get(no)
            out.append((db, no, len(seg), seg[0][0], seg[-1][0], seg[0][5], seg[-1][6], seg[0][3], seg[-1][3],
                        base and base[1], base and base[0]))
    return sorted(out)


def test_restore_windows_match_brute_force(spark):
    # Made-up backup history: a busy database over many days with chain breaks, a copy-only log, equal start
    # times, a full finishing exactly when a log starts, an unfinished full and a database with no full.
    rnd = random.Random(17)
    rows, lsn, i = [], 1000, 0
    for day in range(40):
        for h in (1, 7, 13, 19):
            t = T0 + dt.timedelta(days=day, hours=h)
            i += 1
            if h == 1 and day % 5 == 0:
                rows.append((i, "busy", "D", t, t + dt.timedelta(minutes=30), lsn, lsn + 3, False))
                t = t + dt.timedelta(minutes=30)
                i += 1
            jump = 50 if rnd.random() < 0.1 else 0
            rows.append((i, "busy", "L", t, t + dt.timedelta(minutes=1), lsn + jump, lsn + jump + 10, False))
            lsn += jump + 10
    rows.append((i + 1, "busy", "L", T0 + dt.timedelta(days=3, hours=7), None, 1, 2, True))
    rows.append((i + 2, "busy", "L", rows[-2][3], None, lsn, lsn + 5, False))
    rows.append((i + 3, "busy", "D", T0 + dt.timedelta(days=41), None, lsn, lsn + 1, False))
    rows += [(i + 4, "nofull", "L", T0, T0, 5, 9, False), (i + 5, "nofull", "L", T0 + dt.timedelta(hours=1), None, 9, 12,
                                                                                                     False)]
    # The first log starts before the full is finished and already holds its last LSN.
    hour = lambda h: T0 + dt.timedelta(hours=h)
    rows += [(i + 6, "overlap", "D", hour(0), hour(2), 40, 55, False), (i + 7, "overlap", "L", hour(1), hour(1), 40, 60, False),
             (i + 8, "overlap", "L", hour(3), hour(3), 60, 80, False)]
    as_decimal = [(*r[:5], decimal.Decimal(r[5]), decimal.Decimal(r[6]), r[7]) for r in rows]
    df = spark.createDataFrame(as_decimal, "backup_set_id long, database_name string, type string, "
                                     "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, "
                                     "first_lsn decimal(25,0), last_lsn decimal(25,0), is_copy_only boolean")
    got = sorted(tuple(r) for r in restore_windows(df).collect())
    want = brute_restore_windows(rows)
    norm = lambda rs: [tuple(int(x) if isinstance(x, decimal.Decimal) else x for x in r) for r in rs]
    assert norm(got) == norm(want)
    assert [r[9] for r in want if r[0] == "overlap"] == [i + 6]
    assert any(r[9] is None for r in want) and any(r[9] is not None for r in want)


def test_blocking_chains_long_chain_and_fan_in(spark):
    # One snapshot with a chain 1 <- 2 <- ... <- 300 (each blocked by the one before) and 100 sessions
    # blocked by the chain's tail, so depths reach 300 and need several doubling rounds.
    rows = [("srv", T0, 1, 0)] + [("srv", T0, i, i - 1) for i in range(2, 301)]
    rows += [("srv", T0, 1000 + i, 300) for i in range(100)]
    df = spark.createDataFrame(rows, "server_name string, collection_time timestamp_ntz, session_id int, "
                                     "blocking_session_id int")
    got = {r["session_id"]: (r["head_session_id"], r["depth"]) for r in blocking_chains(df).collect()}
    want = {i: (1, i - 1) for i in range(2, 301)}
    want.update({1000 + i: (1, 300) for i in range(100)})
    assert got == want


def test_overlapping_pairs_match_brute_force(spark):
    # Short and many-bucket-long intervals on a hot key, touching intervals and open (NULL end) rows.
    rnd = random.Random(21)
    rows = []
    for i in range(250):
        start = T0 + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        length = rnd.choice([30, 300, 900, 4 * 3600])
        rows.append((rnd.choice(["hot", "hot", "hot", "b"]), i, start, start + dt.timedelta(seconds=length)))
    rows += [("b", 900, T0, T0 + dt.timedelta(minutes=10)), ("b", 901, T0 + dt.timedelta(minutes=10),
                                                            T0 + dt.timedelta(minutes=20)),
             ("hot", 902, T0, None)]
    df = spark.createDataFrame(rows, "k string, id long, s timestamp_ntz, e timestamp_ntz")
    got = {(r["id_a"], r["id_b"]): r["overlap_us"] for r in overlapping_pairs(df, ["k"], "id", "s", "e").collect()}
    want = {}
    for ka, a, sa, ea in rows:
        for kb, b, sb, eb in rows:
            if ka == kb and a < b and ea is not None and eb is not None and sa < eb and sb < ea:
                want[(a, b)] = int((min(ea, eb) - max(sa, sb)).total_seconds() * 1_000_000)
    assert got == want


def test_nearest_within_tolerance_matches_brute_force(spark):
    # Left rows matched to the nearest right row of their key within 60 s; ties go to the smaller right id.
    rnd = random.Random(29)
    right = [(rnd.choice(["hot", "hot", "b"]), 100 + i, T0 + dt.timedelta(seconds=rnd.randrange(0, 3600)))
             for i in range(200)]
    right += [("b", 999, T0 + dt.timedelta(seconds=5000)), ("b", 998, T0 + dt.timedelta(seconds=5120))]
    left = [(rnd.choice(["hot", "b", "none"]), i, T0 + dt.timedelta(seconds=rnd.randrange(-100, 3700)))
            for i in range(150)]
    left += [("b", 500, T0 + dt.timedelta(seconds=5060))]
    lt = spark.createDataFrame(left, "k string, lid long, lt timestamp_ntz")
    rt = spark.createDataFrame(right, "k string, rid long, rt timestamp_ntz")
    got = {r["lid"]: r["match"] for r in nearest_within(lt, rt, ["k"], "lid", "lt", "rt", "rid", 60).collect()}
    want = {}
    for k, lid, t in left:
        near = [(abs((rt_ - t).total_seconds()), rid) for rk, rid, rt_ in right if rk == k
                and abs((rt_ - t).total_seconds()) <= 60]
        want[lid] = min(near)[1] if near else None
    assert got == want
