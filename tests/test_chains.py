"""Routes and purges over made-up histories with forks, gaps and shared media, against a search of all routes."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import compare
import duckdb

from fleetlens.operators.reach import reachable
from fleetlens.plans.chains import backup_dependencies, purge_plan_job, restore_route_job
from fleetlens.sources.tables import BACKUP_MEDIA, BACKUP_SETS, Tables


def history(spark, folder: str, seed: int) -> duckdb.DuckDBPyConnection:
    """Stores 40 short backup histories; positions are small, so that many backups overlap, touch or miss each other."""
    rng, sets, backup_id = random.Random(seed), [], 0
    for database in range(40):
        at, fulls = 0, []
        for i in range(rng.randint(1, 16)):
            backup_id += 1
            kind = rng.choice("DILLLLLF")
            start = dt.datetime(2026, 9, 10) + dt.timedelta(hours=20 * i + rng.randint(0, 30))
            first = max(0, at - rng.randint(-2 if kind == "L" else 0, 3))
            at = max(first + rng.randint(0, 4), at + 3 * (kind == "I"))
            base = rng.choice(fulls) if fulls and rng.random() < 0.9 else None
            if kind == "D":
                fulls.append(first)
            media = backup_id - rng.choice([0, 0, 0, 1])
            sets.append((backup_id, media, f"db{database}", "srv", kind, start, start + dt.timedelta(hours=1) if rng.random() < 0.95 else None,
                         first, at, base, rng.randint(1, 3), False, "me"))
    media = [(m, 1, f"/b/{m}", 2) for m in {s[1] for s in sets} if rng.random() < 0.95]
    spark.createDataFrame([(*s[:7], *[None if v is None else decimal.Decimal(v) for v in s[7:10]], *s[10:]) for s in sets], BACKUP_SETS).write.parquet(f"{folder}/backup_sets.parquet")
    spark.createDataFrame(media, BACKUP_MEDIA).write.parquet(f"{folder}/backup_media.parquet")
    con = duckdb.connect()
    for table in ("backup_sets", "backup_media"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet/*.parquet')")
    return con


def test_routes_and_purges_of_random_histories(spark, tmp_path):
    types = set()
    for seed in range(3):
        folder = str(tmp_path / str(seed))
        con = history(spark, folder, seed)
        routes = restore_route_job(spark, folder).collect()
        assert compare.diff([tuple(r) for r in routes], compare.oracle_rows(con, "restore_route")) == ""
        types |= {r.step_type for r in routes}
        plan = purge_plan_job(spark, folder).collect()
        assert compare.diff([tuple(r) for r in plan], compare.oracle_rows(con, "purge_plan")) == ""
        assert {r.can_go for r in plan} == {True, False}
    assert types == {"FULL", "DIFF", "LOG", "NONE"}


def test_what_stays_can_still_be_restored(spark, tmp_path):
    history(spark, str(tmp_path), 7)
    t = Tables(spark, str(tmp_path))
    gone = purge_plan_job(spark, str(tmp_path)).where("can_go").select("backup_set_id")
    before = {r.backup_set_id for r in backup_dependencies(t.backup_sets, t.backup_media).where("restorable").collect()}
    left = t.backup_sets.join(gone, "backup_set_id", "left_anti")
    after = {r.backup_set_id for r in backup_dependencies(left, t.backup_media).where("restorable").collect()}
    assert after == before - {r.backup_set_id for r in gone.collect()}


def test_reachable_over_long_and_branching_paths(spark):
    links = [(i, i + 1) for i in range(300)] + [(5, 1000), (1000, 1001), (1001, 5), (2000, 0), (7, 7), (1000, 100)]
    got = reachable(spark, spark.createDataFrame([(4,), (4,), (None,)], "node long"), spark.createDataFrame(links, "a long, b long"))
    assert sorted(r.node for r in got.collect()) == [*range(4, 301), 1000, 1001]
