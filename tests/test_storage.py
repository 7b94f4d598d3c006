"""Rewrites: compaction keeps every row in fewer files, and purges keep exactly the surviving rows."""

from __future__ import annotations

from fleetlens.plans.retention import folder_resolver, purge_backup_history, purge_job_history, retention_sweep
from fleetlens.plans.storage import compact_tables, table_layout_stats


def test_compaction_keeps_rows_and_merges_files(spark, tmp_path):
    # Made-up rows, with repeats and NULLs, written as many small files.
    rows = [(i % 37, None if i % 9 == 0 else f"v{i % 5}") for i in range(2000)]
    small = str(tmp_path / "small")
    spark.createDataFrame(rows, "k int, v string").repartition(40).write.parquet(small)
    df = spark.read.parquet(small)
    layout = table_layout_stats({"t": df}).first()
    assert layout["fragment_count"] == 40 and layout["rows"] == 2000 and layout["fragmentation_percent"] == 100.0
    dry = compact_tables(spark, {"t": df}, None).first()
    assert (dry["files_before"], dry["files_after"], dry["rows_before"], dry["rows_after"]) == (40, 40, 2000, 2000)
    out = str(tmp_path / "compacted")
    report = compact_tables(spark, {"t": df}, out, dry_run=False).first()
    assert report["rows_after"] == report["rows_before"] == 2000 and report["files_after"] == 1
    written = spark.read.parquet(f"{out}/t")
    assert written.exceptAll(df).isEmpty() and df.exceptAll(written).isEmpty()


def test_job_history_purge_by_job_and_step(spark, tmp_path):
    # Made-up run history: three jobs, steps 0-2, one row with a NULL step.
    rows = [(i, f"job-{i % 3}", None if i == 7 else i % 3, 1) for i in range(30)]
    history = spark.createDataFrame(rows, "instance_id long, job_id string, step_id int, run_status int")
    targets = [("job-0", None), ("job-1", 2)]
    out = str(tmp_path / "history")
    got = sorted(r["instance_id"] for r in purge_job_history(history, targets, out).collect())
    want = sorted(i for i, job, step, _ in rows
                  if not (job == "job-0" or (job == "job-1" and step == 2)))
    assert got == want
    assert purge_job_history(history, None).isEmpty()


def test_backup_purge_keeps_media_of_surviving_sets(spark, tmp_path):
    import datetime as dt
    t0 = dt.datetime(2026, 9, 1)
    # Made-up backup sets: media 1 only old, media 2 shared by an old and a new set, media 3 new, a NULL finish.
    sets = spark.createDataFrame(
        [(1, 1, t0), (2, 2, t0), (3, 2, t0 + dt.timedelta(days=30)), (4, 3, t0 + dt.timedelta(days=30)), (5, 4, None)],
        "backup_set_id long, media_set_id long, backup_finish_date timestamp_ntz")
    media = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (4, "e"), (9, "orphan")],
                                  "media_set_id long, physical_device_name string")
    out = str(tmp_path / "purged")
    report = {r["table_name"]: tuple(r)[1:] for r in purge_backup_history(sets, media, "2026-09-15 00:00:00", out)
              .collect()}
    assert report == {"backup_sets": (5, 2, 3), "backup_media": (6, 2, 4)}
    kept = sorted(r["physical_device_name"] for r in spark.read.parquet(f"{out}/backup_media").collect())
    assert kept == ["b", "c", "d", "e"]


def test_retention_sweep_writes_survivors_and_skips_absent_tables(spark, tmp_path):
    import datetime as dt
    t0 = dt.datetime(2026, 9, 1)
    folder = str(tmp_path / "tables")
    # Made-up samples on both sides of the cutoff (2026-09-03 at four weeks before 2026-10-01), and NULL times.
    samples = [(i, t0 + dt.timedelta(hours=12 * i) if i % 10 else None) for i in range(20)]
    spark.createDataFrame(samples, "id long, at timestamp_ntz").write.parquet(f"{folder}/samples.parquet")
    spark.createDataFrame([(1, t0)], "id long, at timestamp_ntz").write.parquet(f"{folder}/old.parquet")
    out = str(tmp_path / "kept")
    policy = [("samples", "at"), ("old", "at"), ("missing", "at")]
    report = {r["table_name"]: (r["present"], r["rows_before"], r["rows_deleted"], r["rows_kept"])
              for r in retention_sweep(spark, folder_resolver(spark, folder), policy, out_root=out).collect()}
    cut = dt.datetime(2026, 9, 3)
    kept_ids = sorted(i for i, at in samples if at is None or at >= cut)
    assert report == {"samples": (True, 20, 20 - len(kept_ids), len(kept_ids)), "old": (True, 1, 1, 0),
                      "missing": (False, None, None, None)}
    assert sorted(r["id"] for r in spark.read.parquet(f"{out}/samples").collect()) == kept_ids
