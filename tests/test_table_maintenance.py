"""Maintenance of stored tables, stopped between any two of its steps."""

from __future__ import annotations

import decimal

import pytest

from fleetlens.plans.table_maintenance import VersionedTable, fragmentation, maintain_tables, maintain_until_done


class Stopped(Exception):
    """Stands for a process that ends here."""


def stored(spark, folder: str, names=("a", "b", "c", "whole")) -> dict[str, VersionedTable]:
    tables = {name: VersionedTable(spark, f"{folder}/{name}") for name in names}
    for i, (name, table) in enumerate(tables.items()):
        # Made-up rows with repeats and nulls.
        rows = spark.range(500).selectExpr(f"id % 40 + {i} as k", "if(id % 9 = 0, null, concat('v', id % 7)) as v")
        table.write(rows.coalesce(1) if name == "whole" else rows.repartition(6 + i))
    return tables


def content(table: VersionedTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=str)


def test_worst_tables_first_until_none_is_left(spark, tmp_path):
    tables, queue = stored(spark, str(tmp_path)), VersionedTable(spark, str(tmp_path / "queue"))
    before = {name: content(t) for name, t in tables.items()}
    assert [r.fragmented_percent for r in maintain_tables(spark, tables, queue, dry_run=True).orderBy("table_name").collect()] == [100, 100, 100, 0]
    assert queue.current() is None and all(t.current()[0] == 1 for t in tables.values())
    got = {r.table_name: tuple(r)[1:] for r in maintain_until_done(spark, tables, queue).collect()}
    full, none = decimal.Decimal("100.00"), decimal.Decimal("0.00")
    assert got == {"a": (full, 1, 500, 500, 6, 1), "b": (full, 1, 500, 500, 7, 1), "c": (full, 2, 500, 500, 8, 1), "whole": (none, None, 500, 500, 1, 1)}
    assert {name: content(t) for name, t in tables.items()} == before
    # The queue is retired: the next run measures again and finds nothing to do.
    assert {r.run_no for r in maintain_tables(spark, tables, queue).collect()} == {None}


# In the first run the queue is stored (steps 0 and 1), the table is rewritten and switched (2 and 3), and leaves the queue (4 and 5).
@pytest.mark.parametrize("stop_at", [1, 3, 5])
def test_a_stop_loses_nothing(spark, tmp_path, monkeypatch, stop_at):
    tables, queue = stored(spark, str(tmp_path), ["a", "b"]), VersionedTable(spark, str(tmp_path / "queue"))
    before, steps = {name: content(t) for name, t in tables.items()}, [0]
    switch, new_folder = VersionedTable.switch, VersionedTable.new_folder

    def counted(step):
        def run(self, *args):
            steps[0] += 1
            if steps[0] == stop_at + 1:
                raise Stopped
            return step(self, *args)
        return run

    monkeypatch.setattr(VersionedTable, "switch", counted(switch))
    monkeypatch.setattr(VersionedTable, "new_folder", counted(new_folder))
    with pytest.raises(Stopped):
        maintain_tables(spark, tables, queue, k=1)
    assert {name: content(t) for name, t in tables.items()} == before
    monkeypatch.undo()
    done = {r.table_name: r for r in maintain_until_done(spark, tables, queue).collect()}
    assert {name: content(t) for name, t in tables.items()} == before
    assert all(fragmentation(t.read())[0] == 0 for t in tables.values()) and all(done[n].run_no for n in "ab")


def test_share_of_rows_in_small_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    folder = table.new_folder()
    spark.range(40_000).selectExpr("uuid() as v").coalesce(1).write.parquet(folder)
    spark.range(3).selectExpr("uuid() as v").coalesce(1).write.mode("append").parquet(folder)
    table.switch(folder)
    assert fragmentation(table.read(), 100_000) == (decimal.Decimal("0.01"), 40_003, 2)
