"""Minimal keys against a test of every column set."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from fleetlens.plans import keys
from fleetlens.plans.keys import key_discovery, minimal_keys, smallest_hitting_sets


def plain_keys(rows: list[tuple], names: list[str]) -> set[tuple[str, ...]]:
    rows, keys = list(set(rows)), []
    usable = [i for i in range(len(names)) if all(r[i] is not None for r in rows)]
    for size in range(1, len(usable) + 1):
        for columns in combinations(usable, size):
            if rows and not any(k <= set(columns) for k in keys) and len({tuple(r[i] for i in columns) for r in rows}) == len(rows):
                keys.append(set(columns))
    return {tuple(sorted(names[i] for i in k)) for k in keys}


@pytest.mark.parametrize("sample_rows", [2, 1000])
def test_all_minimal_keys(spark, sample_rows):
    rng, names = random.Random(3), ["b", "a", "Z", "é", "d", "c"]
    for spread in (2, 5, 30):
        rows = [(rng.randint(0, spread), rng.choice(["x", "X", "x ", "é", "é"]), rng.randint(0, 3), rng.randint(0, spread * 4), rng.choice([1, 2, 3, None]), rng.randint(0, spread))
                for _ in range(60)]
        rows += rows[:5]
        table = spark.createDataFrame(rows, "b int, a string, Z int, `é` long, d int, c int")
        got = minimal_keys(spark, table, sample_rows)
        assert {tuple(sorted(k)) for k in got} == plain_keys(rows, names) and len(got) == len(plain_keys(rows, names))


def test_sets_far_from_a_key_are_not_tested_on_all_rows(spark, monkeypatch):
    rng, names, tested = random.Random(9), ["a", "b", "c", "d", "e"], []
    rows = [(rng.randint(0, 40), rng.randint(0, 40), rng.randint(0, 40), i // 2, i % 50) for i in range(4000)]
    failed = keys._failed

    def noted(rows, columns, sets, parts=1):
        found = failed(rows, columns, sets, parts)
        tested.append((parts, len(found[0])))
        return found

    monkeypatch.setattr(keys, "_failed", noted)
    monkeypatch.setattr(keys, "FIRST_ROWS", 400)
    got = minimal_keys(spark, spark.createDataFrame(rows, "a int, b int, c int, d int, e int"), 2)
    assert {tuple(k) for k in got} == plain_keys(rows, names)
    assert {parts for parts, _ in tested} == {10, 1}
    assert sum(n for parts, n in tested if parts == 1) < sum(n for parts, n in tested if parts > 1)


def test_few_rows(spark):
    table = spark.createDataFrame([(1, "x", None), (1, "x", None)], "b int, a string, c int")
    got = key_discovery(spark, {"one": table, "none": table.limit(0), "no key": table.limit(1).union(spark.createDataFrame([(1, "x", 3)], table.schema))})
    assert sorted(map(tuple, got.collect())) == [("one", "a", 1), ("one", "b", 1)]


def test_hitting_sets():
    assert sorted(smallest_hitting_sets([0b011, 0b110, 0b101])) == [0b011, 0b101, 0b110]
    assert smallest_hitting_sets([0b1, 0]) == []
